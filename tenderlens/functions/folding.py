"""Accent folding for firm names, run in Arrow batches."""

import unicodedata

import pandas as pd


def fold_accents(names: pd.Series) -> pd.Series:
    """Decompose each name (NFKD) and drop combining marks: 'Élan' becomes 'Elan'."""

    def one(s):
        if s is None:
            return None
        return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))

    return names.map(one)
