"""Vendor and winner name normalisation.

In order: lowercase, strip, collapse whitespace, expand whole-word legal
abbreviations, delete every period. A null name becomes ``none``. The steps are
applied once; the result is not idempotent (``pvt.ltd.`` fuses into one word).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.text import collapse_whitespace

# Whole-word abbreviations and their expansions, applied in this order.
ABBREVIATIONS = [
    ("pvt", "private"),
    ("ltd", "limited"),
    ("corp", "corporation"),
    ("inc", "incorporated"),
    ("co", "company"),
]
# A word character: a Unicode letter, digit or underscore.
_WORD_CHAR = r"[\p{L}\p{N}_]"


def _whole_word(word: str) -> str:
    return r"(?<!" + _WORD_CHAR + r")" + word + r"(?!" + _WORD_CHAR + r")"


def _spaced(col: Column) -> Column:
    # Collapsing every whitespace run to one space, then trimming spaces, equals
    # stripping Unicode whitespace and then collapsing.
    return F.btrim(collapse_whitespace(F.lower(col)), F.lit(" "))


def _expand(col: Column, word: str, expansion: str) -> Column:
    return F.regexp_replace(col, _whole_word(word), expansion)


def normalize_name(col: Column) -> Column:
    """The normalised name as one expression (for use on a few values)."""
    out = _spaced(col)
    for word, expansion in ABBREVIATIONS:
        out = _expand(out, word, expansion)
    return F.when(col.isNull(), F.lit("none")).otherwise(F.translate(out, ".", ""))


def normalize_name_columns(df: DataFrame, columns) -> DataFrame:
    """Normalise name columns in place. Each abbreviation pass runs only on names
    that contain the word at all; every step is its own column so no step is
    evaluated twice."""
    cols = list(columns)
    if not cols:
        return df
    tmp = {c: f"__n_{c}" for c in cols}
    df = df.withColumns({tmp[c]: _spaced(F.col(c)) for c in cols})
    for word, expansion in ABBREVIATIONS:
        df = df.withColumns(
            {
                tmp[c]: F.when(F.col(tmp[c]).contains(word), _expand(F.col(tmp[c]), word, expansion)).otherwise(
                    F.col(tmp[c])
                )
                for c in cols
            }
        )
    df = df.withColumns(
        {c: F.when(F.col(c).isNull(), F.lit("none")).otherwise(F.translate(F.col(tmp[c]), ".", "")) for c in cols}
    )
    return df.drop(*tmp.values())
