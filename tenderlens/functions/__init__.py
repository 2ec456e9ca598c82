"""Column expressions shared by the operators: text, prices, names, rounding."""

from tenderlens.functions.names import normalize_name
from tenderlens.functions.prices import clean_price
from tenderlens.functions.text import strip_unicode, round2

__all__ = ["normalize_name", "clean_price", "strip_unicode", "round2"]
