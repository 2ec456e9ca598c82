"""Unicode-aware text helpers as JVM column expressions.

Spark's ``trim`` removes only ASCII spaces. Python's notion of whitespace, which
the extracted text follows, is Java's Unicode ``\\s`` plus the separators
U+001C to U+001F.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whitespace character in Python's sense, as a Java regex class.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def collapse_whitespace(col: Column) -> Column:
    """Replace every run of Unicode whitespace by one ASCII space."""
    return F.regexp_replace(col, r"(?U)" + WHITESPACE_CLASS + r"+", " ")


def round2(col: Column) -> Column:
    """Round to two places with halves to even, as NumPy rounds: rint(100x) / 100."""
    return F.rint(col * F.lit(100.0)) / F.lit(100.0)
