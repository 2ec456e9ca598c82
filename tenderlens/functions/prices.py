"""Price text to double, following the cleaner's rules.

A raw price maps to 0 when it is null, blank or a missing-value word. Otherwise
the rupee sign, no-break spaces and commas are removed; a plain ASCII decimal is
read as is, else the first run of digits (with its decimal part) is read
unsigned, else 0. The result is never null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.text import strip_unicode

# Words that mean "no price", compared after upper-casing.
MISSING_PRICE_WORDS = ["N/A", "NA", "NIL", "-", "NONE"]
# A whole-string ASCII decimal: sign, digits with optional fraction, exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The fallback: the first run of digits, with a point and digits if present.
FIRST_NUMBER_PATTERN = r"([0-9]+\.?[0-9]*)"


def _stripped(col: Column) -> Column:
    return strip_unicode(col)


def _body(stripped: Column) -> Column:
    return strip_unicode(F.replace(F.translate(stripped, "\u20b9\u00a0", ""), F.lit(","), F.lit("")))


def _value(raw: Column, stripped: Column, body: Column) -> Column:
    fallback = F.regexp_extract(body, FIRST_NUMBER_PATTERN, 1)
    parsed = (
        F.when(body.rlike(DECIMAL_PATTERN), body.try_cast("double"))
        .when(fallback != "", fallback.try_cast("double"))
    )
    missing = raw.isNull() | (stripped == "") | F.upper(stripped).isin(MISSING_PRICE_WORDS)
    return F.when(missing, F.lit(0.0)).otherwise(F.coalesce(parsed, F.lit(0.0)))


def clean_price(col: Column) -> Column:
    """The cleaned price as one expression (for use on a few values)."""
    stripped = _stripped(col)
    return _value(col, stripped, _body(stripped))


def clean_price_columns(df: DataFrame, columns) -> DataFrame:
    """Clean price columns in place, computing each intermediate once per row."""
    cols = list(columns)
    if not cols:
        return df
    df = df.withColumns({f"__s_{c}": _stripped(F.col(c)) for c in cols})
    df = df.withColumns({f"__b_{c}": _body(F.col(f"__s_{c}")) for c in cols})
    df = df.withColumns({c: _value(F.col(c), F.col(f"__s_{c}"), F.col(f"__b_{c}")) for c in cols})
    return df.drop(*[f"__{p}_{c}" for c in cols for p in ("s", "b")])
