"""The cleaning step: prices, names, completeness, filling and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.functions.names import normalize_name_columns
from tenderlens.functions.prices import clean_price_columns
from tenderlens.operators.records import flatten_bids
from tenderlens.operators.skew import join_group_stats
from tenderlens.schemas import (
    CLEANED_COLUMNS,
    COMPLETENESS_COLUMNS,
    COUNT_COLUMNS,
    NAME_COLUMNS,
    PRICE_COLUMNS,
)


def clean_prices(df: DataFrame) -> DataFrame:
    """Price text to doubles; a missing price column is skipped."""
    return clean_price_columns(df, [c for c in PRICE_COLUMNS if c in df.columns])


def normalize_names(df: DataFrame) -> DataFrame:
    """Normalise vendor and winner names; a missing name column is skipped."""
    return normalize_name_columns(df, [c for c in NAME_COLUMNS if c in df.columns])


def flag_complete(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """``is_complete``: no flat column is null (or NaN) before filling; '' is present."""
    complete = F.lit(True)
    for c in df.columns:
        if c in exclude:
            continue
        if c not in COMPLETENESS_COLUMNS and c not in PRICE_COLUMNS + NAME_COLUMNS:
            continue
        cond = F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(c))
        complete = complete & cond
    return df.withColumn("is_complete", complete)


def fill_missing(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Nulls by type: text to 'Unknown', numbers to 0, booleans to false."""
    fills = {}
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            fills[field.name] = F.coalesce(c, F.lit("Unknown"))
        elif isinstance(field.dataType, (T.LongType, T.IntegerType)):
            fills[field.name] = F.coalesce(c, F.lit(0).cast(field.dataType))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            fills[field.name] = F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))
        elif isinstance(field.dataType, T.BooleanType) and field.name not in ("is_complete",):
            fills[field.name] = F.coalesce(c, F.lit(False))
    return df.withColumns(fills) if fills else df


def pair_counts(df: DataFrame) -> DataFrame:
    """Rows per (bid_id, vendor_name), combined map-side."""
    return df.groupBy("bid_id", "vendor_name").agg(F.count(F.lit(1)).alias("_pair_rows"))


def flag_duplicates(df: DataFrame, row_key: Sequence[str] = ("rec_seq", "pos")) -> DataFrame:
    """``is_duplicate`` on every row whose (bid_id, vendor_name) occurs twice or more."""
    if "bid_id" not in df.columns or "vendor_name" not in df.columns:
        return df.withColumn("is_duplicate", F.lit(False))
    stats = pair_counts(df)
    joined = join_group_stats(df, stats, ["bid_id", "vendor_name"], "_pair_rows", list(row_key))
    return joined.withColumn("is_duplicate", F.col("_pair_rows") > 1).drop("_pair_rows")


def clean_flat(flat: DataFrame, row_key: Sequence[str] = ("rec_seq", "pos")) -> DataFrame:
    """Prices, names, completeness and filling over flat rows (no duplicate flag yet)."""
    keys = list(row_key)
    return (
        flat.transform(clean_prices)
        .transform(normalize_names)
        .transform(lambda d: flag_complete(d, exclude=keys))
        .transform(lambda d: fill_missing(d, exclude=keys))
    )


def clean_bids(records: DataFrame, keys: Sequence[str] = ("rec_seq",)) -> DataFrame:
    """Flatten, clean prices and names, flag completeness, fill nulls, flag duplicates."""
    row_key = list(keys) + ["pos"]
    cleaned = clean_flat(flatten_bids(records, keys), row_key).transform(
        lambda d: flag_duplicates(d, row_key)
    )
    return cleaned.select(*row_key, *CLEANED_COLUMNS)


__all__ = [
    "clean_prices", "normalize_names", "flag_complete", "fill_missing",
    "flag_duplicates", "clean_flat", "clean_bids", "COUNT_COLUMNS",
]


def flag_complete_sql() -> str:
    """Reference SQL (DuckDB) for completeness over a ``tender_records`` view."""
    from pathlib import Path

    return Path(__file__).with_name("flag_complete.sql").read_text(encoding="utf-8")
