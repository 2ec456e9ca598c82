"""Anomaly flags over cleaned rows.

Every flag is a per-bid statistic joined back onto the bid's rows, so rows of
repeated scrapes of a bid are pooled. Statistics are computed with ``groupBy``
and joined back with :func:`join_group_stats`, which splits hot bids; no window
ever holds a whole bid. Flags are never null and every row is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.operators.cleaning import clean_flat, pair_counts
from tenderlens.operators.skew import join_group_stats, materialize
from tenderlens.schemas import ANOMALY_FLAGS, CLEANED_COLUMNS

DEFAULT_GAP_THRESHOLD = 0.5
#: What the flags of a row and its duplicate mark are judged by.
FLAG_INPUTS = ["bid_id", "vendor_name", "vendor_price", "winner_price"]


def positive(price: Column) -> Column:
    """A usable quote: above zero and not NaN (NaN compares above everything in Spark)."""
    return (price > 0) & ~F.isnan(price)


def lowest_two_prices(df: DataFrame, keys: Sequence[str] = ("bid_id",), price: str = "vendor_price") -> DataFrame:
    """Per group: ``l1`` (least positive price), ``l2_distinct`` (second least distinct
    positive price) and ``l2_repeats`` (second least with repeats kept).

    Prices are first combined per (group, price) with counts, then the two lowest
    levels are kept with ``row_number() <= 2``, which Spark trims map-side before
    the shuffle, so a hot group sends at most two rows per partition.
    """
    keys = list(keys)
    p = F.col(price)
    levels = (
        df.where(positive(p))
        .groupBy(*keys, price)
        .agg(F.count(F.lit(1)).alias("_level_rows"))
    )
    w = Window.partitionBy(*keys).orderBy(price)
    top = levels.withColumn("_level", F.row_number().over(w)).where(F.col("_level") <= 2)
    stats = top.groupBy(*keys).agg(
        F.min(F.when(F.col("_level") == 1, p)).alias("l1"),
        F.max(F.when(F.col("_level") == 1, F.col("_level_rows"))).alias("_l1_rows"),
        F.min(F.when(F.col("_level") == 2, p)).alias("l2_distinct"),
    )
    return stats.withColumn(
        "l2_repeats",
        F.when(F.col("_l1_rows") >= 2, F.col("l1")).otherwise(F.col("l2_distinct")),
    ).drop("_l1_rows")


def _has(df: DataFrame, *cols: str) -> bool:
    return all(c in df.columns for c in cols)


def _bid_stats(df: DataFrame, need_vendors: bool, need_prices: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_bid_rows")]
    if need_vendors:
        aggs += [F.min("vendor_name").alias("_vmin"), F.max("vendor_name").alias("_vmax")]
    stats = df.groupBy("bid_id").agg(*aggs)
    if need_prices:
        stats = stats.join(lowest_two_prices(df), "bid_id", "left")
    return stats


def _winner_not_lowest() -> Column:
    wp = F.col("winner_price")
    return F.coalesce(
        F.col("bid_id").isNotNull() & F.col("l1").isNotNull() & positive(wp) & (wp > F.col("l1")),
        F.lit(False),
    )


def _single_bidder() -> Column:
    return F.coalesce(
        F.col("bid_id").isNotNull() & (F.col("_vmin") == F.col("_vmax")), F.lit(False)
    )


def _large_gap(threshold: float) -> Column:
    l1, l2 = F.col("l1"), F.col("l2_repeats")
    return F.coalesce(
        F.col("bid_id").isNotNull() & l2.isNotNull() & ((l2 - l1) / l1 > F.lit(float(threshold))),
        F.lit(False),
    )


_STAT_COLUMNS = ["_bid_rows", "_vmin", "_vmax", "l1", "l2_distinct", "l2_repeats"]


def _flag_with(df: DataFrame, row_key, need_vendors, need_prices, flags: dict) -> DataFrame:
    stats = _bid_stats(df, need_vendors, need_prices)
    joined = join_group_stats(df, stats, ["bid_id"], "_bid_rows", list(row_key))
    out = joined.withColumns(flags)
    return out.drop(*[c for c in _STAT_COLUMNS if c in out.columns])


def flag_winner_not_lowest(df: DataFrame, row_key: Sequence[str] = ("rec_seq", "pos")) -> DataFrame:
    """True where the row's winner_price is positive and above the bid's least positive quote."""
    name = "anomaly_winner_not_lowest"
    if not _has(df, "bid_id", "vendor_price", "winner_price"):
        return df.withColumn(name, F.lit(False))
    return _flag_with(df, row_key, False, True, {name: _winner_not_lowest()})


def flag_single_bidder(df: DataFrame, row_key: Sequence[str] = ("rec_seq", "pos")) -> DataFrame:
    """True on all rows of a bid whose rows carry exactly one distinct vendor_name."""
    name = "anomaly_single_bidder"
    if not _has(df, "bid_id", "vendor_name"):
        return df.withColumn(name, F.lit(False))
    return _flag_with(df, row_key, True, False, {name: _single_bidder()})


def flag_large_gap(
    df: DataFrame, threshold: float = DEFAULT_GAP_THRESHOLD, row_key: Sequence[str] = ("rec_seq", "pos")
) -> DataFrame:
    """True on all rows of a bid whose two lowest positive quotes (repeats kept)
    differ by more than ``threshold`` relative to the lowest."""
    name = "anomaly_large_gap"
    if not _has(df, "bid_id", "vendor_price"):
        return df.withColumn(name, F.lit(False))
    return _flag_with(df, row_key, False, True, {name: _large_gap(threshold)})


def _count_flags() -> Column:
    total = F.lit(0).cast("long")
    for f in ANOMALY_FLAGS:
        total = total + F.col(f).cast("long")
    return total


def process_flat(
    flat: DataFrame, row_key: Sequence[str] = ("rec_seq", "pos"), threshold: float = DEFAULT_GAP_THRESHOLD
) -> DataFrame:
    """Flat rows to processed rows: clean, then flag duplicates and anomalies."""
    row_key = list(row_key)
    # Read three times (pair counts, price levels, the final join): clean once.
    return process_cleaned(materialize(clean_flat(flat, row_key)), row_key, threshold)


def process_cleaned(
    cleaned: DataFrame, row_key: Sequence[str] = ("rec_seq", "pos"), threshold: float = DEFAULT_GAP_THRESHOLD
) -> DataFrame:
    """Cleaned rows (prices, names, completeness, filling) to processed rows."""
    flagged = flag_cleaned(cleaned, row_key, threshold)
    return flagged.select(*row_key, *CLEANED_COLUMNS, *ANOMALY_FLAGS, "anomaly_count")


def flag_cleaned(
    cleaned: DataFrame, row_key: Sequence[str] = ("rec_seq", "pos"), threshold: float = DEFAULT_GAP_THRESHOLD
) -> DataFrame:
    """Adds the duplicate mark, the anomaly flags and their count to rows that have the
    ``FLAG_INPUTS``, whatever other columns they have.

    The duplicate counts (per bid and vendor) and the bid statistics are joined
    into one table keyed by (bid_id, vendor_name), so the rows are shuffled
    once; both joins split hot keys.
    """
    pairs = pair_counts(cleaned)
    vendors = pairs.groupBy("bid_id").agg(
        F.count(F.lit(1)).alias("_bid_pairs"),
        F.min("vendor_name").alias("_vmin"),
        F.max("vendor_name").alias("_vmax"),
    )
    bids = vendors.join(lowest_two_prices(cleaned), "bid_id", "left")
    pair_stats = materialize(
        join_group_stats(pairs, bids, ["bid_id"], "_bid_pairs", ["vendor_name"], materialize_stats=False)
    ).drop("_bid_pairs")
    joined = join_group_stats(
        cleaned, pair_stats, ["bid_id", "vendor_name"], "_pair_rows", list(row_key), materialize_stats=False
    )
    flagged = joined.withColumns(
        {
            "is_duplicate": F.col("_pair_rows") > 1,
            "anomaly_winner_not_lowest": _winner_not_lowest(),
            "anomaly_single_bidder": _single_bidder(),
            "anomaly_large_gap": _large_gap(threshold),
        }
    ).withColumn("anomaly_count", _count_flags())
    return flagged.select(*cleaned.columns, "is_duplicate", *ANOMALY_FLAGS, "anomaly_count")
