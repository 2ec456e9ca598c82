"""Records across scrape runs: the latest record per bid, and result changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions import clean_price, normalize_name
from tenderlens.operators.ordered import previous_row
from tenderlens.operators.records import result_is_empty
from tenderlens.schemas import BID_FIELDS

RECORD_COLUMNS = ["rec_seq", "run_id", "scraped_at", "bid", "result", "evaluations"]


def record_bid_id(records: DataFrame) -> F.Column:
    """The merge key: ``bid.bid_id`` as exact text, '' for a null bid."""
    return F.when(F.col("bid").isNull(), F.lit("")).otherwise(F.col("bid.bid_id"))


def latest_records(records: DataFrame) -> DataFrame:
    """One record per bid id: the greatest ``scraped_at``, then the greatest ``rec_seq``.

    ``max_by`` is combined map-side, so a bid scraped in every run costs one
    buffer per partition. The order is total, so merging runs in any order or
    grouping, or merging again, gives the same table.
    """
    keyed = records.select(record_bid_id(records).alias("bid_id"), *RECORD_COLUMNS)
    latest = keyed.groupBy("bid_id").agg(
        F.max_by(F.struct(*RECORD_COLUMNS), F.struct("scraped_at", "rec_seq")).alias("r")
    )
    return latest.select("bid_id", *[F.col("r")[c].alias(c) for c in RECORD_COLUMNS])


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge incoming records into a current one-per-bid table of the same shape."""
    rows = incoming.select(*RECORD_COLUMNS)
    if current is not None:
        rows = current.select(*RECORD_COLUMNS).unionByName(rows)
    return latest_records(rows)


def latest_as_columns(latest: DataFrame) -> DataFrame:
    """The merged table with the bid's other 13 fields as columns."""
    others = [f for f in BID_FIELDS if f != "bid_id"]
    return latest.select(
        "bid_id", "rec_seq", "run_id", "scraped_at",
        *[F.col("bid")[f].alias(f) for f in others], "result", "evaluations",
    )


def result_changes(records: DataFrame) -> DataFrame:
    """Records whose normalised winner or cleaned price differs from the previous
    scrape of the same bid (ordered by scraped_at, then rec_seq); nulls equal nulls."""
    no_result = result_is_empty(F.col("result"))
    keyed = records.select(
        record_bid_id(records).alias("bid_id"),
        "rec_seq",
        "scraped_at",
        F.when(no_result, F.lit(None)).otherwise(normalize_name(F.col("result.winner_name"))).alias("winner"),
        F.when(no_result, F.lit(None)).otherwise(clean_price(F.col("result.winner_price"))).alias("price"),
    )
    scanned = previous_row(
        keyed, ["bid_id"], ["scraped_at", "rec_seq"], F.unix_micros(F.col("scraped_at")),
        ["rec_seq", "winner", "price"],
    )
    changed = F.col("__has_prev") & (
        ~F.col("winner").eqNullSafe(F.col("prev_winner")) | ~F.col("price").eqNullSafe(F.col("prev_price"))
    )
    return scanned.where(changed).select(
        "bid_id", "rec_seq", "prev_rec_seq", "prev_winner", "winner", "prev_price", "price"
    )
