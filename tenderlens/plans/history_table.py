"""A stored history of bids that takes in scrape runs in any order.

Each load adds the records that it has not seen yet, which are written once and never
again, and writes the time spans of all versions anew from four narrow columns. So a late
record closes, splits or joins versions that were stored before it. A load counts once its
commit is written; what a stopped load left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators.versions import version_spans, with_state
from tenderlens.schemas import BID_FIELDS
from tenderlens.sources.commits import CommitLog


def _seen(spark: SparkSession, target: str, loads: list[dict]) -> DataFrame:
    return spark.read.parquet(*[f"{target}/records/{load['version']}" for load in loads])


def load_runs(spark: SparkSession, target: str, incoming: DataFrame) -> bool:
    """Take the records of ``incoming`` into the history at ``target``.

    ``rec_seq`` identifies a record. Returns False, and leaves the table as it is, if all
    records were loaded before.
    """
    log = CommitLog(spark, f"{target}/_commits")
    loads = log.entries()
    if loads:
        incoming = incoming.join(_seen(spark, target, loads).select("rec_seq"), "rec_seq", "left_anti")
        if incoming.select("rec_seq").isEmpty():
            return False
    load = {"batch": len(loads) + 1, "version": uuid.uuid4().hex}
    with_state(incoming).write.parquet(f"{target}/records/{load['version']}")
    spans = version_spans(_seen(spark, target, [*loads, load]))
    spans.write.parquet(f"{target}/spans/{load['version']}")
    log.commit(load["batch"], load["version"])
    return True


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """One row per version of a bid: its time span, its number of scrapes, and its first record."""
    loads = CommitLog(spark, f"{target}/_commits").entries()
    spans = spark.read.parquet(f"{target}/spans/{loads[-1]['version']}")
    first = _seen(spark, target, loads).select("rec_seq", "bid", "result", "evaluations")
    return spans.join(first, "rec_seq").select(
        "bid_id", "version", "valid_from", "valid_to", "scrapes", "rec_seq",
        *[f"bid.{f}" for f in BID_FIELDS if f != "bid_id"], "result", "evaluations",
    )
