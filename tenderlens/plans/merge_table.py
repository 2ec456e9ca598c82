"""A one-record-per-bid target table, merged into version by version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators.history import merge_latest
from tenderlens.sources.commits import CommitLog


def _version_path(target: str, version: int) -> str:
    return f"{target}/v={version:06d}"


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    last = CommitLog(spark, target + "/_commits").last()
    return None if last is None else spark.read.parquet(_version_path(target, last["batch"]))


def merge_into(spark: SparkSession, target: str, incoming: DataFrame) -> DataFrame:
    """Insert new bid ids and replace a record only by a later one.

    Merging the same records again leaves the target as it is: no new version is
    written when no record would change.
    """
    log = CommitLog(spark, target + "/_commits")
    last = log.last()
    current = None if last is None else spark.read.parquet(_version_path(target, last["batch"]))
    merged = merge_latest(current, incoming)
    if current is not None:
        changed = merged.select("bid_id", "rec_seq").exceptAll(current.select("bid_id", "rec_seq"))
        if changed.isEmpty():
            return current
    version = 1 if last is None else last["batch"] + 1
    merged.write.mode("overwrite").parquet(_version_path(target, version))
    log.commit(version)
    return spark.read.parquet(_version_path(target, version))
