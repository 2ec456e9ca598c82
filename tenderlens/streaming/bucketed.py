"""A Parquet table partitioned by a hash bucket of a key, replaced bucket by bucket.

Incremental jobs keep their results here. A batch recomputes only the buckets
its new input touches and writes them to a folder of its own; the batch's commit
makes that folder the live place of those buckets. Until then readers see the
earlier rows, so a stop at any point loses nothing. Folders whose buckets have all
been replaced are no longer read; the owner of the table may delete them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.sources.commits import CommitLog

BUCKET = "bucket"
VERSION = "version"


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def new_version(batch: int) -> str:
    """A folder name that no other attempt at the batch uses."""
    return f"batch{int(batch)}-{uuid.uuid4().hex[:12]}"


class BucketedTable:
    def __init__(self, spark: SparkSession, path: str, commits: CommitLog):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits = commits

    def read(self, touched: list[int] | None = None) -> DataFrame | None:
        """The committed rows, of the given buckets only if any are named; None before
        the first row. The scan reads no other folders."""
        live = {bucket: entry[VERSION] for entry in self.commits.entries() for bucket in entry["buckets"]}
        if touched is not None:
            live = {bucket: live[bucket] for bucket in touched if bucket in live}
        if not live:
            return None
        folders = sorted({f"{self.path}/{VERSION}={version}" for version in live.values()})
        try:
            table = self.spark.read.option("basePath", self.path).parquet(*folders)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # its buckets were left without rows
                raise
            return None
        places = [f"{version}/{bucket}" for bucket, version in live.items()]
        return table.where(F.concat_ws("/", VERSION, BUCKET).isin(places)).drop(VERSION)

    def write(self, rows: DataFrame, version: str) -> DataFrame:
        """Writes whole buckets as a new version, which a commit makes live; returns ``rows`` as written."""
        folder = f"{self.path}/{VERSION}={version}"
        rows.write.partitionBy(BUCKET).parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)


def touched_buckets(df: DataFrame) -> list[int]:
    """The distinct bucket numbers in ``df``: at most the table's bucket count."""
    return sorted(r[0] for r in df.select(BUCKET).distinct().collect())


def key_ranges(table: DataFrame, key: str, batches: int, done: int | None) -> list[tuple[int, int]]:
    """Ascending ranges [lo, hi) of ``key`` that cover all rows from ``done`` on.

    ``done``: the end of the last committed range, None at first. All ranges of a new
    table together number ``batches``.
    """
    first, last = table.agg(F.min(key), F.max(key)).first()
    if first is None:
        return []
    width = max(1, -(-(last + 1 - first) // batches))
    start = first if done is None else done
    return [(lo, min(lo + width, last + 1)) for lo in range(start, last + 1, width)]
