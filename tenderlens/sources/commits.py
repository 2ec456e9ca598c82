"""A commit log of finished batches, kept as small JSON files in a folder.

Jobs that work in batches record each finished batch here after its output is
written. A commit names the folder version that holds the output, the buckets it
replaced and the last input key it covered, so a job that stops at any point goes
on from its last commit, and what an unfinished batch wrote is never read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SCHEMA = "batch long, version string, buckets array<int>, upto long"


class CommitLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def entries(self) -> list[dict]:
        """All commits, oldest first (one small file per batch)."""
        try:
            df = self.spark.read.schema(SCHEMA).json(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [r.asDict() for r in df.orderBy("batch").collect()]

    def last(self) -> dict | None:
        entries = self.entries()
        return entries[-1] if entries else None

    def batches(self) -> set[int]:
        return {entry["batch"] for entry in self.entries()}

    def commit(
        self, batch: int, version: str | None = None, buckets: list[int] | None = None, upto: int | None = None
    ) -> None:
        row = self.spark.createDataFrame([(int(batch), version, buckets or [], upto)], SCHEMA)
        row.coalesce(1).write.mode("append").json(f"{self.path}/batch={int(batch):09d}")
