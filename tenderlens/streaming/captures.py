"""Nested records kept current as captured pages arrive, and per-crawl hourly health.

Each batch of captures is parsed once and appended to a compact capture store
(no HTML). A batch walks the crawls again that have new listing pages, and rebuilds
the records of their cards and of the bids whose cards point at URLs captured in the
batch; all others stay as they are. Nothing is rewritten in place: a record counts if
no later batch has written its position, or walked its crawl, again.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.functions import html_pages
from tenderlens.operators import pages
from tenderlens.operators.skew import materialize
from tenderlens.sources.commits import CommitLog
from tenderlens.streaming.bucketed import BUCKET, BucketedTable, bucket_of, key_ranges, new_version, touched_buckets

cloudpickle.register_pickle_by_value(html_pages)

DEFAULT_BUCKETS = 16
HEALTH_SCHEMA = (
    "crawl_id string, window_start timestamp, captures long, failed long, challenges long, login_redirects long"
)


class CaptureExtractor:
    """Keeps per-crawl nested records current under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = CommitLog(spark, self.root + "/_commits")

    def committed(self) -> set[int]:
        return self.commits.batches()

    def _add(self, table: str, rows: DataFrame, version: str) -> None:
        rows.write.parquet(f"{self.root}/{table}/{version}")

    def _read(self, table: str, versions: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{table}/{v}" for v in versions])

    def _last_walks(self, versions: list[str]) -> DataFrame:
        """Per crawl, the last batch that walked its listing pages."""
        return self._read("walks", versions).groupBy("crawl_id").agg(F.max("batch").alias("walked"))

    def apply(self, batch_id: int, captures: DataFrame, upto: int | None = None) -> None:
        """Fold one batch of captures into the records; skip it if committed.

        ``upto``: the end of the seq range that the batch covers, if it has one.
        """
        from tenderlens.plans.capture_jobs import Extraction

        finished = self.commits.entries()
        if batch_id in {entry["batch"] for entry in finished}:
            return
        version, batch = new_version(batch_id), F.lit(batch_id).cast("long").alias("batch")
        versions = [*(entry["version"] for entry in finished), version]
        self._add("store", pages.capture_store(captures), version)
        new, store = self._read("store", [version]), self._read("store", versions)

        listing = F.col("kind") == "listing"
        self._add("walks", new.where(listing).select("crawl_id", batch).distinct(), version)
        pages_again = store.where(listing).join(self._read("walks", [version]), "crawl_id", "left_semi")
        self._add("cards", pages.walked_cards(pages_again).select("*", batch), version)

        cards = self._read("cards", versions).join(self._last_walks(versions), "crawl_id").where("batch = walked")
        links = F.explode(F.array("target_url", "alt_url")).alias("url")
        pointing = cards.select("crawl_id", "bid_id", links).join(new.where(~listing).select("url"), "url", "left_semi")
        listed = cards.where(F.col("batch") == batch_id).select("crawl_id", "bid_id")
        changed = pointing.select("crawl_id", "bid_id").unionByName(listed).distinct()
        cards = materialize(cards.drop("batch", "walked").join(changed, ["crawl_id", "bid_id"], "left_semi"))
        details = materialize(store.where(~listing).join(cards.select(links), "url", "left_semi"))
        self._add("records", Extraction(details, cards=cards).records().select("*", batch), version)
        self.commits.commit(batch_id, version, upto=upto)

    def result(self) -> DataFrame:
        versions = [entry["version"] for entry in self.commits.entries()]
        if not versions:
            from tenderlens.schemas import RECORD_TYPE

            return self.spark.createDataFrame(
                [], T.StructType([T.StructField("crawl_id", T.StringType()), T.StructField("pos", T.LongType())]
                                 + list(RECORD_TYPE.fields))
            )
        records = self._read("records", versions)
        current = records.join(self._last_walks(versions), "crawl_id").where("batch >= walked")
        last = current.groupBy("crawl_id", "pos").agg(F.max("batch").alias("batch"))
        return records.join(last, ["crawl_id", "pos", "batch"], "left_semi").drop("batch")


def extract_in_batches(
    spark: SparkSession,
    captures: DataFrame,
    root: str,
    batches: int = 8,
    stop_after: int | None = None,
) -> CaptureExtractor:
    """Extract records from captures in ascending seq batches, committing after each.

    A later run under the same ``root`` goes on from the last committed seq, with any
    number of batches, and takes in captures that arrived with a higher seq since.
    """
    ex = CaptureExtractor(spark, root)
    last = ex.commits.last() or {"batch": -1, "upto": None}
    ranges = key_ranges(captures, "seq", batches, last["upto"])[:stop_after]
    for batch_id, (lo, hi) in enumerate(ranges, last["batch"] + 1):
        ex.apply(batch_id, captures.where((F.col("seq") >= lo) & (F.col("seq") < hi)), hi)
    return ex


def stream_captures(spark: SparkSession, stream: DataFrame, root: str) -> CaptureExtractor:
    """Run a stream of captures to the end of its input, keeping records current."""
    ex = CaptureExtractor(spark, root)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: ex.apply(batch_id, df))
        .option("checkpointLocation", ex.root + "/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ex


# Hourly capture health ---------------------------------------------------------------

def _challenge_batches(batches, schema):
    """Replace the html column of each Arrow batch by the page's challenge flag."""
    for batch in batches:
        htmls = batch.column(batch.schema.get_field_index("html")).to_pylist()
        flags = []
        for h in htmls:
            try:
                flags.append(bool(h and h.strip()) and html_pages.is_challenge(h))
            except Exception:
                flags.append(False)
        keep = [n for n in batch.schema.names if n != "html"]
        arrays = [batch.column(batch.schema.get_field_index(n)) for n in keep] + [pa.array(flags, pa.bool_())]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


# Workers run the function above without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_challenge(captures: DataFrame) -> DataFrame:
    """Add ``challenge`` (a challenge page) and drop ``html``, in one pass over the pages."""
    import functools

    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = T.StructType(
        [f for f in captures.schema.fields if f.name != "html"] + [T.StructField("challenge", T.BooleanType())]
    )
    fn = functools.partial(_challenge_batches, schema=to_arrow_schema(out_schema))
    return captures.mapInArrow(fn, out_schema)


def hourly_health_updates(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Per crawl and hour of fetched_at: captures, failed fetches, challenges and
    login redirects, as a watermarked streaming aggregation."""
    url = F.col("final_url")
    login = url.contains("sso." + pages.PORTAL.domain) | (
        url.contains(pages.PORTAL.domain) & ~url.contains(pages.PORTAL.host)
    )
    flagged = with_challenge(
        stream.select(
            "crawl_id", "fetched_at", "html",
            (~pages.fetched(F.col("html"))).alias("failed"),
            F.coalesce(login, F.lit(False)).alias("login_redirect"),
        ).repartition(stream.sparkSession.sparkContext.defaultParallelism)  # few files may arrive at once
    )
    return (
        flagged.withWatermark("fetched_at", lateness)
        .groupBy("crawl_id", F.window("fetched_at", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("captures"),
            F.count_if("failed").alias("failed"),
            F.count_if("challenge").alias("challenges"),
            F.count_if("login_redirect").alias("login_redirects"),
        )
        .select("crawl_id", F.col("window.start").alias("window_start"), "captures", "failed", "challenges",
                "login_redirects")
    )


class HealthTable:
    """Hourly health rows keyed by (crawl_id, window_start); updates replace rows."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.commits = CommitLog(spark, root.rstrip("/") + "/_commits")
        self.table = BucketedTable(spark, root.rstrip("/") + "/health", self.commits)
        self.buckets = buckets

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Replaces or adds the rows of ``updates``; skips a committed batch."""
        if batch_id in self.commits.batches():
            return
        updates = materialize(updates.withColumn(BUCKET, bucket_of(F.col("crawl_id"), self.buckets)))
        touched, version = touched_buckets(updates), new_version(batch_id)
        if touched:
            old = self.table.read(touched)
            rows = updates
            if old is not None:
                rows = old.join(updates.select("crawl_id", "window_start"), ["crawl_id", "window_start"], "left_anti")
                rows = rows.unionByName(updates)
            self.table.write(rows, version)
        self.commits.commit(batch_id, version, touched)

    def result(self) -> DataFrame:
        table = self.table.read()
        if table is None:
            return self.spark.createDataFrame([], HEALTH_SCHEMA)
        return table.drop(BUCKET)


def stream_capture_health(spark: SparkSession, stream: DataFrame, root: str) -> HealthTable:
    """Run the hourly health aggregation over a capture stream to the end of its input."""
    health = HealthTable(spark, root)
    query = (
        hourly_health_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: health.upsert(df, batch_id))
        .option("checkpointLocation", root.rstrip("/") + "/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return health
