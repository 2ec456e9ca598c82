"""Batch jobs that stop and resume give the output of one full run."""
from tenderlens.sources.tables import read_table


def test_captures_stop_and_resume(spark, data_dir, tmp_path):
    from tenderlens.plans.capture_jobs import Extraction
    from tenderlens.streaming.captures import extract_in_batches

    caps = read_table(spark, f"{data_dir}/sf0.001", "captures")
    root = str(tmp_path / "state")
    assert extract_in_batches(spark, caps, root, batches=3, stop_after=1).committed() == {0}
    done = extract_in_batches(spark, caps, root, batches=3)
    assert done.committed() == {0, 1, 2}
    got = done.result()
    want = Extraction.from_captures(caps).records().select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_stop_before_the_commit_keeps_earlier_rows(spark, tmp_path):
    from tenderlens.sources.commits import CommitLog
    from tenderlens.streaming.bucketed import BucketedTable, new_version

    log = CommitLog(spark, str(tmp_path / "log"))
    table = BucketedTable(spark, str(tmp_path / "table"), log)
    assert table.read() is None
    first, second = new_version(0), new_version(1)
    table.write(spark.createDataFrame([("a", 0), ("b", 1)], "name string, bucket int"), first)
    log.commit(0, first, [0, 1])
    table.write(spark.createDataFrame([("c", 1)], "name string, bucket int"), second)
    assert sorted(r.name for r in table.read().collect()) == ["a", "b"]  # stopped here, nothing is lost
    log.commit(1, second, [1])
    assert sorted(r.name for r in table.read().collect()) == ["a", "c"]
    assert [r.name for r in table.read([0]).collect()] == ["a"]
    log.commit(2, new_version(2), [])
    assert table.read([5]) is None


def test_hourly_health_stream_equals_batch_counts(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from tenderlens.operators import pages
    from tenderlens.streaming.captures import stream_capture_health

    caps = read_table(spark, f"{data_dir}/sf0.001", "captures")
    arrivals = str(tmp_path / "arrivals")
    for lo, hi in ((0, 300), (300, 600), (600, 10**12)):
        caps.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.mode("append").parquet(arrivals)
    stream = spark.readStream.schema(caps.schema).option("maxFilesPerTrigger", 1).parquet(arrivals)
    got = stream_capture_health(spark, stream, str(tmp_path / "health")).result()
    store = pages.capture_store(caps)
    want = store.groupBy("crawl_id", F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("captures"), F.count_if("failed").alias("failed"),
        F.count_if("challenge").alias("challenges"), F.count_if("login_redirect").alias("login_redirects"),
    ).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
