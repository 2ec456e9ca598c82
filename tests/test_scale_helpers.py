"""Skew-splitting helpers give the same answers as the plain operations."""

import random
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from tenderlens.operators.ordered import previous_row, running_sum
from tenderlens.operators.quantiles import exact_median
from tenderlens.operators.skew import join_group_stats


def _skewed(spark, n=4000):
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rnd.randint(0, 200)}")
        rows.append((i, key, float(rnd.randint(0, 50)), rnd.randint(0, 10_000)))
    return spark.createDataFrame(rows, "id long, key string, value double, ts long")


def test_join_group_stats_matches_plain_join(spark):
    df = _skewed(spark)
    stats = df.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    got = join_group_stats(df, stats, ["key"], "n", ["id"]).select("id", "total")
    plain = df.join(stats, df["key"].eqNullSafe(stats["key"]), "left").select("id", "total")
    assert sorted(got.collect()) == sorted(plain.collect())


def test_exact_median_per_group_and_overall(spark):
    df = _skewed(spark)
    got = {r.key: r.median for r in exact_median(df, "value", ["key"]).collect()}
    groups = {}
    for r in df.collect():
        groups.setdefault(r.key, []).append(r.value)
    assert got == {k: statistics.median(v) for k, v in groups.items()}
    overall = exact_median(df, "value").first()["median"]
    assert overall == statistics.median([r.value for r in df.collect()])


def test_previous_row_and_running_sum_match_windows(spark):
    df = _skewed(spark)
    w = Window.partitionBy("key").orderBy("ts", "id")
    want_prev = {r.id: r.p for r in df.select("id", F.lag("value").over(w).alias("p")).collect()}
    got = previous_row(df, ["key"], ["ts", "id"], F.col("ts"), ["value"])
    assert {r.id: r.prev_value for r in got.collect()} == want_prev
    want_sum = {r.id: r.s for r in df.select("id", F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s")).collect()}
    got_sum = running_sum(df, ["key"], ["ts", "id"], F.col("ts"), "value", "s")
    assert {r.id: r.s for r in got_sum.collect()} == want_sum
