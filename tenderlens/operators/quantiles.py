"""Exact medians without holding every value in one buffer.

Spark's exact ``median`` keeps all distinct values of a group in one aggregation
buffer. Here an approximate quantile sketch (combined map-side) first brackets
the middle ranks, then only the values inside that bracket are counted exactly.
The bracket holds about ``8 / accuracy`` of a group's values, so the exact step
stays small at any scale. Hot groups are split when values are joined to their
bracket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.operators.skew import null_safe_join, join_group_stats

DEFAULT_ACCURACY = 100_000


def exact_median(
    values: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    out: str = "median",
) -> DataFrame:
    """Median of ``value`` per group of ``keys``: the mean of the two middle values
    for an even count. Nulls are ignored; groups without values give no row."""
    keys = list(keys)
    if not keys:
        return _overall_median(values, value, accuracy, out)
    group = keys
    v = F.col(value)
    base = values.where(v.isNotNull()).select(*keys, value)
    margin = 4.0 / accuracy
    bounds = (
        base.groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.percentile_approx(v, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("__b"),
        )
        .select(*group, "__n", F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"))
    )
    marked = join_group_stats(base, bounds, group, "__n", [value, F.monotonically_increasing_id()])
    below = marked.groupBy(*group).agg(
        F.first("__n").alias("__n"),
        F.count_if(v < F.col("__lo")).alias("__below"),
    )
    window = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    candidates = (
        marked.where((v >= F.col("__lo")) & (v <= F.col("__hi")))
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("__c"))
        .withColumn("__cum", F.sum("__c").over(window))
    )
    ranked = null_safe_join(candidates, below, group, "inner")
    start = F.col("__below") + F.col("__cum") - F.col("__c")
    end = F.col("__below") + F.col("__cum")
    lower_rank = F.floor((F.col("__n") - 1) / 2)
    upper_rank = F.floor(F.col("__n") / 2)
    picked = ranked.groupBy(*group).agg(
        F.min(F.when((lower_rank >= start) & (lower_rank < end), v)).alias("__m1"),
        F.min(F.when((upper_rank >= start) & (upper_rank < end), v)).alias("__m2"),
    )
    return picked.select(*group, ((F.col("__m1") + F.col("__m2")) / 2).alias(out))


def _overall_median(values: DataFrame, value: str, accuracy: int, out: str) -> DataFrame:
    """The median over all values: the bracket and counts are scalar subqueries."""
    v = F.col(value)
    base = values.where(v.isNotNull()).select(value)
    margin = 4.0 / accuracy
    bounds = base.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("b"),
    )
    n = bounds.select("n").scalar()
    lo = bounds.select(F.col("b")[0]).scalar()
    hi = bounds.select(F.col("b")[1]).scalar()
    below = base.agg(F.count_if(v < lo)).scalar()
    window = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    candidates = (
        base.where((v >= lo) & (v <= hi))
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("__c"))
        .withColumn("__cum", F.sum("__c").over(window))
    )
    start = below + F.col("__cum") - F.col("__c")
    end = below + F.col("__cum")
    lower_rank, upper_rank = F.floor((n - 1) / 2), F.floor(n / 2)
    picked = candidates.agg(
        F.min(F.when((lower_rank >= start) & (lower_rank < end), v)).alias("__m1"),
        F.min(F.when((upper_rank >= start) & (upper_rank < end), v)).alias("__m2"),
    )
    return picked.where(F.col("__m1").isNotNull()).select(((F.col("__m1") + F.col("__m2")) / 2).alias(out))
