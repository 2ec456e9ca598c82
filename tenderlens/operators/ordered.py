"""Ordered scans per key (previous row, running sums) that split hot keys.

A window over ``partitionBy(key)`` sorts all of a key's rows in one task. Here a
hot key (more than 1/(2*partitions) of the rows; a bounded list) is cut into
buckets at approximate quantiles of its order column, the window runs within
(key, bucket), and each bucket's edge is stitched to the previous bucket with a
small per-bucket table. Equal order values always share a bucket, so the order
inside a key is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.operators.skew import null_safe_join, shuffle_partitions

_BUCKET = "__bucket"


def with_order_buckets(
    df: DataFrame, keys: Sequence[str], order_value: Column, accuracy: int = 10_000
) -> DataFrame:
    """Add ``__bucket``: 0 for ordinary keys, a quantile bucket of ``order_value``
    (a numeric column) for hot keys."""
    keys = list(keys)
    partitions = shuffle_partitions(df)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).scalar()
    hot = counts.where(F.col("__n") * F.lit(2 * partitions) > total)
    splits = [i / partitions for i in range(1, partitions)]
    with_value = df.withColumn("__order_value", order_value)
    bounds = (
        null_safe_join(with_value, F.broadcast(hot.select(*keys)), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.percentile_approx("__order_value", splits or [0.5], accuracy).alias("__bounds"))
    )
    marked = null_safe_join(with_value, F.broadcast(bounds), keys, "left")
    bucket = F.when(F.col("__bounds").isNull(), F.lit(0)).otherwise(
        F.size(F.filter(F.array_distinct("__bounds"), lambda b: b <= F.col("__order_value")))
    )
    return marked.withColumn(_BUCKET, bucket).drop("__bounds", "__order_value")


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    order_value: Column,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: that column of the previous row of
    the same key in ``order`` (null on a key's first row), and ``__has_prev``."""
    keys, order, values = list(keys), list(order), list(values)
    b = with_order_buckets(df, keys, order_value)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    carried = order + [v for v in values if v not in order]
    inner = b.withColumn("__prev", F.lag(F.struct(*carried)).over(w))
    last = b.groupBy(*keys, _BUCKET).agg(
        F.max_by(F.struct(*carried), F.struct(*order)).alias("__last")
    )
    wb = Window.partitionBy(*keys).orderBy(_BUCKET)
    edges = last.withColumn("__edge", F.lag("__last").over(wb)).drop("__last")
    stitched = null_safe_join(inner, edges, keys + [_BUCKET], "left")
    prev = F.coalesce(F.col("__prev"), F.col("__edge"))
    out = stitched.withColumn("__has_prev", prev.isNotNull())
    out = out.withColumns({prefix + v: prev[v] for v in values})
    return out.drop("__prev", "__edge", _BUCKET)


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], order_value: Column, value: str, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same key up to and
    including this one in ``order``."""
    keys, order = list(keys), list(order)
    b = with_order_buckets(df, keys, order_value)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = b.withColumn("__inner", F.sum(value).over(w))
    totals = b.groupBy(*keys, _BUCKET).agg(F.sum(value).alias("__bucket_sum"))
    wb = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__bucket_sum").over(wb), F.lit(0))).drop(
        "__bucket_sum"
    )
    stitched = null_safe_join(inner, offsets, keys + [_BUCKET], "left")
    return stitched.withColumn(out, F.col("__inner") + F.col("__offset")).drop("__inner", "__offset", _BUCKET)
