"""Joining per-group statistics back onto rows when a few groups are huge.

One bid can hold a large share of all rows. A plain shuffle join on the group key
would send all of its rows to one task. Here the statistics are computed with
``groupBy`` (combined map-side), and the join back splits each hot group over
several salted partitions: the rows of a hot group get a salt from a hash of
their own key, and that group's single statistics row is replicated once per
salt. A group is hot when it holds more than ``1 / (2 * partitions)`` of the
rows, so at most ``2 * partitions`` groups are hot; that bounded list is the
only broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"
_SALTS = "__salts"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as Parquet under the session's shared folder
    and read it back, which cuts its lineage.

    Used where a plan reads the same intermediate table several times; the
    written copy survives the loss of executors, and the plans that read it stay
    small. The copy is written in a new folder each time and is never removed by
    this library.
    """
    from tenderlens.workspace import scratch_table

    path = scratch_table(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread the rows of a table scan over all cores before CPU-heavy per-row work, when
    the scan has fewer partitions than the cluster has cores (a few large files that cannot
    be split). With many input splits the plan is left as it is. Only for plain scans,
    whose partitions are known from the file list; counting those of a plan with shuffles
    would run it."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def shuffle_partitions(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def hot_groups(stats: DataFrame, keys: Sequence[str], count_col: str, partitions: int) -> DataFrame:
    """Groups holding more than 1/(2*partitions) of all rows, with a salt count each.

    The salt count spreads a group over as many partitions as its share of the
    rows fills; summed over all hot groups it is at most ``2 * partitions``.
    """
    total = stats.agg(F.sum(count_col)).scalar()
    n = F.col(count_col)
    return stats.where(n * F.lit(2 * partitions) > total).select(
        *keys,
        F.least(F.lit(partitions), F.ceil(n * F.lit(partitions) / total))
        .cast("int")
        .alias(_SALTS),
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, "__r_" + k)
    cond = [left[k].eqNullSafe(renamed["__r_" + k]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*["__r_" + k for k in keys])


def join_group_stats(
    rows: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_by: Sequence[str | Column],
    materialize_stats: bool = True,
) -> DataFrame:
    """Left-join ``stats`` (one row per key, with ``count_col`` = rows per key) onto ``rows``.

    ``salt_by`` are row columns whose hash spreads a hot group's rows; they should
    be close to unique within a group. Keys compare null-safely. ``stats`` is
    computed once and checkpointed, since the plan reads it three times.
    """
    keys = list(keys)
    partitions = shuffle_partitions(rows)
    stats = materialize(stats) if materialize_stats else stats
    hot = F.broadcast(hot_groups(stats, keys, count_col, partitions))

    salted_rows = null_safe_join(rows, hot, keys, "left").withColumn(
        _SALT,
        F.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*salt_by), F.col(_SALTS).cast("long")).cast("int")
        ),
    ).drop(_SALTS)
    salted_stats = null_safe_join(stats, hot, keys, "left").withColumn(
        _SALT,
        F.explode(
            F.when(F.col(_SALTS).isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col(_SALTS) - 1)
            )
        ),
    ).drop(_SALTS)
    return null_safe_join(salted_rows, salted_stats, keys + [_SALT], "left").drop(_SALT)
