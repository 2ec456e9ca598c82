"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.skew import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (two columns of longs); linked nodes share a root.

    Every round points each node to the neighbour that comes first in a random
    order, new for the round, and contracts the graph along the pointers. A constant
    share of the nodes goes each time, so long chains take a logarithmic number of
    rounds. Each round is a written table; nothing passes through the driver but
    whether edges are left.
    """
    a, b = edges.columns
    ends = F.explode(F.array(F.struct(F.col(a).alias("a"), F.col(b).alias("b")), F.struct(F.col(b).alias("a"), F.col(a).alias("b"))))
    left = materialize(edges.where(F.col(a) != F.col(b)).select(ends.alias("e")).select("e.a", "e.b").distinct())
    roots, turn = None, 0
    while not left.isEmpty():
        turn += 1
        place = lambda node: F.struct(F.xxhash64(F.col(node), F.lit(turn)), F.col(node).alias("at"))
        pointers = materialize(
            left.groupBy("a").agg(F.min(place("b")).alias("first")).select(
                F.col("a").alias("node"), F.least(F.col("first"), place("a"))["at"].alias("to")
            )
        )
        if roots is None:
            roots = pointers.withColumnRenamed("to", "root")
        else:
            moved = pointers.withColumnRenamed("node", "root")
            roots = materialize(
                roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
            )
        left = materialize(
            left.join(pointers.toDF("a", "to_a"), "a")
            .join(pointers.toDF("b", "to_b"), "b")
            .where("to_a != to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .distinct()
        )
    return left.toDF("node", "root") if roots is None else roots
