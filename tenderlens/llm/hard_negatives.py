"""Mines hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are exact integer inner products of vectors quantised to 1/256. Several candidates
are packed into one wide integer: their components are biased to be positive and put into
separate fields. One multiplication by an anchor's component then serves all of them, and
the fields of the sum are the scores. Integers of up to 53 bits are held in doubles, where
they are exact and multiply fastest; vectors too large for that take Python's integers.

Candidates and anchors are dealt out in blocks, and every block of anchors meets every block
of candidates in a task of its own. A task keeps only its best rows per anchor.

Rows without an id, a label or a vector take no part, nor do rows with a null or non-finite
component. Of rows that share an id, the one with the smallest label and vector counts. A
shorter vector counts as filled up with zeros. Scores beyond 2^56 count as 2^56. An anchor
without another row of its label has no positives, and gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.operators.skew import materialize

SCALE = 256
EXACT_BITS = 53  # of integers in a double
MOST = 2**56
#: rows that meet in one task
CANDIDATES, ANCHORS = 8192, 2048
#: anchors that are multiplied at a time
AT_ONCE = 256


def packed_products(candidates: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors: a row per anchor, a column per candidate."""
    n, width = candidates.shape
    if not n or not len(anchors) or not width:
        return np.zeros((len(anchors), n), np.int64)
    bias = int(max(0, -candidates.min(), -anchors.min()))
    bits = (width * (int(candidates.max()) + bias) * (int(anchors.max()) + bias)).bit_length() + 1
    if bits <= EXACT_BITS:
        fields, whole = EXACT_BITS // bits, lambda numbers: numbers
    else:
        fields, whole = 8, np.frompyfunc(int, 1, 1)
    x, y = whole(candidates) + bias, whole(anchors) + bias
    filled = np.concatenate([x, whole(np.zeros((-n % fields, width)))]).reshape(fields, -1, width)
    sums = y @ sum(part * (1 << bits * field) for field, part in enumerate(filled)).T
    if bits <= EXACT_BITS:
        sums, x, y = sums.astype(np.int64), x.astype(np.int64), y.astype(np.int64)
    biased = np.concatenate([sums >> bits * field & (1 << bits) - 1 for field in range(fields)], axis=1)[:, :n]
    exact = biased - bias * x.sum(axis=1) - (bias * y.sum(axis=1) - width * bias * bias)[:, None]
    return np.clip(exact, -MOST, MOST).astype(np.int64)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    sizes = vectors.combine_chunks().value_lengths().to_numpy()
    found = np.zeros((len(sizes), width))
    found[np.arange(width) < sizes[:, None]] = vectors.combine_chunks().flatten().to_numpy()
    return np.floor(SCALE * found)


def _matrices(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sizes = [int(c.combine_chunks().value_lengths().to_numpy().max()) for c in (anchors["vector"], rows["vector"])]
    return _matrix(anchors["vector"], max(sizes)), _matrix(rows["vector"], max(sizes))


def highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Where the highest scores are, highest first and equal ones in order."""
    at = np.arange(len(scores))
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return at[np.argsort(-scores[at], kind="stable")][:count]


def _ranked(rows: DataFrame, of: list[str], score: str, tie: str, count: int) -> DataFrame:
    order = Window.partitionBy(*of).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, shares: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` whose score is
    between the given shares, in percent, of the positive's score.

    ``vectors`` has vec_id, embedding and label. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score; equal scores rank by id.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = materialize(
        usable.groupBy("vec_id")
        .agg(F.min(F.struct("label", F.col("embedding").alias("vector"))).alias("row"))
        .select("vec_id", "row.*", is_anchor.alias("is_anchor"))
    )
    anchors = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    across = max(math.ceil(rows.count() / CANDIDATES), 3 * parallel)
    down = max(math.ceil(anchors.count() / ANCHORS), 1)

    def dealt(part: DataFrame, own_id: str, own: int, others: int, cell: Column) -> DataFrame:
        mine = F.pmod(F.xxhash64(own_id), F.lit(own))
        return part.select("*", mine.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")).withColumn("cell", cell).drop("own", "other").groupBy("cell")

    candidates = dealt(rows.drop("is_anchor"), "vec_id", across, down, F.col("own") * down + F.col("other"))

    def meet(asking: DataFrame, answer, schema: str) -> DataFrame:
        return dealt(asking, "anchor_id", down, across, F.col("other") * down + F.col("own")).cogroup(candidates).applyInArrow(answer, schema)

    def best_positives(asking: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(rows):
            rows = rows.sort_by("vec_id")
            y, x = _matrices(asking, rows)
            anchor_ids, ids = asking["anchor_id"].to_numpy(), rows["vec_id"].to_numpy()
            labels, kinds = asking["label"].to_numpy(), rows["label"].to_numpy()
            for label in np.unique(labels):
                same, own = np.flatnonzero(kinds == label), np.flatnonzero(labels == label)
                for start in range(0, len(own), AT_ONCE):
                    some = own[start : start + AT_ONCE]
                    for anchor, scores in zip(anchor_ids[some], packed_products(x[same], y[some])):
                        other = np.flatnonzero(ids[same] != anchor)
                        best = other[highest(scores[other], positives)]
                        found += zip([anchor] * len(best), ids[same][best], scores[best])
        return _table(["anchor_id", "positive_id", "positive_score"], found)

    def best_negatives(asking: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(rows):
            rows = rows.sort_by("vec_id")
            y, x = _matrices(asking, rows)
            ids, kinds = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            asked = list(zip(asking["anchor_id"].to_pylist(), asking["label"].to_pylist(), asking["positives"].to_pylist()))
            for start in range(0, len(asked), AT_ONCE):
                for (anchor, label, wanted), scores in zip(asked[start : start + AT_ONCE], packed_products(x, y[start : start + AT_ONCE])):
                    other = np.flatnonzero(kinds != label)
                    percent = 100 * scores[other]
                    for one in wanted:
                        score = one["positive_score"]
                        fit = other[(percent >= shares[0] * score) & (percent <= shares[1] * score)]
                        best = fit[highest(scores[fit], negatives)]
                        found += ((anchor, one["positive_id"], score, ids[i], scores[i]) for i in best)
        return _table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], found)

    near = meet(anchors, best_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = _ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    listed = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = materialize(anchors.join(listed, "anchor_id"))
    hard = meet(asking, best_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _table(names: list[str], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})
