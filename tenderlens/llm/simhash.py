"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is 1 when it is set in over half of the hashes of
the text's word shingles. Documents whose fingerprints differ in few bits are
linked, and linked documents form groups.

Links are found by the pigeonring principle. Cut the fingerprint into one segment
more than the bits that may differ and close them to a ring. Two linked fingerprints
then agree on some segment, differ in at most one bit on that segment and the next,
in at most two on three in a row, and so on. So each fingerprint is filed under
every segment together with each half of the following one; fingerprints filed
alike are tested for the whole chain, and what passes for the full distance.

Null and empty texts have the fingerprint zero and are linked like any other. Rows
that repeat a text or a doc_id are documents of their own; a null doc_id never names a group that
has others. Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.components import connected_components
from tenderlens.llm.word_table import free_tables
from tenderlens.operators.skew import materialize
from tenderlens.sources.tables import read_table

BITS = 64
SEED = 42
#: fingerprints compared with each other in one go; larger files are split into blocks
BLOCK = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, shingles)], "<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: str | Column, shingle: int = 3) -> Column:
    """The fingerprint of each text, over shingles of ``shingle`` words."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        free_tables()
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return compute(text)


def filed(prints: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint under its ``2 * (distance + 1)`` names: (file, block, print)."""
    width = BITS // (distance + 1)
    half = width // 2
    bits_from = lambda start, bits: F.shiftrightunsigned("print", start).bitwiseAND(F.lit((1 << bits) - 1))
    names = []
    for segment in range(distance + 1):
        following = (segment + 1) % (distance + 1) * width
        for part in range(2):
            name = F.shiftleft(bits_from(segment * width, width), half) + bits_from(following + part * half, half)
            names.append(name * F.lit(2 * distance + 2) + F.lit(2 * segment + part))
    return in_blocks(prints.select(F.explode(F.array(*names)).alias("file"), "print"))


def in_blocks(rows: DataFrame) -> DataFrame:
    """(file, block, print) for ``rows`` (file, print).

    Only files with several fingerprints are kept. One with more than ``BLOCK`` is
    split: its rows are dealt into parts, and every two parts meet in a block.
    """
    rows = materialize(rows)
    shared = rows.groupBy("file").count().where("count > 1")
    parts = F.ceil(F.col("count") / BLOCK)
    own = F.pmod(F.xxhash64("print"), parts)
    blocks = F.transform(
        F.sequence(F.lit(0), parts - 1), lambda other: F.least(own, other) * parts + F.greatest(own, other)
    )
    return rows.join(shared, "file").select("file", F.explode(blocks).alias("block"), "print")


def chains(distance: int) -> np.ndarray:
    """For every segment, the bits of the two, three, ... segments that follow each other from it."""
    count = distance + 1
    width = BITS // count
    segments = [((1 << width) - 1) << (i * width) for i in range(count)]
    return np.array([
        [sum(segments[(start + i) % count] for i in range(length)) for length in range(2, count)]
        for start in range(count)
    ], np.uint64)


def links(prints: np.ndarray, distance: int, chain_bits: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the fingerprints of a block as its close pairs would, of those that
    differ in at most one bit on two segments of the chain, in two on three, and so on."""
    group = np.arange(len(prints))
    found = []
    for at in range(1, len(prints)):
        differing = (prints[:at] ^ prints[at]).view(np.uint64)
        close = np.arange(at)
        for budget, bits in enumerate(chain_bits, 1):
            passed = np.bitwise_count(differing & bits) <= budget
            close, differing = close[passed], differing[passed]
        close = close[np.bitwise_count(differing) <= distance]
        if len(close):
            roots, first = np.unique(group[close], return_index=True)
            found += [(prints[at], prints[i]) for i in close[first]]
            group[: at + 1][np.isin(group[: at + 1], roots)] = at
    return found


def link_blocks(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """The links of rows sorted by file and block; a block may span batches."""
    kept = [np.empty(0, np.int64)] * 3
    from_segment = chains(distance)
    for batch in chain(batches, [None]):
        if batch is not None:
            kept = [np.concatenate(pair) for pair in zip(kept, (c.to_numpy() for c in batch.columns))]
        file, block, prints = kept
        starts = np.flatnonzero(np.r_[True, (file[1:] != file[:-1]) | (block[1:] != block[:-1])]) if len(file) else []
        ends = [*starts[1:], *([len(file)] if batch is None and len(file) else [])]
        segments = file % (2 * distance + 2) // 2
        found = [
            link for a, b in zip(starts, ends) if b - a > 1
            for link in links(prints[a:b], distance, from_segment[segments[a]])
        ]
        kept = [c[starts[-1] :] for c in kept] if len(file) else kept
        one, other = np.array(found, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other)], ["a", "b"])


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, print, component_id) for each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a chain of links reaches.
    """
    docs = materialize(documents.select("doc_id", fingerprints("text", shingle).alias("print")))
    distinct = materialize(docs.groupBy("print").agg(F.min("doc_id").alias("smallest")))
    blocks = filed(distinct.select("print"), distance)
    edges = (
        blocks.repartition("file", "block")
        .sortWithinPartitions("file", "block")
        .mapInArrow(lambda batches: link_blocks(batches, distance), "a long, b long")
    )
    roots = connected_components(edges).withColumnRenamed("node", "print")
    rooted = materialize(
        distinct.join(roots, "print", "left").select("print", "smallest", F.coalesce("root", "print").alias("root"))
    )
    groups = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return docs.join(rooted.join(groups, "root").select("print", "component_id"), "print")


def one_of_each_group(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of every near-duplicate group, with all its columns: that with the smallest
    doc_id, and the first of those that share it. A row without a doc_id stays only if its
    whole group has none."""
    own = F.struct(*documents.columns).alias("own")
    rows = materialize(documents.select(own, F.monotonically_increasing_id().alias("row")))
    place = F.struct(F.col("own.doc_id").isNull().alias("unnamed"), "own.doc_id", "row").alias("doc_id")
    groups = near_duplicate_groups(rows.select(place, "own.text"), shingle, distance)
    kept = groups.where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select("own.*")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
