"""Fingerprints of texts that stay alike under edits.

A random walk reads each text: at every step it writes the character it stands on, and
a coin that depends on the step and the character, the same for all texts, decides
whether it moves on. After an edit the walks of two texts soon fall into step again, so
a small edit distance becomes a small Hamming distance between what they write. The
fingerprint samples that output at fixed steps, one hexadecimal digit each, from 64 to
127 over the whole text. Longer texts use every second of the steps that half as long ones
use, so texts of any length can be compared; the likeness is the share of equal digits.

To find similar documents, fingerprints are cut into bands of digits, at their own level
and at the next coarser one. All fingerprints that share a band are compared, those of high
likeness are linked, and linked documents form classes.

Null texts are empty texts; two empty texts have likeness 1. Rows that repeat a doc_id
follow each other in the order of the documents; a null doc_id comes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.components import connected_components
from tenderlens.llm.simhash import in_blocks
from tenderlens.llm.word_table import once_per_worker
from tenderlens.operators.skew import materialize
from tenderlens.sources.tables import read_table

#: steps after which the coins repeat; characters share coins by their lowest byte
PERIOD, KINDS = 1024, 256
#: mean distance of the sampled steps at the finest level, and digits of a fingerprint at least
SPACING, DIGITS = 8, 64
BAND = 8


class Walks:
    """The coins that all texts share, and what follows from them."""

    def __init__(self, seed: int = 7):
        draw = np.random.RandomState(seed)
        coins = draw.randint(0, 2, (KINDS, PERIOD)).astype(bool)
        coins[:, 0] = True
        moves = np.where(coins, np.arange(PERIOD), 2 * PERIOD)
        moves = np.minimum.accumulate(np.c_[moves, np.full(KINDS, PERIOD)][:, ::-1], axis=1)[:, :0:-1]
        #: for each character and step, the step at which the next character begins
        self.after = ((moves + 1) % PERIOD).tolist()
        self.digits = np.frombuffer(b"0123456789abcdef", np.uint8)[draw.randint(0, 16, KINDS)]
        self.jitter = draw.randint(0, SPACING, PERIOD)

    def walk(self, kinds: bytes, begin: int = 0) -> np.ndarray:
        """The step at which each character begins, and the one after the last."""
        after, step, steps = self.after, begin % PERIOD, []
        for kind in kinds:
            step = after[kind][step]
            steps.append(step)
        turns = np.diff(np.array([begin % PERIOD, *steps], np.int64)) % PERIOD
        return np.concatenate([[begin], begin + np.cumsum(np.where(turns == 0, PERIOD, turns))])

    def fingerprint(self, kinds: bytes, steps: np.ndarray) -> str:
        """The level as two digits, then the samples of the walk's output."""
        level = max(0, int(steps[-1] // (SPACING * DIGITS)).bit_length() - 1)
        marks = np.arange(0, steps[-1] // SPACING + 1, 1 << level)
        at = SPACING * marks + self.jitter[marks % PERIOD]
        stands = np.searchsorted(steps, at[at < steps[-1]], "right") - 1
        return f"{level:02d}" + self.digits[np.frombuffer(kinds, np.uint8)[stands]].tobytes().decode()


def kinds_of(text: str) -> bytes:
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4].tobytes()


def likeness(one: str, other: str) -> float:
    """The share of equal digits at the coarser of the two levels."""
    coarse = max(int(one[:2]), int(other[:2]))
    a, b = (print_[2 :: 1 << coarse - int(print_[:2])] for print_ in (one, other))
    return sum(x == y for x, y in zip(a, b)) / max(len(a), len(b)) if a or b else 1.0


class Reader:
    """Fingerprints documents in order, each with the text that follows it."""

    def __init__(self, walks: Walks):
        self.walks, self.rows = walks, []

    def read(self, text: str) -> tuple:
        kinds = kinds_of(text)
        steps = self.walks.walk(kinds)
        return text, kinds, steps, self.walks.fingerprint(kinds, steps)

    def compare(self, doc, this: tuple, following: tuple) -> None:
        """The document, the same with its last quarter replaced by the start of the next, and the next."""
        text, kinds, steps, own = this
        cut = len(text) - len(text) // 4
        new = following[0][: len(text) // 4]
        edited_kinds = kinds[:cut] + following[1][: len(new)]
        edited_steps = np.concatenate([steps[:cut], self.walks.walk(edited_kinds[cut:], int(steps[cut]))])
        edited = self.walks.fingerprint(edited_kinds, edited_steps)
        digest = hashlib.sha256((text[:cut] + new).encode()).hexdigest()
        self.rows.append((doc, len(text), digest, own, edited, likeness(own, edited), likeness(own, following[3])))


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
LINKS = "a long, b long"
KINDS_OF_RESULT = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def _table(rows: list[tuple], kinds: list[pa.DataType], schema: str) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(kinds)
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints every row of ``documents`` (doc_id, text), its edited text, and compares
    it with both the edited text and the next document in ascending order of doc_id.

    The documents are dealt out by ranges of doc_id. A range lacks the document after its last
    one, so each range hands on its first and last text, and those few meet in a second step.
    """
    schema = RESULT + ", part int, last boolean, text string"
    kinds = [*KINDS_OF_RESULT, pa.int32(), pa.bool_(), pa.string()]

    def read_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(once_per_worker("walks", Walks))
        part, before = TaskContext.get().partitionId(), None
        edge = lambda doc, text, last: (doc, *[None] * 6, part, last, text)
        for batch in batches:
            edges = []
            for doc, text in zip(*batch.columns):
                doc, this = doc.as_py(), reader.read(text.as_py() or "")
                if before is None:
                    edges.append(edge(doc, this[0], False))
                else:
                    reader.compare(*before, this)
                before = doc, this
            yield _table([row + (None,) * 3 for row in reader.rows] + edges, kinds, schema)
            reader.rows = []
        if before is not None:
            yield _table([edge(before[0], before[1][0], True)], kinds, schema)

    def read_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(once_per_worker("walks", Walks))
        first = before = None
        for batch in batches:
            for doc, last, text in zip(*batch.columns):
                this = reader.read(text.as_py())
                first = first or this
                if last.as_py():
                    before = doc.as_py(), this
                elif before is not None:
                    reader.compare(*before, this)
            yield _table(reader.rows, KINDS_OF_RESULT, RESULT)
            reader.rows = []
        if before is not None:
            reader.compare(*before, first)
            yield _table(reader.rows, KINDS_OF_RESULT, RESULT)

    ranges = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    read = materialize(ranges.sortWithinPartitions("doc_id").mapInArrow(read_range, schema))
    edges = read.where("part is not null").repartition(1).sortWithinPartitions("part", "last")
    inner = read.where("part is null").drop("part", "last", "text")
    return inner.unionByName(edges.select("doc_id", "last", "text").mapInArrow(read_edges, RESULT))


def links(prints: list[str], least: float) -> list[tuple[int, int]]:
    """Positions in ``prints``, which ascend, of links that join them as all their alike pairs would."""
    levels, group, found = [int(p[:2]) for p in prints], np.arange(len(prints)), []
    for at in range(1, len(prints)):
        if at == 1 or levels[at] != levels[at - 1]:  # those before are as fine or finer
            cut = [p[2 :: 1 << levels[at] - own] for p, own in zip(prints, levels) if own <= levels[at]]
            sizes = np.array([len(c) for c in cut])
            width = sizes.max()
            rows = np.frombuffer("".join(c.ljust(width) for c in cut).encode(), np.uint8)
            digits = np.ascontiguousarray(rows.reshape(len(cut), width).T)
        longer = np.maximum(sizes[:at], sizes[at])
        equal = (digits[:, :at] == digits[:, at : at + 1]).view(np.uint8).sum(axis=0, dtype=np.int16) - (width - longer)
        close = np.flatnonzero((longer == 0) | (equal / np.maximum(longer, 1) >= least))
        if len(close):
            roots, first = np.unique(group[close], return_index=True)
            found += [(at, int(i)) for i in close[first]]
            group[: at + 1][np.isin(group[: at + 1], roots)] = at
    return found


def link_blocks(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The links of rows (file, block, fingerprint, print) in that order; a block may span batches."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = []
    for _, block in groupby(rows, lambda row: row[:2]):
        _, _, prints, ids = zip(*block)
        found += [(ids[a], ids[b]) for a, b in links(prints, least)]
        if len(found) > 10_000:
            yield _table(found, [pa.int64()] * 2, LINKS)
            found = []
    yield _table(found, [pa.int64()] * 2, LINKS)


def similarity_classes(prints: DataFrame, least: float = 0.6) -> DataFrame:
    """(fingerprint, class_id) for each distinct fingerprint of ``prints`` (doc_id, fingerprint).

    ``class_id`` is the smallest doc_id that a chain of links reaches; it is null where none
    of the documents has one.
    """
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    distinct = materialize(smallest.withColumn("print", F.monotonically_increasing_id()))
    level, digits = F.substring("fingerprint", 1, 2).cast("int"), F.expr("substring(fingerprint, 3)")

    def bands(level: Column, digits: Column) -> Column:
        last = F.greatest(F.floor(F.length(digits) / BAND).cast("int") - 1, F.lit(0))
        name = lambda i: F.xxhash64(level, i, F.substr(digits, i * BAND + 1, F.lit(BAND)))
        return F.transform(F.sequence(F.lit(0), last), name)

    every_second = F.regexp_replace(digits, "(.).?", "$1")
    names = F.concat(bands(level, digits), bands(level + 1, every_second))
    blocks = in_blocks(distinct.select(F.explode(names).alias("file"), "print"))
    edges = (
        blocks.join(distinct, "print")
        .select("file", "block", "fingerprint", "print")
        .repartition("file", "block")
        .sortWithinPartitions("file", "block", "fingerprint")
        .mapInArrow(lambda batches: link_blocks(batches, least), LINKS)
    )
    roots = connected_components(edges).withColumnRenamed("node", "print")
    rooted = materialize(
        distinct.join(roots, "print", "left").select("fingerprint", "smallest", F.coalesce("root", "print").alias("root"))
    )
    classes = rooted.groupBy("root").agg(F.min("smallest").alias("class_id"))
    return rooted.join(classes, "root").select("fingerprint", "class_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Edit-tolerant fingerprints of every document, and its class of similar documents."""
    prints = fingerprint_documents(read_table(spark, folder, "documents"))
    return prints.join(similarity_classes(prints), "fingerprint").select(*prints.columns, "class_id")
