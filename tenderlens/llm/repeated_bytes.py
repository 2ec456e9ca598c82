"""Removes long strings that occur more than once in a corpus, byte by byte.

Texts are read as UTF-8. Every byte is removed that lies in a 400-byte string which also
starts anywhere else, in the same document or another. Matches never cross documents.

Repeats are read off a suffix order of many documents that is built by columns: each round
puts one more byte in front of every document, which updates the order of their suffixes
(the Burrows-Wheeler order) and how far neighbours agree. Two equal strings are then
neighbours that agree on 400 bytes.

So that documents can be dealt out, each 400-byte string is stood for by the 64-byte string
inside it with the smallest hash, its anchor. The bytes that can lie in one string with an
anchor are its segment. Segments that occur more than once are settled; of the others, those
with a common anchor are laid side by side, aligned at it, and go through the rounds
together. Each step reads and writes tables in order, in the session's shared folder.
An anchor with very many segments is dealt out in parts. Across parts, the distinct strings
of each part are compared in blocks of neighbouring ones: first the bytes that a whole block
has in common, and only where those repeat its single strings.

Null and empty texts, and those of under 400 bytes, have nothing to remove; a null text
stays null. Repeated rows are copies of each other. Documents keep their other columns,
whatever their names. Segments, and strings across parts, are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.skew import materialize
from tenderlens.sources.tables import read_table

LENGTH, ANCHOR = 400, 64
REACH = LENGTH - ANCHOR
#: columns of aligned segments; the anchor starts at REACH
WIDTH = REACH + LENGTH
#: bytes that are hashed at a time; a power of two
PIECE = 1 << 18
#: segments of one anchor in one part, and of all anchors that go through the rounds together
PART, TOGETHER = 4096, 8192
#: neighbouring strings that are compared across parts at first together
BLOCK = 16
#: segments whose single bytes are numbered at a time, which takes a hundred times their own size
NUMBERED = 512
OUTSIDE = 256
STRINGS = "text_key long, start long, end long, anchor long, block long, starts array<long>, strings array<long>"
MIX = np.uint64(0xBF58476D1CE4E5B9)


@cache
def _hashing() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers and inverse powers of an odd base."""
    symbols = np.random.default_rng(7).integers(1, 2**64, 257, np.uint64)
    base = 0x9E3779B97F4A7C15
    ups = [np.cumprod(np.r_[np.uint64(1), np.full(PIECE + 2 * WIDTH, b, np.uint64)]) for b in (base, pow(base, -1, 2**64))]
    return symbols, *ups


def _mixed(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return mixed ^ (mixed >> np.uint64(29))


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of texts that lie one after the other: the text, place, hash and segment of each anchor."""
    symbols, powers, inverse = _hashing()
    found, last = [], -1
    for start in range(0, len(data) - LENGTH + 1, PIECE):
        low = max(0, start - REACH)
        part = symbols[data[low : start + PIECE + WIDTH]]
        sums = np.r_[np.uint64(0), np.cumsum(part * powers[: len(part)])]
        windows = min(PIECE, len(data) - LENGTH + 1 - start)
        here = np.arange(start - low, start - low + windows + REACH)
        hashes = _mixed((sums[here + ANCHOR] - sums[here]) * inverse[here])
        # The place in the low bits makes the first of equal hashes the smallest.
        mask = np.uint64(2 * PIECE - 1)
        least, reach = hashes & ~mask | (here - here[0]).astype(np.uint64), 1
        while reach <= REACH:
            step = min(reach, REACH + 1 - reach)
            least = np.minimum(least[step:], least[:-step])
            reach += step
        # Windows that run over the end of their text do not count.
        near = slice(max(0, np.searchsorted(offsets, start) - 1), np.searchsorted(offsets, start + windows + LENGTH) + 1)
        ends = offsets[near][1:]
        crossing = np.maximum(offsets[near][:-1], ends - LENGTH + 1)
        marks = np.bincount(np.clip(crossing - start, 0, windows), minlength=windows + 1) - np.bincount(np.clip(ends - start, 0, windows), minlength=windows + 1)
        at = (least[np.cumsum(marks)[:-1] == 0] & mask).astype(np.int64) + start
        at = at[np.r_[last, at[:-1]] != at] if len(at) else at
        if not len(at):
            continue
        last = at[-1]
        text = np.searchsorted(offsets, at, "right") - 1
        first, end = np.maximum(offsets[text], at - REACH), np.minimum(offsets[text + 1], at + LENGTH)
        segment = (sums[end - low] - sums[first - low]) * inverse[first - low] + (at - first).astype(np.uint64) * MIX
        found.append((text, at - offsets[text], hashes[at - start].view(np.int64), _mixed(segment).view(np.int64)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 4


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        text, *columns = anchors(data, offsets - offsets[0])
        keys = batch.column(0).to_numpy()[text]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, *columns)], ["text_key", "at", "anchor", "segment"])


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for key, packed, places in zip(*(batch[name] for name in ("text_key", "packed", "places"))):
            raw = unpack(packed.as_py())
            at = places.values.field("at")
            cut = [raw[max(0, a - REACH) : a + LENGTH] for a in at.to_pylist()]
            keys = pa.array(np.full(len(cut), key.as_py()))
            yield pa.RecordBatch.from_arrays([keys, at, *(places.values.field(n) for n in ("anchor", "parts")), pa.array(cut, pa.binary())], ["text_key", "at", "anchor", "parts", "bytes"])


def _least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first : last + 1]`` for each pair, from tables of doubling reach."""
    level = np.frexp(last - first + 1)[1] - 1
    tables = [values]
    for k in range(int(level.max(initial=0))):
        longer = tables[-1].copy()
        np.minimum(longer[: -1 << k], tables[-1][1 << k :], out=longer[: -1 << k])
        tables.append(longer)
    table = np.stack(tables)
    return np.minimum(table[level, first], table[level, last - (1 << level) + 1])


def repeated_columns(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of ``LENGTH`` start that several aligned documents share.

    ``columns`` has a row per column and an entry per document, ``OUTSIDE`` beyond its ends.
    Also returns which document stands for each distinct string.
    """
    width, n = columns.shape
    starts = width - LENGTH + 1
    shared, leading = np.zeros((2, starts, n), bool)
    inside = columns != OUTSIDE
    first, end = inside.argmax(axis=0), width - inside[::-1].argmax(axis=0)
    order = np.arange(n)
    #: the column up to which each suffix agrees with the one before it
    agree = np.full(n, width, np.int16)
    for column in reversed(range(width)):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        order, symbols = order[moved], symbols[moved]
        same = np.flatnonzero(symbols[1:] == symbols[:-1])
        kept = _least_between(agree, moved[same] + 1, moved[same + 1])
        agree = np.full(n, column, np.int16)
        agree[same + 1] = kept
        if column < starts:
            whole = (first[order] <= column) & (column + LENGTH <= end[order])
            equal = agree >= column + LENGTH
            equal[:1] = False
            shared[column, order] = whole & (equal | np.r_[equal[1:], False])
            leading[column, order] = whole & ~equal
    return shared, leading


def _aligned(at: np.ndarray, segments: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(segments.buffers()[1], np.int32)[segments.offset :][: len(segments) + 1]
    data = np.frombuffer(segments.buffers()[2], np.uint8)
    columns = np.full((WIDTH, len(at)), OUTSIDE, np.uint16)
    for begin in range(0, len(at), NUMBERED):
        some = offsets[begin : begin + NUMBERED + 1]
        sizes = np.diff(some)
        document = np.repeat(np.arange(begin, begin + len(sizes)), sizes)
        first = REACH - np.minimum(at[begin : begin + NUMBERED], REACH)
        column = np.arange(some[0], some[-1]) + np.repeat(first - some[:-1], sizes)
        columns[column, document] = data[some[0] : some[-1]]
    return columns


def _string_hashes(columns: np.ndarray, which: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``first`` to ``end`` in the segments ``which``, given in ascending order."""
    symbols, powers, inverse = _hashing()
    hashes = np.empty(len(which), np.uint64)
    for begin in range(0, columns.shape[1], NUMBERED):
        here = slice(*np.searchsorted(which, (begin, begin + NUMBERED)))
        if here.start == here.stop:
            continue
        coded = symbols[columns[:, begin : begin + NUMBERED]] * powers[:WIDTH, None]
        sums = np.cumsum(np.r_[np.zeros((1, coded.shape[1]), np.uint64), coded], axis=0)
        hashes[here] = sums[end[here], which[here] - begin] - sums[first[here], which[here] - begin]
    return hashes


def _string_rows(rows: pa.Table) -> pa.RecordBatch:
    key, at, anchor, parts = (rows[name].to_numpy() for name in ("text_key", "at", "anchor", "parts"))
    columns = _aligned(at, rows["bytes"].combine_chunks())
    shared, leading = repeated_columns(columns)
    # Runs of shared strings, by document.
    edges = np.diff(np.pad(shared.T.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    (document, first), (_, last) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    split = np.flatnonzero(parts > 1)
    which, start = np.nonzero(leading.T[split])
    opens = np.flatnonzero(np.diff(which * WIDTH + start // BLOCK, prepend=-1))
    inverse = _hashing()[2]
    strings = _mixed(_string_hashes(columns, split[which], start, start + LENGTH) * inverse[start]).view(np.int64)
    # What all strings have in common that may start in a block.
    low, owner = start[opens] // BLOCK * BLOCK, which[opens]
    common = _mixed(_string_hashes(columns, split[owner], low + BLOCK - 1, low + LENGTH) * inverse[low]).view(np.int64)

    documents = np.r_[document, split[owner]]
    origin = at[documents] - REACH
    none = np.zeros(len(document), np.int64)
    lists = pa.array(np.r_[none, opens, len(start)].astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(key[documents]), pa.array(origin + np.r_[first, low]), pa.array(origin + np.r_[last - 1, low] + LENGTH),
            pa.array(anchor[documents]), pa.array(np.r_[none, common]),
            pa.ListArray.from_arrays(lists, pa.array(at[split[which]] - REACH + start)),
            pa.ListArray.from_arrays(lists, pa.array(strings)),
        ],
        [field.split()[0] for field in STRINGS.split(", ")],
    )


def _rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sends segments through the rounds, all with the same anchor and part together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= TOGETHER:
            rows = pa.Table.from_batches(held)
            group = rows["anchor"].to_numpy(), rows["part"].to_numpy()
            cuts = np.flatnonzero((group[0][1:] != group[0][:-1]) | (group[1][1:] != group[1][:-1])) + 1
            done = 0
            for cut in cuts:
                if cut - done >= TOGETHER or cut == cuts[-1]:
                    yield _string_rows(rows[done:cut])
                    done = cut
            held = rows[done:].to_batches()
    if held:
        yield _string_rows(pa.Table.from_batches(held))


def _packed(text: str):
    """Texts compressed for the way through a shuffle."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=3).compress
        return pa.array([None if t is None else compress(t.encode()) for t in texts.to_pylist()], pa.binary())

    return pack(text)


def repeated(rows: DataFrame, hash_column: str) -> DataFrame:
    """The rows whose anchor and hash occur more than once."""
    keys = ["anchor", hash_column]
    again = materialize(rows.groupBy(*keys).count().where("count > 1").select(*keys))
    return materialize(rows.join(again, keys, "left_semi"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(text_key, spans): the parts of each text, as start and end, that occur elsewhere too."""
    keyed = documents.where(F.octet_length("text") >= LENGTH).select(F.xxhash64("text").alias("text_key"), "text")
    places = materialize(keyed.mapInArrow(_anchor_rows, "text_key long, at long, anchor long, segment long"))
    one = F.min(F.struct("text_key", "at")).alias("one")
    segments = materialize(places.groupBy("anchor", "segment").agg(F.count("*").alias("n"), one))

    again = segments.where("n > 1").select("anchor", "segment")
    settled = places.join(again, ["anchor", "segment"], "left_semi").select(
        "text_key", F.greatest(F.col("at") - REACH, F.lit(0)).alias("start"), (F.col("at") + LENGTH).alias("end")
    )

    # Written first, so that the join can split an anchor that a large share of the segments has.
    several = materialize(
        segments.groupBy("anchor").agg(F.ceil(F.count("*") / PART).alias("parts")).where(F.count("*") > 1)
    )
    asked = segments.join(several, "anchor").groupBy("one.text_key").agg(F.collect_list(F.struct("one.at", "anchor", "parts")).alias("places"))
    texts = keyed.select("text_key", _packed("text").alias("packed")).groupBy("text_key").agg(F.first("packed").alias("packed"))
    cut = texts.join(asked, "text_key").mapInArrow(_segment_rows, "text_key long, at long, anchor long, parts long, bytes binary")
    part = F.pmod(F.xxhash64("text_key", "at"), "parts").alias("part")
    dealt = cut.select("*", part).repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    strings = materialize(dealt.mapInArrow(_rounds, STRINGS))
    blocks = repeated(strings.where(F.size("starts") > 0), "block")
    single = blocks.select("text_key", "anchor", F.inline(F.arrays_zip("starts", "strings"))).withColumnRenamed("starts", "start")
    across = repeated(single, "strings").withColumn("end", F.col("start") + LENGTH)
    spans = settled.unionByName(strings.where(F.size("starts") == 0).select(*settled.columns)).unionByName(across.select(*settled.columns))
    return spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """A text without the given parts, how many bytes those are, and in how many runs."""
    edges = np.zeros(len(raw) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(ends, len(raw)), -1)
    gone = np.cumsum(edges)[:-1] > 0
    runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(gone.sum()), int(runs)


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` as a struct ``own``, without its text, and beside it ``kept``
    (the remaining bytes, which may begin or end inside a character), n_bytes (before),
    n_removed and n_spans (removed runs)."""

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(packed: pa.Array, spans: pa.Array) -> pa.Array:
        unpack, rows = zstandard.ZstdDecompressor().decompress, []
        for text, found in zip(packed, spans):
            raw = unpack(text.as_py()) if text.is_valid else b""
            ends = [found.values.field(n).to_numpy() for n in ("start", "end")] if found.is_valid else None
            kept, *counts = without(raw, *ends) if ends else (raw, 0, 0)
            rows.append((kept if text.is_valid else None, len(raw), *counts))
        kinds = {"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}
        columns = zip(*rows) if rows else [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    own = F.struct(*(c for c in documents.columns if c != "text"))
    rows = documents.select(F.xxhash64("text").alias("text_key"), own.alias("own"), _packed("text").alias("packed"))
    return rows.join(repeated_spans(documents), "text_key", "left").select("own", cut("packed", "spans").alias("c")).select("own", "c.*")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size before and after, with a digest of the bytes it keeps."""
    cut = remove_repeated_bytes(read_table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("kept", F.lit("").cast("binary")), 256)
    return cut.select("own.doc_id", "n_bytes", "n_removed", "n_spans", digest.alias("kept_sha256"))
