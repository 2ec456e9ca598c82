"""Removes passages that occur more than once in a corpus.

A passage is a window of 35 words. Every word that lies in a window whose words also
start anywhere else, in the same document or another, is removed.

Hashes of windows are made by doubling, from one word up to 35, for many texts side by
side. Each 35-word window is stood for by 18 words inside it, around the 9-word window
with the smallest hash, which are the same wherever the passage occurs; neighbouring
windows mostly share them, so they form stretches and one row stands for many windows.
Stretches whose 18 words occur once are out, the others are compared to full length.
There whole stretches are compared first. Only where stretches overlap in part, at the
ends of a repeated passage, are their windows compared one by one.

Words are runs of anything but ASCII white space, unchanged. Null and empty texts, and
texts of under 35 words, have nothing to remove; a null text stays null. Repeated rows are copies of each other, so their
passages go. Documents keep their other columns, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.word_table import free_tables
from tenderlens.operators.skew import materialize
from tenderlens.sources.tables import read_table

WINDOW = 35
#: the lengths of the windows that are hashed, each at most twice the one before
LENGTHS = (1, 2, 3, 5, 9, 18, WINDOW)
CORE, HALF = 9, 18
#: words of more bytes are hashed one by one
LONG = 64
#: bytes of the texts whose windows are hashed side by side
TOGETHER = 2**18
#: a stretch is written as its first window times this, plus the number of windows that follow
STRETCH = 64


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = ((left * np.uint64(0x9E3779B97F4A7C15)) ^ right) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(31))


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in the bytes of a text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all ``texts``, one text after another, and where each text's begin;
    the last place is the number of words."""
    joined = b"\n".join(texts) + bytes(8)
    starts, ends = word_edges(np.frombuffer(joined, np.uint8)[:-8])
    eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    sizes = ends - starts
    hashes, word = sizes.astype(np.uint64), np.flatnonzero(sizes <= LONG)
    at, left = starts[word], sizes[word]
    while len(word):
        unused = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
        mixed = _mixed(hashes[word], eights[at] << unused)
        hashes[word] = _mixed(mixed, mixed >> np.uint64(32))
        more = left > 8
        word, at, left = word[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(sizes > LONG):
        hashes[i] = xxhash.xxh64_intdigest(joined[starts[i] : ends[i]])
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return hashes, np.searchsorted(starts, begins)


def window_hashes(words: np.ndarray) -> dict[int, np.ndarray]:
    """For each of ``LENGTHS``, the hash of the window that starts at each word."""
    found = {1: words}
    for length, longer in zip(LENGTHS, LENGTHS[1:]):
        shorter, apart = found[length], longer - length
        found[longer] = _mixed(shorter[:-apart], shorter[apart:])
    return found


def stretches(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of windows with a common core: the text they are in, their place there, and
    the hashes of half and whole. ``words`` and ``begins`` are as ``word_hashes`` returns them."""
    if len(words) < WINDOW:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    hashes = window_hashes(words)
    least, at, reach = hashes[CORE], np.arange(len(hashes[CORE])), 1
    while reach < WINDOW - CORE + 1:
        step = min(reach, WINDOW - CORE + 1 - reach)
        smaller = least[step:] < least[:-step]
        least = np.where(smaller, least[step:], least[:-step])
        at = np.where(smaller, at[step:], at[:-step])
        reach += step
    # The half goes on to the right of the core if that fits into the window, else to its left.
    half = np.where(at - np.arange(len(at)) <= WINDOW - HALF, at, at - (HALF - CORE))
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    window = np.flatnonzero(text[: len(at)] == text[WINDOW - 1 :])
    at, half = at[window], half[window]
    new = (np.diff(at, prepend=-1) != 0) | (np.diff(half, prepend=-1) != 0)
    edges = np.append(np.flatnonzero(new), len(window))
    first, last = window[edges[:-1]], window[edges[1:] - 1]
    whole = _mixed(hashes[WINDOW][first], hashes[WINDOW][last]) + (last - first).astype(np.uint64)
    own = text[first]
    return own, (first - begins[own]) * STRETCH + last - first, hashes[HALF][half[edges[:-1]]], whole


def _side_by_side(texts: pa.Array) -> Iterator[slice]:
    """Neighbouring texts of about ``TOGETHER`` bytes."""
    sizes = np.array([len(text.as_buffer() or b"") for text in texts], np.int64)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // TOGETHER, prepend=-1, append=-1))
    return map(slice, edges[:-1], edges[1:])


def _batch(names: list[str], columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names)


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    free_tables()
    for batch in batches:
        keys, texts = batch.column(0).to_numpy(), batch.column(1).cast(pa.binary())
        for some in _side_by_side(texts):
            own, *rest = stretches(*word_hashes([t or b"" for t in texts[some].to_pylist()]))
            yield _batch(["text_key", "stretch", "half", "whole"], [keys[some][own], *rest])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    free_tables()
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for some in _side_by_side(batch.column(1)):
            keys, packed, places = (column[some] for column in batch.columns)
            words, begins = word_hashes([unpack(text) for text in packed.to_pylist()])
            own = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
            first, more = np.divmod(places.flatten().to_numpy(), STRETCH)
            own, first = np.repeat(own, more + 1), np.repeat(first, more + 1)
            at = first + np.arange(len(first)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
            window = window_hashes(words)[WINDOW][begins[own] + at]
            yield _batch(["text_key", "stretch", "window"], [keys.to_numpy()[own], at * STRETCH, window])


def repeated(rows: DataFrame, hash_column: str) -> DataFrame:
    """The rows whose hash occurs more than once."""
    # Written first, so that the join can split a hash that a large share of the rows has.
    again = materialize(rows.groupBy(hash_column).count().where("count > 1").select(hash_column))
    return materialize(rows.join(again, hash_column, "left_semi"))


def _packed(text: str):
    """Texts compressed for the way through a shuffle."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=3).compress
        return pa.array([None if t is None else compress(t.encode()) for t in texts.to_pylist()], pa.binary())

    return pack(text)


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """(text_key, stretches): where each text has windows that occur elsewhere too."""
    keyed = documents.select(F.xxhash64("text").alias("text_key"), "text")
    found = keyed.mapInArrow(_stretch_rows, "text_key long, stretch long, half long, whole long")
    rows = repeated(materialize(found), "half")
    wholes = materialize(
        rows.groupBy("half", "whole").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "stretch")).alias("one"))
    )
    settled = rows.join(wholes.where("n > 1"), ["half", "whole"], "left_semi").select("text_key", "stretch")

    # Different stretches around the same half may still share windows; one of each kind is looked at.
    partial = wholes.groupBy("half").count().where("count > 1")
    open_ = wholes.join(partial, "half", "left_semi").groupBy("one.text_key").agg(F.collect_set("one.stretch").alias("places"))
    texts = keyed.select("text_key", _packed("text").alias("packed"))
    windows = materialize(
        texts.join(open_, "text_key").mapInArrow(_window_rows, "text_key long, stretch long, window long")
    )
    single = repeated(windows, "window").select("text_key", "stretch")
    return settled.unionByName(single).groupBy("text_key").agg(F.collect_set("stretch").alias("places"))


def without(raw: bytes, places: np.ndarray) -> tuple[bytes, int, int]:
    """A text without the words under the given stretches, how many words it had, and how many went."""
    data = np.frombuffer(raw, np.uint8)
    starts, _ = word_edges(data)
    if not len(places):
        return raw, len(starts), 0
    edges = np.zeros(len(starts) + 1, np.int64)
    first, more = np.divmod(places, STRETCH)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + more + WINDOW, -1)
    stays = np.cumsum(edges)[:-1] == 0
    # White space goes with the word before it.
    kept = np.repeat(np.append(True, stays), np.diff(starts, prepend=0, append=len(raw)))
    return data[kept].tobytes(), len(starts), int((~stays).sum())


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``, as a struct ``own`` of their
    columns, and beside it n_words (before) and n_removed."""

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(packed: pa.Array, places: pa.Array) -> pa.Array:
        unpack, rows = zstandard.ZstdDecompressor().decompress, []
        for text, found in zip(packed, places):
            raw = unpack(text.as_py()) if text.is_valid else b""
            kept, *sizes = without(raw, found.values.to_numpy() if found.is_valid else np.empty(0, np.int64))
            rows.append((kept.decode() if text.is_valid else None, *sizes))
        columns = list(zip(*rows)) or [()] * 3
        kinds = [pa.string(), pa.int64(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["text", "n_words", "n_removed"])

    own = F.struct(*(c for c in documents.columns if c != "text"))
    rows = documents.select(F.xxhash64("text").alias("text_key"), own.alias("own"), _packed("text").alias("packed"))
    met = rows.join(repeated_stretches(documents), "text_key", "left").select("own", cut("packed", "places").alias("c"))
    order = [F.col("c.text") if c == "text" else F.col("own")[c].alias(c) for c in documents.columns]
    return met.select(F.struct(*order).alias("own"), F.col("c.n_words").alias("n_words"), F.col("c.n_removed").alias("n_removed"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size before and after, with a digest of the words it keeps."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    # Single spaces between words, most of the white space, stay as they are.
    words = F.trim(F.regexp_replace("own.text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    digest = F.sha2(F.coalesce(words, F.lit("")).cast("binary"), 256)
    return cut.select("own.doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
