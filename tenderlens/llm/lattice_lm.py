"""Scores texts by the likelihood of all their subword segmentations.

A word can be cut into the pieces of an existing subword vocabulary in many ways. A
forward pass over its lattice adds the probabilities of all of them in log space. The
vocabulary file ranks its pieces; the ranks are read as Zipf weights and re-estimated
from the expected number of times the corpus's distinct words use each piece. A
character that is no piece is spelled in bytes.

The lattice of a word also has one edge for the word as a whole, weighted by its count
in the training corpus less a discount; what the discounts free is the share of the
subword paths. A text's score is the sum over its words and its end. The base score
beside it is a plain word model with one added to each count.

The counts of the whole corpus are a table. Words with more than one in ``2**17`` of its
tokens, of which there can be no more than ``2**17``, are sent to the workers; the other
words of a text meet their counts in a join.

Texts are lower-cased (A to Z only). Null and empty texts have the end token alone. A
null doc_id counts as held out. Repeated rows are each scored, and each is learned from.
"""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tenderlens.llm.word_table import JointWordTable, WordTable, once_per_worker
from tenderlens.operators.skew import materialize, spread_for_cpu
from tenderlens.sources.tables import read_table

FREQUENT = 2**17
START = "▁"
#: distinct words that a task counts before it hands them on
COUNTED = 400_000
SMOOTHING = 0.1
DISCOUNT = 0.75
#: rounds in which the given scores are fitted to the corpus; further ones change little
ROUNDS = 1
#: characters of the words whose lattices are gone through together, and words handed over at once
CELLS, WORDS = 2**14, 2**16
#: texts whose new words are measured together
TEXTS = 128


def spelled(char: str) -> tuple[str, ...]:
    """The byte pieces of a character that is no piece itself."""
    return tuple(f"<0x{byte:02X}>" for byte in char.encode())


class Lattice:
    """Log probabilities of words under a piece vocabulary (natural logarithm).

    Words go through their lattices side by side: a block has a row per character and a
    column per word. Rows beyond a word's end hold zeros and do not change what is before them.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces, self.names = pieces, list(pieces)
        self.longest = max(map(len, pieces))
        #: every beginning of a piece has a number; those of the pieces themselves come first
        numbers = {piece: i for i, piece in enumerate(self.names)}
        for piece in self.names:
            for end in range(1, len(piece)):
                numbers.setdefault(piece[:end], len(numbers))
        numbers[""] = len(numbers)
        self.start = numbers[""]
        steps = sorted((numbers[begun[:-1]] << 21 | ord(begun[-1]), number) for begun, number in numbers.items() if begun)
        self.steps, self.reached = np.array(steps, np.int64).reshape(-1, 2).T.copy()
        self.scores = np.array([*pieces.values(), *[-np.inf] * (len(numbers) - len(pieces))])

    def blocks(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Which words go together, of similar length, and their characters."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order, at = np.argsort(sizes, kind="stable"), 0
        while at < len(order):
            cells = sizes[order[at : at + CELLS]] * np.arange(1, min(CELLS, len(order) - at) + 1)
            own = order[at : at + max(1, np.searchsorted(cells, CELLS, "right"))]
            text = "".join([(START + words[i]).ljust(sizes[own[-1]], "\0") for i in own])
            yield own, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(own), -1).T.astype(np.int64)
            at += len(own)

    def edges(self, chars: np.ndarray) -> tuple[np.ndarray, list, tuple]:
        """The log probability of each piece by its end, start and word; starts are counted
        from ``longest`` before the end. Also where the pieces are, and the spelled characters."""
        size, count = chars.shape
        scores = np.full((size + 1, self.longest, count), -np.inf)
        flat, found, flat_chars = scores.reshape(-1), [], chars.reshape(-1)
        at, node = np.arange(size * count), np.full(size * count, self.start)
        for length in range(1, self.longest + 1):
            if length > 1:
                inside = at + (length - 1) * count < size * count
                at, node = at[inside], node[inside]
            step = node << 21 | flat_chars[at + (length - 1) * count]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            met = self.steps[place] == step
            if length == 1:
                single = np.zeros(len(at), bool)
                single[met] = self.reached[place[met]] < len(self.names)
                unknown = at[~single]
            at, node = at[met], self.reached[place[met]]
            whole = node < len(self.names)
            row, word = np.divmod(at[whole], count)
            here = ((row + length) * self.longest + self.longest - length) * count + word
            flat[here] = self.scores[node[whole]]
            found.append((here, node[whole]))
        row, word = np.divmod(unknown, count)
        here = ((row + 1) * self.longest + self.longest - 1) * count + word
        letters, which = np.unique(flat_chars[unknown], return_inverse=True)
        flat[here] = np.array([sum(map(self.pieces.__getitem__, spelled(chr(c)))) for c in letters])[which]
        return scores, found, (here, letters, which)

    def forward(self, scores: np.ndarray) -> np.ndarray:
        """The log probability of each beginning of the words, after ``longest`` rows of no use."""
        reach = np.full((self.longest + len(scores), scores.shape[2]), -np.inf)
        reach[self.longest] = 0
        for end in range(1, len(scores)):
            ways = reach[end : end + self.longest] + scores[end]
            best = ways.max(axis=0)
            reach[end + self.longest] = best + np.log(np.exp(ways - best).sum(axis=0))
        return reach

    def log_probabilities(self, words: Sequence[str]) -> np.ndarray:
        found = np.empty(len(words))
        for own, chars in self.blocks(words):
            sizes = np.array([len(words[i]) + 1 for i in own])
            found[own] = self.forward(self.edges(chars)[0])[self.longest + sizes, np.arange(len(own))]
        return found

    def log_probability(self, word: str) -> float:
        return float(self.log_probabilities([word])[0])

    def expected_uses(self, words: Sequence[str]) -> dict[str, float]:
        """The expected number of times that ``words`` together use each piece."""
        totals, bytes_used = np.zeros(len(self.names)), Counter()
        for own, chars in self.blocks(words):
            scores, found, (spelled_at, letters, which) = self.edges(chars)
            reach = self.forward(scores)
            share = np.zeros_like(reach)
            share[self.longest + np.array([len(words[i]) + 1 for i in own]), np.arange(len(own))] = 1
            for end in range(len(scores) - 1, 0, -1):
                last = end + self.longest
                scores[end] = np.exp(reach[end:last] + scores[end] - reach[last]) * share[last]
                share[end:last] += scores[end]
            parts = scores.reshape(-1)
            for here, pieces in found:
                totals += np.bincount(pieces, parts[here], len(totals))
            for char, used in zip(letters, np.bincount(which, parts[spelled_at], len(letters))):
                for letter in spelled(chr(char)):
                    bytes_used[letter] += used
        uses = {self.names[i]: float(totals[i]) for i in np.flatnonzero(totals)}
        for letter, used in bytes_used.items():
            uses[letter] = uses.get(letter, 0.0) + float(used)
        return uses

    def add_uses(self, word: str, uses: dict[str, float]) -> None:
        """Adds the expected number of times that ``word`` uses each piece."""
        for piece, used in self.expected_uses([word]).items():
            uses[piece] += used


def vocabulary(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece file; their scores, which are ranks, as Zipf log probabilities."""
    file = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(file.get_piece_size()) if not file.is_unknown(i)]
    weights = {file.id_to_piece(i): 1 / (file.get_piece_size() if file.is_byte(i) else 10 - file.get_score(i)) for i in ids}
    total = sum(weights.values())
    return {piece: math.log(weight / total) for piece, weight in weights.items()}


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of ``texts`` (text); the end of a text is the word ''."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").encode().lower().split())
                counts[b""] += 1
                if len(counts) > COUNTED:
                    yield _table(counts, pa.binary())
                    counts.clear()
        yield _table(counts, pa.binary())

    rows = texts.select("text").mapInArrow(count, "word binary, n double")
    return rows.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").cast("long").alias("n"))


def _table(values: dict, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values.keys(), kind), pa.array(values.values(), pa.float64())], ["word", "n"])


def fit_pieces(counts: DataFrame, pieces: dict[str, float]) -> dict[str, float]:
    """The pieces' log probabilities by expectation maximisation; every round reads all distinct words."""
    words = spread_for_cpu(counts.where("word != ''").select("word"))
    for _ in range(ROUNDS):
        pieces = _estimates(pieces, _expected_uses(words, pieces))
    return pieces


def _expected_uses(words: DataFrame, pieces: dict[str, float]) -> dict[str, float]:
    """The expected number of times that ``words`` (word) use each piece."""
    shared = SparkContext.getOrCreate().broadcast(pieces)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _table(_uses((word.as_py() for batch in batches for word in batch.column(0)), shared.value), pa.string())

    used = words.mapInArrow(expect, "word string, n double").groupBy("word").agg(F.sum("n").alias("n"))
    return {row.word: row.n for row in used.collect()}  # a row per piece of the vocabulary at most


def _uses(words: Iterable[str], pieces: dict[str, float]) -> dict[str, float]:
    lattice, uses, words = Lattice(pieces), Counter(), iter(words)
    while some := list(islice(words, WORDS)):
        uses.update(lattice.expected_uses(some))
    return uses


def _estimates(pieces: dict[str, float], uses: dict[str, float]) -> dict[str, float]:
    weights = {piece: uses.get(piece, 0) + SMOOTHING for piece in pieces}
    total = sum(weights.values())
    return {piece: math.log(weight / total) for piece, weight in weights.items()}


def _measured(texts: pa.Array, table: WordTable) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words of each text and their rows in ``table``."""
    for start in range(0, len(texts), TEXTS):
        split = [(text.as_py() or "").encode().lower().split() for text in texts[start : start + TEXTS]]
        found = table.of([word for words in split for word in words])
        yield from zip(split, np.split(found, np.cumsum([len(words) for words in split])[:-1]))


def score_texts(documents: DataFrame, training: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Scores every row of ``documents`` by models learned from ``training`` (both with a text).

    Keeps the other columns of ``documents`` and adds n_tokens, n_known, train_tokens,
    base_score and score.
    """
    counts = materialize(word_counts(training))
    total = lambda words: F.coalesce(F.sum(words), F.lit(0))
    tokens, distinct, ends = counts.agg(total("n"), F.count("word"), total(F.expr("if(word = '', n, 0)"))).first()
    frequent = {r.word.encode(): r.n for r in counts.where(F.col("n") * FREQUENT > tokens).toLocalIterator()}
    log_end = math.log10(max(ends - DISCOUNT, DISCOUNT) / max(tokens, 1))
    log_freed = math.log10(DISCOUNT * distinct / tokens) if tokens else 0.0
    model = SparkContext.getOrCreate().broadcast((fit_pieces(counts, pieces), frequent))
    key = "lattice", uuid.uuid4()

    def word_table() -> WordTable:
        fitted, often = model.value
        lattice = Lattice(fitted)

        def measure(words: list[bytes]) -> np.ndarray:
            n = np.fromiter((often.get(word, 0) for word in words), np.float64, len(words))
            score = log_freed + lattice.log_probabilities([word.decode() for word in words]) / math.log(10)
            met = n > 0
            score[met] = np.log10((n[met] - DISCOUNT) / tokens + 10 ** score[met])
            return np.column_stack([score, np.log10(n + 1)])

        return JointWordTable(measure, 2)

    names = ["n_tokens", "score", "n_frequent", "log_frequent", "rare", "by_pieces"]
    kinds = [pa.int64(), pa.float64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float32())]

    @F.arrow_udf(
        "n_tokens long, score double, n_frequent long, log_frequent double, rare array<long>, by_pieces array<float>"
    )
    def compute(texts: pa.Array) -> pa.Array:
        table = once_per_worker(key, word_table)
        rows = []
        for words, found in _measured(texts, table):
            rare = np.flatnonzero(found[:, 1] == 0)
            hashes = np.array([xxhash.xxh64_intdigest(words[i], 42) for i in rare], np.uint64).view(np.int64)
            score, log_frequent = found.sum(axis=0)
            by_pieces = found[rare, 0].astype(np.float32)
            rows.append((len(words) + 1, score + log_end, len(words) - len(rare), log_frequent, hashes, by_pieces))
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    scored = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(*(c for c in documents.columns if c != "text")).alias("own"),
            compute("text").alias("s"),
        )
    )
    # A rare word was scored as if the corpus lacked it; its count adds what the whole-word edge is worth.
    gain = F.log10((F.col("n") - DISCOUNT) / tokens + F.pow(F.lit(10.0), "by_pieces")) - F.col("by_pieces")
    met = (
        scored.select("row", F.explode(F.arrays_zip("s.rare", "s.by_pieces")).alias("w"))
        .select("row", F.col("w.rare").alias("hash"), F.col("w.by_pieces").cast("double").alias("by_pieces"))
        .join(counts.where("word != ''").select(F.xxhash64("word").alias("hash"), "n"), "hash")
        .groupBy("row")
        .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare"), F.sum(gain).alias("gain"))
    )
    n_tokens, zero = F.col("s.n_tokens"), F.lit(0)
    log_known = F.col("s.log_frequent") + F.coalesce("log_rare", zero) + math.log10(ends + 1)
    return scored.join(met, "row", "left").select(
        "own.*",
        n_tokens.alias("n_tokens"),
        (F.col("s.n_frequent") + F.coalesce("n_rare", zero) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (log_known - n_tokens * math.log10(tokens + distinct + 1)).alias("base_score"),
        (F.col("s.score") + F.coalesce("gain", zero)).alias("score"),
    )


def scored_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Scores every document by a model of six sevenths of them; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(True))
    docs = read_table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    pieces = vocabulary(f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return score_texts(docs, docs.where("not held_out"), pieces)
