"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with the counts of the bytes that
followed them. A text's exact code length under a language is the number of bits
an arithmetic coder would need with those frozen counts: a byte is coded in its
longest known context, or after an escape in the next shorter one, where bytes
that the longer context could have coded are excluded. The language with the
shortest code wins. Contexts begin anew at each word, so a word costs the same
wherever it stands and is measured once per worker.

Texts are lower-cased. Null texts and texts without a letter are ``und`` with
score 0, as is every text when no language was learned. Empty tables give empty
results; other columns are neither read nor changed.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenderlens.llm.word_table import WordTable, once_per_worker
from tenderlens.sources.tables import read_table

UNDETERMINED = "und"
#: bytes before a coded byte that may serve as its context
ORDER = 4
#: bound of the labelled sample: distinct texts per language
ROWS_PER_LANGUAGE = 1500
#: what a worker keeps: bytes of words, and coded bytes with their contexts
WORD_BYTES, WINDOWS = 1_500_000, 100_000

Tree = dict[bytes, dict[int, int]]


def context_tree(words: Counter, order: int = ORDER) -> Tree:
    """Counts of the bytes after each context of up to ``order`` bytes."""
    tree: Tree = defaultdict(lambda: defaultdict(int))
    for word, n in words.items():
        coded = b" " + word + b" "
        for at in range(1, len(coded)):
            for start in range(max(0, at - order), at + 1):
                tree[coded[start:at]][coded[at]] += n
    return {context: dict(after) for context, after in tree.items()}


def code_length(tree: Tree, context: bytes, byte: int) -> float:
    """Bits to code ``byte`` after ``context``; the escape's share of a context is
    its number of distinct bytes."""
    bits, excluded = 0.0, {}
    for start in range(len(context) + 1):
        after = tree.get(context[start:])
        if after is None:
            continue
        open_ = {b: n for b, n in after.items() if b not in excluded}
        if open_:
            total = sum(open_.values()) + len(open_)
            if byte in open_:
                return bits + np.log2(total / open_[byte])
            bits += np.log2(total / len(open_))
        excluded = after
    return bits + np.log2(256 - len(excluded))


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> dict[str, Tree]:
    """A context tree for each non-null ``lang`` of ``labelled`` (text, lang).

    Fitted on a bounded sample: at most ``rows_per_language`` distinct texts of a language,
    chosen by a hash and read whole.
    """
    known = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, 1.5 * rows_per_language / n)).otherwise(share)
    draw = F.xxhash64("text")
    by_draw = Window.partitionBy("lang").orderBy("draw")
    sample = (
        known.where(F.pmod(draw, F.lit(1_000_000)) < share * 1_000_000)
        .select("lang", draw.alias("draw"), F.lower("text").alias("text"))
        .dropDuplicates(["lang", "draw"])
        .withColumn("nth", F.row_number().over(by_draw))
        .where(F.col("nth") <= rows_per_language)
        .select("lang", "text")
    )
    words: dict[str, Counter] = defaultdict(Counter)
    for row in sample.toLocalIterator():
        words[row.lang].update(row.text.encode().split())
    return {lang: context_tree(words[lang]) for lang in sorted(words)}


class LanguageScorer:
    """Code lengths of whole texts under every language at once."""

    def __init__(self, trees: dict[str, Tree]):
        self.langs, self.trees = list(trees), list(trees.values())
        self.windows: dict[bytes, tuple[float, ...]] = {}
        self.words = WordTable(self.word_bits, max(1, len(trees)), np.float32, WORD_BYTES)

    def word_bits(self, word: bytes) -> list[float]:
        coded, found = b" " + word + b" ", []
        if len(self.windows) > WINDOWS:
            self.windows.clear()
        for end in range(2, len(coded) + 1):
            window = coded[end - ORDER - 1 if end > ORDER else 0 : end]
            bits = self.windows.get(window)
            if bits is None:
                bits = tuple(float(code_length(t, window[:-1], window[-1])) for t in self.trees)
                self.windows[window] = bits
            found.append(bits)
        return list(map(sum, zip(*found))) or [0.0]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language, and its posterior probability when all are equally likely."""
        if not self.langs or text is None or not regex.search(r"\p{L}", text):
            return UNDETERMINED, 0.0
        bits = self.words.of(text.lower().encode().split()).sum(axis=0, dtype=np.float64)
        best = int(bits.argmin())
        return self.langs[best], float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum())


def predicted_language(text: str | Column, trees: dict[str, Tree]) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text."""
    shared = SparkContext.getOrCreate().broadcast(trees)
    key = uuid.uuid4().hex

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scorer = once_per_worker(key, lambda: LanguageScorer(shared.value))
        found = [scorer.predict(t.as_py()) for t in texts]
        langs, scores = zip(*found, strict=True) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
        )

    return predict(text)


def keep_known_languages(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``documents`` (text, lang, ...) whose language can be told.

    Learned from the rows' own labels. Rejected are texts without a letter, and those
    that another language would code almost as well.
    """
    found = predicted_language("text", train(documents))
    return documents.where((found["lang"] != UNDETERMINED) & (found["score"] >= least))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    The fifth whose ``crc32(doc_id)`` is divisible by 5 is held out (a null id too):
    comparing ``lang_pred`` with its labels measures the accuracy on unseen text.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    trees = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language("text", trees).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
