"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Each rule measures one kind of junk as a percentage: symbols, capital letters,
exclamation marks, repeated lines and the like. Documents labelled good are the
holdout on which its cutoff is chosen, separately in each stratum (language). From
the loosest cutoff down, the exact binomial upper bound of the share of good
documents rejected is tested against the allowed share, and the walk ends at the
first cutoff that fails; that order needs no correction within a rule. Between
rules and strata the error probability is divided by their number, and the allowed
share by the number of rules, so with probability ``1 - ERROR`` no stratum loses more
than ``FALSE_REJECTIONS`` of its good documents to the rules. A rule that no holdout
can vouch for rejects nothing.

Null and empty texts have no words and fail the base rule. A document that is
labelled more than once is good only if all its labels say so. Without labels only
the base rule works. Repeated rows are each judged; other columns are left alone.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.word_table import free_tables
from tenderlens.operators.skew import materialize
from tenderlens.sources.tables import read_table

FALSE_REJECTIONS = 0.02
ERROR = 0.1
SYMBOLS, SPACES = b"#*$%&|<>", b" \t\n\v\f\r"
CAPITALS = bytes(range(65, 91))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_bytes", "n_capitals", "n_shouts")

#: Percentages that grow with the kind of junk they look for; null for a text without words.
#: Spark may evaluate them for every row, also for those that the base rule has rejected.
RULES = {
    "symbols": "try_divide(100 * n_symbols, n_words)",
    "capitals": "try_divide(100 * n_capitals, n_bytes)",
    "shouts": "try_divide(100 * n_shouts, n_words)",
    "repeated_words": "try_divide(100 * n_repeat_words, n_words)",
    "repeated_lines": "try_divide(100 * n_dup_lines, n_lines)",
}


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside runs of three words that the text has at least twice."""
    if len(hashes) < 4:
        return 0
    odd = np.uint64(0x9E3779B97F4A7C15)
    runs = (hashes[:-2] * odd + hashes[1:-1]) * odd + hashes[2:]
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(hashes), bool)
    for at in range(3):
        covered[at : at + len(again)] |= again
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    solid = raw.translate(None, SPACES)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = lambda letters: len(raw) - len(raw.translate(None, letters))
    return (
        len(words),
        len(solid) if raw.isascii() else len(solid.decode()),
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        len(lines),
        len(solid),
        count(CAPITALS),
        count(b"!"),
    )


def text_counts(text: str | Column) -> Column:
    """A struct of the ``COUNTS`` of each text."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def compute(texts: pa.Array) -> pa.Array:
        free_tables()
        rows = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(COUNTS))

    return compute(text)


def at_most(rejected: int, good: int, share: float, error: float) -> bool:
    """Whether ``rejected`` of ``good`` documents prove a rejection rate below ``share``: the
    chance of so few rejections at that rate is at most ``error`` (Clopper-Pearson)."""
    if good == 0 or rejected >= share * good:
        return False
    log_n, log_p, log_q = math.lgamma(good + 1), math.log(share), math.log1p(-share)
    chance = sum(
        math.exp(log_n - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * log_p + (good - k) * log_q)
        for k in range(rejected, -1, -1)
    )
    return chance <= error


def cutoffs(measured: DataFrame, labels: DataFrame) -> dict[str | None, dict[str, int]]:
    """For each stratum and rule the lowest percentage that may be rejected above.

    ``measured``: doc_id, stratum and the counts. ``labels``: doc_id, quality. The driver
    gets one histogram of 101 steps per rule and stratum, whatever the input's size.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    steps = F.explode(
        F.array(
            *(
                F.struct(F.lit(name).alias("rule"), F.least(F.ceil(F.expr(share)), F.lit(101)).alias("step"))
                for name, share in RULES.items()
            )
        )
    )
    holdout = measured.where("not base_failed").join(good, "doc_id").select("stratum", steps.alias("s"))
    counted = holdout.groupBy("stratum", "s.rule", "s.step").count().collect()
    strata = {r.stratum for r in counted}
    found: dict[str | None, dict[str, int]] = {}
    for stratum in strata:
        for rule in RULES:
            at = {r.step: r["count"] for r in counted if r.stratum == stratum and r.rule == rule}
            total, rejected, chosen = sum(at.values()), at.get(101, 0), None
            for cutoff in range(100, -1, -1):
                if not at_most(rejected, total, FALSE_REJECTIONS / len(RULES), ERROR / len(RULES) / len(strata)):
                    break
                chosen = cutoff
                rejected += at.get(cutoff, 0)
            if chosen is not None:
                found.setdefault(stratum, {})[rule] = chosen
    return found


def base_failed() -> Column:
    """Too few words, or over half of them in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def passes(chosen: dict[str | None, dict[str, int]]) -> Column:
    """Whether no rule's percentage is above the cutoff of the row's ``stratum``."""
    fails = F.lit(False)
    for stratum, rules in chosen.items():
        for rule, cutoff in rules.items():
            fails = fails | (F.col("stratum").eqNullSafe(F.lit(stratum)) & (F.expr(RULES[rule]) > cutoff))
    return ~F.coalesce(fails, F.lit(False))


def measured_documents(documents: DataFrame) -> DataFrame:
    """doc_id, stratum, the counts and the base rule's verdict of each document."""
    return (
        documents.select("doc_id", F.col("lang").alias("stratum"), text_counts("text").alias("c"))
        .select("doc_id", "stratum", "c.*")
        .withColumn("base_failed", base_failed())
    )


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts and verdict of every row of ``documents`` (doc_id, text, lang)."""
    measured = materialize(measured_documents(documents))
    return measured.withColumn("kept", ~F.col("base_failed") & passes(cutoffs(measured, labels)))


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns."""
    chosen = cutoffs(measured_documents(documents), labels)
    own = F.struct(*documents.columns).alias("own")
    rows = documents.select(own, F.col("lang").alias("stratum"), text_counts("text").alias("c"))
    return rows.select("own", "stratum", "c.*").where(~base_failed() & passes(chosen)).select("own.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, with cutoffs vouched for by the quality labels."""
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
