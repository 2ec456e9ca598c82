"""URL filtering with host rules and a character language-model ratio.

Rules decide first: a rule fits its host and all subdomains when the URL's path
starts with the rule's path, and the longest rule that fits wins. The URLs that
rules accept and reject also train two variable-order Markov models of the
characters in host and path. The probability of a character mixes its counts after
the last three, two, one and no characters, each context weighed by how often it
occurred. URLs without a rule are judged by the difference of the two models'
log-likelihoods per character, with the cutoff calibrated on accepted URLs that
the models were not trained on.

A null URL or one without ``://`` has an empty host and path, no rule, and the
score 0. Without accepted and rejected URLs to learn from, all scores are 0 and the
verdict is allow. Repeated rows are each judged. Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.skew import materialize
from tenderlens.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: characters of context at most
ORDER = 3
#: occurrences that a shorter context counts for when a longer one is mixed in
SMOOTHING = 2.0
#: share of unseen accepted URLs that the cutoff may reject
FALSE_REJECTIONS = 0.01


@dataclass(frozen=True)
class Rule:
    place: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        rule_host, slash, rule_path = self.place.partition("/")
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        return on_host & path.startswith(slash + rule_path)


RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, and what follows up to ``?`` or ``#``."""
    url = F.col(url) if isinstance(url, str) else url
    host, path = (
        F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit("")) for group in (1, 2)
    )
    return F.translate(host, UPPER, LOWER), path


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...], value: str) -> Column:
    """``value`` (place or verdict) of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.place)):
        chosen = F.when(rule.fits(host, path), getattr(rule, value)).otherwise(chosen)
    return chosen


def character_runs(urls: DataFrame) -> DataFrame:
    """How often each run of ``ORDER`` + 1 characters occurs in each URL."""
    padded = F.concat(F.lit(" " * ORDER), F.col("host"), F.col("path"), F.lit(" "))
    starts = F.sequence(F.lit(1), F.length("host") + F.length("path") + 1)
    run = F.explode(F.transform(starts, lambda at: F.substr(padded, at, F.lit(ORDER + 1))))
    return urls.select("url_key", "label", "calibrates", run.alias("run")).groupBy(
        "url_key", "label", "calibrates", "run"
    ).count()


def log_ratios(runs: DataFrame) -> DataFrame:
    """For each run, the log of how much likelier the accepted model finds its last
    character than the rejected one. Their number is bounded by the alphabet."""
    learned = [
        F.sum(F.when((F.col("label") == label) & ~F.col("calibrates"), F.col("count")).otherwise(0)).alias(label)
        for label in ("allow", "block")
    ]
    table = materialize(runs.groupBy("run").agg(*learned))
    model = None
    for order in range(ORDER + 1):
        ending = F.right("run", F.lit(order + 1))
        after = table.groupBy(ending.alias("ending")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = F.left("ending", F.lit(order))
        if model is None:
            sizes = after.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).first()
            total = {label: F.lit(sizes[label] or 0) for label in ("allow", "block")}
            shorter = {label: F.lit(1.0 / 256) for label in ("allow", "block")}
        else:
            contexts = after.groupBy(context.alias("context")).agg(
                F.sum("allow").alias("allow_total"), F.sum("block").alias("block_total")
            )
            after = (
                after.withColumn("context", context)
                .withColumn("shorter", F.right("ending", F.lit(order)))
                .join(contexts, "context")
                .join(model.withColumnRenamed("ending", "shorter"), "shorter")
            )
            total = {label: F.col(f"{label}_total") for label in ("allow", "block")}
            shorter = {label: F.col(f"p_{label}") for label in ("allow", "block")}
        model = after.select(
            "ending",
            *(
                ((F.col(label) + SMOOTHING * shorter[label]) / (total[label] + SMOOTHING)).alias(f"p_{label}")
                for label in ("allow", "block")
            ),
        )
    return model.select(F.col("ending").alias("run"), F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, host, path, rule, verdict and score of each row of ``pages`` (page_id, url).

    The score is the mean log-likelihood difference per character; each distinct
    host and path is scored once.
    """
    host, path = host_and_path("url")
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, label = (longest_rule(F.col("host"), F.col("path"), rules, value) for value in ("place", "verdict"))
    urls = materialize(
        placed.select("host", "path")
        .distinct()
        .withColumns(
            {
                "rule": rule,
                "label": label,
                "calibrates": F.crc32(F.concat("host", "path").cast("binary")) % 5 == 0,
                "url_key": F.monotonically_increasing_id(),
            }
        )
    )
    runs = materialize(character_runs(urls))
    scores = materialize(
        runs.join(log_ratios(runs), "run")
        .groupBy("url_key", "label", "calibrates")
        .agg((F.sum(F.col("ratio") * F.col("count")) / F.sum("count")).alias("score"))
    )
    cutoff = (
        scores.where("label = 'allow' and calibrates")
        .agg(F.percentile_approx("score", FALSE_REJECTIONS, 10_000))
        .first()[0]
    )
    rejected = F.lit(False) if cutoff is None else F.col("score") < cutoff
    judged = urls.join(scores.select("url_key", "score"), "url_key").select(
        "host",
        "path",
        "rule",
        F.coalesce("label", F.when(rejected, "block").otherwise("allow")).alias("verdict"),
        "score",
    )
    return placed.join(judged, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict", "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page with the verdict on its URL."""
    return judge_urls(read_table(spark, folder, "pages"))
