"""Which spellings of vendor names denote one firm, and how well that is told.

Spellings are reduced to a key: accents folded, legal forms and spaces left out. A key that
lacks one letter of a single other key is a slip of that one. Keys are then matched by sound,
which also finds the Latin spellings of a name in Devanagari: consonants are put into classes
that both scripts can spell, and vowels are left out. Everything is computed once per distinct name, and pairs of names are
only ever counted, from the sizes of groups.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions import normalize_name
from tenderlens.functions.text import strip_unicode
from tenderlens.operators.analytics import firm_key
from tenderlens.operators.skew import materialize

DEVANAGARI = r"[\x{900}-\x{97F}]"
#: The letters of each class of sounds, in both scripts.
SOUNDS = {
    "k": "kgqकखगघचछ",
    "s": "sjzजझशषस",
    "t": "tdटठडढतथदध",
    "p": "pbfपफबभ",
    "n": "nmङञणनमंँ",
    "r": "rरृ",
    "l": "lलळ",
    "v": "vwव",
}
#: Letters that stand for another sound where the pattern fits, in this order.
SPELLINGS = [("tion", "sn"), ("qu", "kv"), ("ch", "k"), ("c(?=[eiy])", "s"), ("c", "k"), ("g(?=[ei])", "s"), ("x", "ks")]
#: Keys below this length are too short to be a slip of another.
SHORTEST_SLIP = 10


def sound_key(key: Column) -> Column:
    """The classes of a key's consonants, those that follow each other written once."""
    for pattern, sound in SPELLINGS:
        key = F.regexp_replace(key, pattern, sound)
    letters = "".join(SOUNDS.values())
    classes = "".join(sound * len(members) for sound, members in SOUNDS.items())
    return F.regexp_replace(F.regexp_replace(F.translate(key, letters, classes), f"[^{''.join(SOUNDS)}]", ""), r"(.)\1+", "$1")


def _slips(keys: DataFrame) -> DataFrame:
    """(key, whole): keys that lack one letter of exactly one other key, which is no slip itself."""
    latin = keys.where(~F.col("indic") & (F.length("key") >= SHORTEST_SLIP)).select("key", "rows")
    place = F.sequence(F.lit(1), F.length("key"))
    shorter = F.transform(place, lambda i: F.concat(F.substring("key", F.lit(1), i - 1), F.substring("key", i + 1, F.length("key"))))
    wholes = latin.select(F.col("key").alias("whole"), F.explode(F.array_distinct(shorter)).alias("key"))
    found = materialize(
        latin.select("key").join(wholes, "key").groupBy("key").agg(F.min("whole").alias("whole"), F.count("*").alias("n")).where("n = 1").drop("n")
    )
    return found.join(found.select(F.col("key").alias("whole")), "whole", "left_anti")


def firm_names(spellings: DataFrame) -> DataFrame:
    """``spellings`` (spelling, rows), one row each, with the ``firm_name`` they denote: the
    most frequent of the firm's normalised names, in Latin letters if it has one.

    Blank names, and names of nothing but a legal form, denote no firm and are left out.
    """
    named = spellings.withColumn("name", normalize_name(F.col("spelling"))).where(~F.col("name").isin("", "none"))
    names = named.groupBy("name").agg(F.sum("rows").alias("rows"))
    keyed = materialize(
        names.withColumn("key", F.replace(firm_key(F.col("name")), F.lit(" "), F.lit(""))).where("key != ''")
        .withColumn("indic", F.col("name").rlike(DEVANAGARI))
    )
    keys = keyed.groupBy("key").agg(F.sum("rows").alias("rows"), F.bool_or("indic").alias("indic"))
    whole = keys.join(_slips(keys), "key", "left").withColumn("whole", F.coalesce("whole", "key"))
    rooted = materialize(whole.withColumn("sound", sound_key(F.col("key"))))
    heard = rooted.where("NOT indic AND sound != ''").groupBy("sound").agg(F.max_by("whole", F.struct("rows", "key")).alias("latin"))
    firms = rooted.join(heard, "sound", "left").select("key", F.coalesce("latin", "whole").alias("firm"))
    met = materialize(keyed.join(firms, "key"))
    best = met.groupBy("firm").agg(F.max_by("name", F.struct(~F.col("indic"), "rows", "name")).alias("firm_name"))
    return named.select("spelling", "rows", "name").join(met.select("name", "firm"), "name").join(best, "firm").select("spelling", "firm_name", "rows")


def vendor_firms(flat: DataFrame) -> DataFrame:
    """Each spelling of a vendor name in flat rows, the firm it denotes, and its quote rows."""
    return firm_names(flat.groupBy(F.col("vendor_name").alias("spelling")).agg(F.count("*").alias("rows")))


def _pair_counts(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Pairs of rows that agree on ``keys``: all of them, and those of one name in each script."""
    groups = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.count_if("indic").alias("d"))
    pairs = F.struct(
        F.coalesce(F.sum(F.expr("n * (n - 1) div 2")), F.lit(0)).alias("all"), F.coalesce(F.sum(F.expr("d * (n - d)")), F.lit(0)).alias("cross_script")
    )
    return groups.agg(pairs.alias(name))


def resolution_quality(firms: DataFrame, registry: DataFrame) -> DataFrame:
    """Precision and recall of ``firm_name`` against the tax numbers in ``registry`` (name,
    tax_no), for all pairs of registrations, those across scripts and the others."""
    known = registry.where(strip_unicode(F.col("tax_no")) != "").select(F.col("name").alias("spelling"), "tax_no")
    rows = materialize(
        known.join(firms, "spelling").select("tax_no", "firm_name", F.col("spelling").rlike(DEVANAGARI).alias("indic"))
    )
    counts = {"true_pairs": ["tax_no"], "found_pairs": ["firm_name"], "matched_pairs": ["tax_no", "firm_name"]}
    parts = [_pair_counts(rows, keys, name) for name, keys in counts.items()]
    one = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in counts]
    )
    scopes = {
        "all": lambda c: F.col(c)["all"],
        "cross_script": lambda c: F.col(c)["cross_script"],
        "same_script": lambda c: F.col(c)["all"] - F.col(c)["cross_script"],
    }
    entries = F.array(*[F.struct(F.lit(s).alias("scope"), *[of(c).alias(c) for c in counts]) for s, of in scopes.items()])
    share = lambda of: F.try_divide("matched_pairs", of)
    return one.select(F.inline(entries)).select("*", share("found_pairs").alias("precision"), share("true_pairs").alias("recall"))
