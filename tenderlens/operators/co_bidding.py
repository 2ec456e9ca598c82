"""Pairs of vendors that keep quoting on the same bids, a sign of collusion.

A bid with few vendors gives its pairs directly. On a large bid nearly all pairs meet
nowhere else, and listing them would grow with the square of its vendors. Pairs that also
meet on a small bid are known from there; for the others, a large bid only pairs vendors
that quote on a second large bid too, in blocks of bounded size. How often a pair meets on
large bids is then read off the lists of large bids that each of the two quotes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.text import strip_unicode
from tenderlens.operators.skew import materialize

#: vendors of a bid from which on it counts as large, and of a block of a large bid
LARGE_BID = 1000


def bid_vendors(processed: DataFrame) -> DataFrame:
    """(bid_id, vendor, won): each vendor that quotes on a bid, and whether it ever won it."""
    named = processed.where((strip_unicode(F.col("bid_id")) != "") & (F.col("bid_id") != "Unknown"))
    quote = F.struct(F.col("vendor_name").alias("vendor"), F.lit(True).alias("quoted"), F.lit(False).alias("won"))
    win = F.struct(F.col("winner_name").alias("vendor"), F.lit(False).alias("quoted"), F.lit(True).alias("won"))
    both = named.select("bid_id", F.inline(F.array(quote, win))).where(~F.col("vendor").isin("", "none"))
    return both.groupBy("bid_id", "vendor").agg(F.max("quoted").alias("quoted"), F.max("won").alias("won")).where("quoted").drop("quoted")


def _pairs(rows: DataFrame, on: list[str]) -> DataFrame:
    """Every two vendors that share the values of ``on``, the lesser name first."""
    sides = [rows.withColumnsRenamed({"vendor": f"vendor_{s}", "won": f"{s}_won"}) for s in "ab"]
    return sides[0].join(sides[1], on).where("vendor_a < vendor_b")


def _pairs_of_large_bids(rows: DataFrame, large: int) -> DataFrame:
    """The pairs of each bid, whose vendors are cut into blocks; each two blocks meet in a group of their own."""
    blocks = rows.groupBy("bid_id").agg(F.ceil(F.count("*") / large).alias("blocks"))
    cut = materialize(rows.join(blocks, "bid_id").withColumn("own", F.pmod(F.xxhash64("vendor"), "blocks")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = cut.select("bid_id", F.col("own").alias("block_a"), every.alias("block_b"), F.col("vendor").alias("vendor_a"))
    b = cut.select("bid_id", F.col("own").alias("block_b"), every.alias("block_a"), F.col("vendor").alias("vendor_b"))
    met = a.join(b, ["bid_id", "block_a", "block_b"]).where("vendor_a < vendor_b")
    return met.select("vendor_a", "vendor_b").distinct()


def co_bidding_pairs(processed: DataFrame, large: int = LARGE_BID) -> DataFrame:
    """Pairs of vendors with two or more common bids, how many of those each won, and their
    share of all bids on which at least one of the two quotes."""
    quotes = materialize(bid_vendors(processed))
    vendors = materialize(quotes.groupBy("vendor").agg(F.count("*").alias("bids")).where("bids > 1"))
    active = materialize(quotes.join(vendors.select("vendor"), "vendor"))
    large_bids = materialize(active.groupBy("bid_id").count().where(F.col("count") > large).select("bid_id"))
    on_large = materialize(active.join(large_bids, "bid_id"))

    small = _pairs(active.join(large_bids, "bid_id", "left_anti"), ["bid_id"]).groupBy("vendor_a", "vendor_b").agg(
        F.count("*").alias("common"), F.count_if("a_won").alias("a_wins"), F.count_if("b_won").alias("b_wins")
    )
    met = on_large.groupBy("vendor").agg(
        F.collect_list("bid_id").alias("met"), F.collect_list(F.when(F.col("won"), F.col("bid_id"))).alias("wins")
    )
    profile = materialize(vendors.join(met, "vendor", "left"))
    repeated = on_large.join(profile.where(F.size("met") > 1).select("vendor"), "vendor", "left_semi")
    candidates = materialize(
        small.unionByName(_pairs_of_large_bids(repeated, large), allowMissingColumns=True)
        .groupBy("vendor_a", "vendor_b")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("common", "a_wins", "b_wins")])
    )
    for side in "ab":
        named = profile.withColumnsRenamed({c: f"{c}_{side}" for c in ("bids", "met", "wins")})
        candidates = candidates.join(named.withColumnRenamed("vendor", f"vendor_{side}"), f"vendor_{side}")

    def shared(one: str, other: str) -> Column:
        return F.coalesce(F.size(F.array_intersect(one, other)).cast("long"), F.lit(0))

    both = F.when(F.col("met_a").isNotNull() & F.col("met_b").isNotNull(), shared("met_a", "met_b")).otherwise(0)
    counted = candidates.withColumn("common_bids", F.col("common") + both).where("common_bids > 1")
    wins = [
        (F.col(f"{s}_wins") + F.when(both > 0, shared(f"wins_{s}", f"met_{o}")).otherwise(0)).alias(f"{s}_wins")
        for s, o in ("ab", "ba")
    ]
    overlap = F.col("common_bids") / (F.col("bids_a") + F.col("bids_b") - F.col("common_bids"))
    return counted.select("vendor_a", "vendor_b", "common_bids", *wins, overlap.alias("overlap"))
