"""Unit prices of awards against what earlier awards of the same item paid.

The median of all earlier awards is exact for every day on which an item was awarded, also
if one item holds a large share of all awards. The distinct prices are sorted over the whole
cluster and cut into chunks of a fixed length. Counts per chunk and day tell in which chunk the
middle rank of a day's earlier awards lies, and only that chunk is searched for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions import clean_price
from tenderlens.functions.text import collapse_whitespace
from tenderlens.operators.dashboard import portal_date
from tenderlens.operators.skew import join_group_stats, materialize

#: a chunk holds 2 to the power of this many rows (item, unit_price, result_day)
CHUNK_BITS = 11


def awards_of_items(latest: DataFrame) -> DataFrame:
    """The awards among one record per bid: those with a title, a price and a quantity above 0,
    and a possible result date. ``item`` is the title in lower case with single spaces."""
    read = latest.select(
        "bid_id", "rec_seq",
        F.trim(collapse_whitespace(F.lower("bid.title"))).alias("item"),
        portal_date(F.col("result.result_date")).alias("result_day"),
        clean_price(F.col("result.winner_price")).alias("price"),
        clean_price(F.col("bid.quantity")).alias("amount"),
    )
    return read.where("item != '' and price > 0 and amount > 0 and result_day is not null").select(
        "bid_id", "rec_seq", "item", "result_day", (F.col("price") / F.col("amount")).alias("unit_price")
    )


def earlier_medians(awards: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """One row per item and day of an award: ``awards`` on that day, ``earlier_awards`` of the
    item on all days before, and their exact ``earlier_median`` (null without any)."""
    order = ["item", "unit_price", "result_day"]
    ranked = materialize(
        awards.groupBy(*order).agg(F.count("*").alias("n"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("chunk", F.shiftright(F.monotonically_increasing_id(), chunk_bits))
    )

    def before(partition: list[str], by: str):
        rows = Window.partitionBy(*partition).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return lambda column: F.coalesce(F.sum(column).over(rows), F.lit(0))

    days = materialize(
        ranked.groupBy("item", "result_day").agg(F.sum("n").alias("awards"))
        .withColumn("earlier_awards", before(["item"], "result_day")("awards"))
    )
    # Every chunk of an item meets every day of the item; days are few, and the chunks of a
    # frequent item are dealt out before their days are listed.
    calendar = days.groupBy("item").agg(F.collect_list(F.struct("result_day", "earlier_awards")).alias("days"))
    counts = ranked.groupBy("item", "chunk", "result_day").agg(F.sum("n").alias("n"))
    cells = (
        ranked.select("item", "chunk").distinct().join(calendar, "item").repartition("item", "chunk")
        .select("item", "chunk", F.inline("days"))
        .join(counts, ["item", "chunk", "result_day"], "left")
        .withColumn("here", before(["item", "chunk"], "result_day")("n"))
        .withColumn("below", before(["item", "result_day"], "chunk")("here"))
    )
    middle = F.array(F.floor((F.col("earlier_awards") - 1) / 2), F.floor(F.col("earlier_awards") / 2))
    wanted = (
        cells.where("here > 0")
        .select("item", "chunk", "result_day", "here", F.explode(middle).alias("rank"), "below")
        .withColumn("rank", F.col("rank") - F.col("below"))
        .where("rank >= 0 and rank < here")
    )
    rows = ranked.groupBy("item", "chunk").agg(
        F.sort_array(F.collect_list(F.struct("unit_price", F.col("result_day").alias("day"), "n"))).alias("rows")
    )

    def step(found, row):
        passed = found["value"].isNotNull() | (row["day"] >= F.col("result_day"))
        hit = found["rank"] < row["n"]
        return F.when(passed, found).otherwise(F.struct(
            (found["rank"] - row["n"]).alias("rank"), F.when(hit, row["unit_price"]).alias("value")
        ))

    start = F.struct(F.col("rank").cast("long").alias("rank"), F.lit(None).cast("double").alias("value"))
    medians = (
        wanted.join(rows, ["item", "chunk"])
        .select("item", "result_day", F.aggregate("rows", start, step)["value"].alias("value"))
        .groupBy("item", "result_day").agg(F.avg("value").alias("earlier_median"))
    )
    return days.join(medians, ["item", "result_day"], "left")


def award_price_benchmark(latest: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """One row per award: its unit price, and its ratio to the median unit price of the awards of
    the same item on earlier days. Units of measure are not compared."""
    awards = materialize(awards_of_items(latest))
    medians = earlier_medians(awards, chunk_bits)
    return join_group_stats(awards, medians, ["item", "result_day"], "awards", ["rec_seq"]).select(
        "bid_id", "rec_seq", "item", "result_day", "unit_price", "earlier_awards", "earlier_median",
        (F.col("unit_price") / F.col("earlier_median")).alias("ratio"),
    )
