"""Report figures over processed rows: competition, price gaps, winners, categories.

The report functions read processed rows as they come back from CSV, where blank
text and missing-value tokens are null, so null ids, names and categories are
left out of groups. Orders among equal counts are broken by name.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions import round2
from tenderlens.operators.anomalies import lowest_two_prices, positive
from tenderlens.operators.quantiles import exact_median
from tenderlens.operators.skew import materialize
from tenderlens.schemas import REPORT_TYPE

ROW_KEYS = ("rec_seq", "pos", "line_id", "crawl_id", "card_rank")
#: The columns that report figures are made of, besides the anomaly flags.
FIGURE_COLUMNS = ("bid_id", "category", "vendor_name", "vendor_price", "winner_name")


def report_columns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in ROW_KEYS]


def figure_rows(rows: DataFrame) -> DataFrame:
    """The columns of ``rows`` that report figures need, written once for all figures."""
    kept = [c for c in rows.columns if c in FIGURE_COLUMNS or c in anomaly_columns(rows)]
    return materialize(rows.select(F.lit(True).alias("row"), *kept))


def overview(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """total_bids (distinct non-null ids; 0 without that column), total_rows and the column
    list (``columns``, if ``rows`` are only some of them)."""
    cols = report_columns(rows) if columns is None else columns
    bid_id = F.col("bid_id") if "bid_id" in rows.columns else F.lit(None)
    return rows.agg(
        F.count_distinct(bid_id).alias("total_bids"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select(
        "total_bids", "total_rows",
        F.array(*[F.lit(c) for c in cols]).cast("array<string>").alias("columns"),
    )


def vendors_per_bid(rows: DataFrame) -> DataFrame:
    """Distinct non-null vendor names per non-null bid id (0 is possible)."""
    pairs = rows.where(F.col("bid_id").isNotNull()).select("bid_id", "vendor_name").distinct()
    return pairs.groupBy("bid_id").agg(F.count("vendor_name").alias("vendors"))


def multi_bidder_share(rows: DataFrame) -> DataFrame:
    """Percent of bids with more than three distinct vendors, to 2 places; 0 without bids."""
    per_bid = vendors_per_bid(rows)
    agg = per_bid.agg(
        F.count(F.lit(1)).alias("groups"), F.count_if(F.col("vendors") > 3).alias("multi")
    )
    pct = F.when(
        F.col("groups") > 0, round2(F.lit(100.0) * F.col("multi") / F.col("groups"))
    ).otherwise(F.lit(0.0))
    return agg.select(pct.alias("multi_bidder_percentage"))


def competition_band(rows: DataFrame) -> DataFrame:
    """Grade the multi-bidder share: above 50 healthy, above 25 moderate, else low."""
    pct = F.col("multi_bidder_percentage")
    return multi_bidder_share(rows).select(
        pct,
        F.when(pct > 50, "healthy").when(pct > 25, "moderate").otherwise("low").alias("band"),
    )


def bid_gaps(rows: DataFrame) -> DataFrame:
    """Per non-null bid: the percent gap between its two lowest distinct positive quotes."""
    lows = lowest_two_prices(rows.where(F.col("bid_id").isNotNull()))
    return lows.where(F.col("l2_distinct").isNotNull()).select(
        "bid_id",
        ((F.col("l2_distinct") - F.col("l1")) / F.col("l1") * F.lit(100.0)).alias("gap"),
    )


def price_gap_stats(rows: DataFrame) -> DataFrame:
    """average, median, min and max of the per-bid gaps, to 2 places; zeros without gaps."""
    gaps = bid_gaps(rows)
    median = exact_median(gaps, "gap").select("median")
    stats = gaps.agg(
        F.avg("gap").alias("average"), F.min("gap").alias("min"), F.max("gap").alias("max")
    )
    return stats.select(
        F.coalesce(round2(F.col("average")), F.lit(0.0)).alias("average"),
        F.coalesce(round2(median.scalar()), F.lit(0.0)).alias("median"),
        F.coalesce(round2(F.col("min")), F.lit(0.0)).alias("min"),
        F.coalesce(round2(F.col("max")), F.lit(0.0)).alias("max"),
    )


def repeat_winners(rows: DataFrame, min_wins: int = 2) -> DataFrame:
    """Winners of at least ``min_wins`` distinct bids, most wins first, then by name."""
    pairs = (
        rows.where(F.col("bid_id").isNotNull() & F.col("winner_name").isNotNull())
        .select("winner_name", "bid_id").distinct()
    )
    wins = pairs.groupBy("winner_name").agg(
        F.count(F.lit(1)).alias("win_count"),
        F.array_sort(F.collect_list("bid_id")).alias("bid_ids"),
    )
    return (
        wins.where(F.col("win_count") >= min_wins)
        .select(F.col("winner_name").alias("vendor_name"), "win_count", "bid_ids")
        .orderBy(F.desc("win_count"), F.asc("vendor_name"))
    )


def category_distribution(rows: DataFrame) -> DataFrame:
    """Distinct bids per non-null category, largest first, then by name."""
    pairs = rows.where(F.col("category").isNotNull()).select("category", "bid_id").distinct()
    return (
        pairs.groupBy("category")
        .agg(F.count(F.lit(1)).alias("bid_count"))
        .orderBy(F.desc("bid_count"), F.asc("category"))
    )


def anomaly_columns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c.startswith("anomaly_") and c != "anomaly_count"]


def anomaly_totals(rows: DataFrame) -> DataFrame:
    """Flagged rows for each anomaly_ column (but anomaly_count), in column order."""
    cols = anomaly_columns(rows)
    spark = rows.sparkSession
    if not cols:
        return spark.createDataFrame([], "anomaly string, flagged_rows bigint")
    counts = rows.agg(*[F.count_if(F.col(c)).alias(c) for c in cols])
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(c).alias("anomaly"), F.col(c).alias("flagged_rows"))
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.inline(entries)).select("anomaly", "flagged_rows")


def top_repeat_winners(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` repeat winners with their rank, and how many are left over."""
    winners = repeat_winners(rows)
    total = winners.agg(F.count(F.lit(1))).scalar()
    top = winners.limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("win_count"), F.asc("vendor_name"))).cast("int"),
    )
    return ranked.select(
        "rank", "vendor_name", "win_count",
        F.greatest(total - F.lit(n), F.lit(0)).cast("long").alias("remaining"),
    )


def top_categories(rows: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` categories by distinct bids, and how many are left over."""
    cats = category_distribution(rows)
    total = cats.agg(F.count(F.lit(1))).scalar()
    ranked = cats.limit(n).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("bid_count"), F.asc("category"))).cast("int")
    )
    return ranked.select(
        "rank", "category", "bid_count",
        F.greatest(total - F.lit(n), F.lit(0)).cast("long").alias("remaining"),
    )


def _listed(rows: DataFrame, count: str, name: str) -> DataFrame:
    """All rows as one array of structs, the greatest ``count`` first, then by ``name``."""
    order = F.struct(F.negative(count).alias("minus"), F.col(name).alias("name"), F.struct(*rows.columns).alias("row"))
    return rows.agg(F.transform(F.array_sort(F.collect_list(order)), lambda e: e["row"]).alias("listed"))


def summary_report(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The one-row report: overview, competition, pricing, vendors, categories, anomalies.

    A figure whose columns ``rows`` lacks is 0, an empty list or an empty map; anomalies is
    null without anomaly columns. ``columns`` is the column list that the report shows, if
    ``rows`` are only some of them. The figures are put together on an executor.
    """
    absent = {
        "competition": F.struct(F.lit(0.0).alias("multi_bidder_percentage")),
        "pricing": F.struct(F.struct(*[F.lit(0.0).alias(c) for c in ("average", "median", "min", "max")]).alias("l1_l2_gap")),
        "vendors": F.struct(F.array().cast(REPORT_TYPE["vendors"].dataType["repeat_winners"].dataType).alias("repeat_winners")),
        "categories": F.create_map().cast("map<string,bigint>"),
        "anomalies": F.lit(None).cast("map<string,bigint>"),
    }
    parts = [overview(rows, columns).select(F.struct("total_bids", "total_rows", "columns").alias("overview"))]
    have = "bid_id" in rows.columns
    if have and "vendor_name" in rows.columns:
        parts.append(multi_bidder_share(rows).select(F.struct("multi_bidder_percentage").alias("competition")))
    if have and "vendor_price" in rows.columns:
        gap = F.struct("average", "median", "min", "max").alias("l1_l2_gap")
        parts.append(price_gap_stats(rows).select(F.struct(gap).alias("pricing")))
    if have and "winner_name" in rows.columns:
        winners = _listed(repeat_winners(rows), "win_count", "vendor_name")
        parts.append(winners.select(F.struct(F.col("listed").alias("repeat_winners")).alias("vendors")))
    if have and "category" in rows.columns:
        categories = _listed(category_distribution(rows), "bid_count", "category")
        parts.append(categories.select(F.map_from_entries("listed").alias("categories")))
    if flags := anomaly_columns(rows):
        totals = F.create_map(*[x for c in flags for x in (F.lit(c), F.count_if(F.col(c)))])
        parts.append(rows.agg(totals.alias("anomalies")))
    together = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    found = together.agg(*[F.first(c, ignorenulls=True).alias(c) for c in together.columns])
    return found.select("overview", *[F.coalesce(c, other).alias(c) if c in found.columns else other.alias(c) for c, other in absent.items()])


#: What the two run summaries below are made of.
SUMMARY_COLUMNS = ("bid_id", "vendor_name", "vendor_price", "is_complete", "is_duplicate", "anomaly_count")


def processing_summary(processed: DataFrame) -> DataFrame:
    """Rows, distinct bids and vendors, completeness percent, duplicate and anomalous rows."""
    agg = processed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("bid_id").alias("unique_bids"),
        F.count_distinct("vendor_name").alias("unique_vendors"),
        F.count_if("is_complete").alias("_complete"),
        F.count_if("is_duplicate").alias("duplicate_rows"),
        F.count_if(F.col("anomaly_count") > 0).alias("anomalous_rows"),
    )
    pct = F.when(
        F.col("total_rows") > 0, F.lit(100.0) * F.col("_complete") / F.col("total_rows")
    ).otherwise(F.lit(0.0))
    return agg.select(
        "total_rows", "unique_bids", "unique_vendors", pct.alias("complete_pct"),
        "duplicate_rows", "anomalous_rows",
    )


def price_statistics(processed: DataFrame) -> DataFrame:
    """Min, max, mean and exact median of positive vendor quotes; no row without any."""
    quotes = processed.where(positive(F.col("vendor_price"))).select("vendor_price")
    median = exact_median(quotes, "vendor_price").select("median")
    agg = quotes.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("vendor_price").alias("min_price"),
        F.max("vendor_price").alias("max_price"),
        F.avg("vendor_price").alias("mean_price"),
    )
    return agg.where(F.col("_n") > 0).select(
        "min_price", "max_price", "mean_price", median.scalar().alias("median_price")
    )


def anomaly_profile(processed: DataFrame) -> DataFrame:
    """Rows flagged not-lowest; bids flagged single-bidder and large-gap; rows with 1+ and 2+ flags."""
    return processed.agg(
        F.count_if("anomaly_winner_not_lowest").alias("winner_not_lowest_rows"),
        F.count_distinct(F.when(F.col("anomaly_single_bidder"), F.col("bid_id"))).alias("single_bidder_bids"),
        F.count_distinct(F.when(F.col("anomaly_large_gap"), F.col("bid_id"))).alias("large_gap_bids"),
        F.count_if(F.col("anomaly_count") >= 1).alias("rows_with_flag"),
        F.count_if(F.col("anomaly_count") >= 2).alias("rows_with_two_flags"),
    )


def cleaning_profile(records: DataFrame, cleaned: DataFrame, flat_columns: int = 24) -> DataFrame:
    """Records read, flat shape, price ranges, distinct names, complete and duplicate rows."""
    records_read = records.agg(F.count(F.lit(1))).scalar()
    return cleaned.agg(
        F.count(F.lit(1)).alias("flat_rows"),
        F.min("vendor_price").alias("vendor_price_min"),
        F.max("vendor_price").alias("vendor_price_max"),
        F.min("winner_price").alias("winner_price_min"),
        F.max("winner_price").alias("winner_price_max"),
        F.count_distinct("vendor_name").alias("distinct_vendor_names"),
        F.count_distinct("winner_name").alias("distinct_winner_names"),
        F.count_if("is_complete").alias("complete_rows"),
        F.count_if("is_duplicate").alias("duplicate_rows"),
    ).select(
        records_read.alias("records_read"), "flat_rows",
        F.lit(flat_columns).cast("int").alias("flat_columns"),
        "vendor_price_min", "vendor_price_max", "winner_price_min", "winner_price_max",
        "distinct_vendor_names", "distinct_winner_names", "complete_rows", "duplicate_rows",
    )
