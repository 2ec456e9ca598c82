"""Further analyses of processed rows: suspicious awards, per-bid and per-vendor
profiles, name variants, rank disagreements and per-buyer or per-category shares.

All are grouped aggregates (combined map-side); distinct counts go through
pre-deduplicated pairs, and no group is collected whole except where the output
itself lists its members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions import normalize_name, strip_unicode
from tenderlens.operators.anomalies import lowest_two_prices, positive
from tenderlens.operators.insights import bid_gaps
from tenderlens.operators.quantiles import exact_median


def _pos_price():
    return F.when(positive(F.col("vendor_price")), F.col("vendor_price"))


def _is_l1() -> F.Column:
    return F.upper(strip_unicode(F.col("vendor_rank"))) == "L1"


def suspicious_awards(processed: DataFrame) -> DataFrame:
    """Bids with a row flagged winner-not-lowest: lowest quote, winning price,
    winners, flagged rows and the excess over the lowest quote in percent."""
    flag = F.col("anomaly_winner_not_lowest")
    per_bid = processed.groupBy("bid_id").agg(
        F.min(_pos_price()).alias("lowest_quote"),
        F.max(F.when(flag, F.col("winner_price"))).alias("winner_price"),
        F.array_sort(F.collect_set(F.when(flag, F.col("winner_name")))).alias("winners"),
        F.count_if(flag).alias("flagged_rows"),
    )
    return per_bid.where(F.col("flagged_rows") > 0).select(
        "bid_id", "lowest_quote", "winner_price", "winners", "flagged_rows",
        ((F.col("winner_price") - F.col("lowest_quote")) / F.col("lowest_quote") * 100).alias("excess_pct"),
    )


def bid_competition_profile(processed: DataFrame) -> DataFrame:
    """One row per bid: rows, scrapes, vendors, positive quotes, L1, L2, gap,
    winners and whether any anomaly was flagged."""
    base = processed.groupBy("bid_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("rec_seq").alias("scrapes"),
        F.count_distinct(F.when(F.col("vendor_name") != "", F.col("vendor_name"))).alias("vendors"),
        F.count_if(positive(F.col("vendor_price"))).alias("positive_quotes"),
        F.array_sort(F.collect_set(F.when(F.col("winner_name") != "", F.col("winner_name")))).alias("winners"),
        F.max(F.col("anomaly_count") > 0).alias("any_anomaly"),
    )
    lows = lowest_two_prices(processed).select("bid_id", "l1", F.col("l2_distinct").alias("l2"))
    joined = base.join(lows, "bid_id", "left")
    return joined.select(
        "bid_id", "rows", "scrapes", "vendors", "positive_quotes", "l1", "l2",
        ((F.col("l2") - F.col("l1")) / F.col("l1") * 100).alias("gap_pct"),
        "winners", "any_anomaly",
    )


def vendor_win_profile(processed: DataFrame) -> DataFrame:
    """Per normalised vendor: quote rows, bids quoted, bids won among them, L1
    rows and win rate."""
    named = processed.where(F.col("vendor_name") != "")
    per_vendor = named.groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("quote_rows"),
        F.count_if(_is_l1()).alias("l1_rows"),
    )
    quoted = named.select("vendor_name", "bid_id").distinct()
    won = processed.select(F.col("winner_name").alias("vendor_name"), "bid_id").distinct()
    wins = quoted.join(won.withColumn("_won", F.lit(True)), ["vendor_name", "bid_id"], "left")
    bids = wins.groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("bids_quoted"), F.count_if(F.coalesce("_won", F.lit(False))).alias("bids_won")
    )
    return per_vendor.join(bids, "vendor_name").select(
        "vendor_name", "quote_rows", "bids_quoted", "bids_won", "l1_rows",
        (F.col("bids_won") / F.col("bids_quoted")).alias("win_rate"),
    )


def vendor_name_variants(flat: DataFrame) -> DataFrame:
    """Raw spellings under each normalised vendor name (but '' and 'none')."""
    pairs = flat.select(normalize_name(F.col("vendor_name")).alias("norm"), F.col("vendor_name").alias("raw"))
    spellings = pairs.where(~F.col("norm").isin("", "none")).groupBy("norm", "raw").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return spellings.groupBy("norm").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_rows").alias("raw_rows"),
        F.array_sort(F.collect_list("raw")).alias("raw_names"),
    ).select(F.col("norm").alias("vendor_name"), "spellings", "raw_rows", "raw_names")


def rank_price_disagreement(cleaned: DataFrame) -> DataFrame:
    """Bids where a quote labelled L1 is above the bid's lowest positive quote."""
    per_bid = cleaned.groupBy("bid_id").agg(
        F.count_if(_is_l1()).alias("l1_rows"),
        F.max(F.when(_is_l1(), F.col("vendor_price"))).alias("l1_max_price"),
        F.min(_pos_price()).alias("lowest_price"),
    )
    return per_bid.where(
        (F.col("l1_rows") > 0) & F.col("lowest_price").isNotNull() & (F.col("l1_max_price") > F.col("lowest_price"))
    )


def buyer_anomaly_rates(processed: DataFrame) -> DataFrame:
    """Per exact buyer text: distinct bids, bids flagged with an anomaly, and the share."""
    pairs = processed.groupBy("buyer", "bid_id").agg(F.max(F.col("anomaly_count") > 0).alias("_flagged"))
    return pairs.groupBy("buyer").agg(
        F.count(F.lit(1)).alias("bids"), F.count_if("_flagged").alias("flagged_bids")
    ).withColumn("flagged_share", F.col("flagged_bids") / F.col("bids"))


def category_winner_concentration(rows: DataFrame) -> DataFrame:
    """Per category: awarded bids, distinct winners, the top winner and its share."""
    awarded = rows.where(
        F.col("category").isNotNull() & F.col("bid_id").isNotNull() & F.col("winner_name").isNotNull()
    )
    triples = awarded.select("category", "winner_name", "bid_id").distinct()
    per_winner = triples.groupBy("category", "winner_name").agg(F.count(F.lit(1)).alias("_wins"))
    winners = per_winner.groupBy("category").agg(
        F.count(F.lit(1)).alias("winners"),
        F.min_by("winner_name", F.struct(F.negative("_wins"), F.col("winner_name"))).alias("top_winner"),
        F.max("_wins").alias("top_wins"),
    )
    bids = awarded.select("category", "bid_id").distinct().groupBy("category").agg(
        F.count(F.lit(1)).alias("awarded_bids")
    )
    return bids.join(winners, "category").select(
        "category", "awarded_bids", "winners", "top_winner", "top_wins",
        (F.col("top_wins") / F.col("awarded_bids") * 100).alias("top_share"),
    )


def duplicate_quote_bids(cleaned: DataFrame) -> DataFrame:
    """Bids with repeated vendor rows: duplicate rows, duplicated vendors, scrapes."""
    dup = F.col("is_duplicate")
    per_bid = cleaned.groupBy("bid_id").agg(
        F.count_if(dup).alias("duplicate_rows"),
        F.count_distinct(F.when(dup, F.col("vendor_name"))).alias("duplicated_vendors"),
        F.count_distinct("rec_seq").alias("scrapes"),
    )
    return per_bid.where(F.col("duplicate_rows") > 0)


def single_bidder_share_by_category(rows: DataFrame) -> DataFrame:
    """Per category: distinct bids, those flagged single-bidder, and the percent."""
    pairs = (
        rows.where(F.col("category").isNotNull() & F.col("bid_id").isNotNull())
        .groupBy("category", "bid_id")
        .agg(F.max("anomaly_single_bidder").alias("_single"))
    )
    return pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("bids"), F.count_if("_single").alias("single_bidder_bids")
    ).withColumn("single_bidder_pct", F.lit(100.0) * F.col("single_bidder_bids") / F.col("bids"))


def category_gaps(rows: DataFrame) -> DataFrame:
    """(category, bid_id, gap) for every bid with a gap and every category among its rows."""
    gaps = bid_gaps(rows)
    cats = rows.where(F.col("category").isNotNull() & F.col("bid_id").isNotNull()).select(
        "category", "bid_id"
    ).distinct()
    return cats.join(gaps, "bid_id")


def price_gap_by_category(rows: DataFrame) -> DataFrame:
    """Per category: bids with a gap, and their average and exact median gap."""
    cg = category_gaps(rows)
    stats = cg.groupBy("category").agg(
        F.count(F.lit(1)).alias("bids_with_gap"), F.avg("gap").alias("average_gap")
    )
    med = exact_median(cg, "gap", ["category"], out="median_gap")
    return stats.join(med, "category").select("category", "bids_with_gap", "average_gap", "median_gap")


# Approximate figures -----------------------------------------------------------

def approx_price_gap_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count of bids with a gap; approximate 50th, 90th and 99th percentiles,
    with rank error at most 1/accuracy."""
    gaps = bid_gaps(rows)
    return gaps.agg(
        F.count(F.lit(1)).alias("gap_count"),
        F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select("gap_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_vendors(processed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact count of named vendor rows; HyperLogLog++ estimate of distinct vendors."""
    named = processed.where(F.col("vendor_name") != "")
    return named.agg(
        F.count(F.lit(1)).alias("vendor_rows"),
        F.approx_count_distinct("vendor_name", rsd).alias("approx_vendors"),
    )


def approx_top_winners(rows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` winners with the most distinct bids won.

    Counts come from a grouped aggregate combined map-side, so they are exact;
    the top ``n`` is taken with a bounded ordered limit.
    """
    pairs = (
        rows.where(F.col("bid_id").isNotNull() & F.col("winner_name").isNotNull())
        .select("winner_name", "bid_id").distinct()
    )
    counts = pairs.groupBy("winner_name").agg(F.count(F.lit(1)).alias("approx_wins"))
    return counts.orderBy(F.desc("approx_wins"), F.asc("winner_name")).limit(n).select(
        F.col("winner_name").alias("vendor_name"), "approx_wins"
    )


def approx_gap_median_by_category(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: exact count of bids with a gap and an approximate median gap."""
    cg = category_gaps(rows)
    return cg.groupBy("category").agg(
        F.count(F.lit(1)).alias("bids_with_gap"),
        F.percentile_approx("gap", 0.5, accuracy).alias("approx_median"),
    )


# Vendor entities -----------------------------------------------------------------

# Legal-form words dropped from a firm key, alone or fused ("privatelimited").
LEGAL_FORM_WORDS = [
    "private", "limited", "pvt", "ltd", "corporation", "corp", "incorporated", "inc",
    "company", "co", "llp", "llc", "p",
]


def _fold_accents():
    from pyspark import cloudpickle
    from pyspark.sql.functions import pandas_udf

    from tenderlens.functions import folding

    # Executors run the folding function without this package installed.
    cloudpickle.register_pickle_by_value(folding)
    return pandas_udf(folding.fold_accents, "string")


def firm_key(name: F.Column) -> F.Column:
    """A key shared by spellings of one firm: accents folded, '&' read as 'and',
    punctuation dropped, and legal-form words (also fused) removed, with an 'and' before them."""
    s = F.lower(_fold_accents()(name))
    s = F.regexp_replace(s, "&", " and ")
    s = F.regexp_replace(s, r"[^\p{L}\p{M}\p{N}]+", " ")
    words = "|".join(sorted(LEGAL_FORM_WORDS, key=len, reverse=True))
    s = F.regexp_replace(s, r"(?<![\p{L}\p{M}\p{N}])(?:" + words + r")+(?![\p{L}\p{M}\p{N}])", " ")
    s = F.regexp_replace(s, r"( +and)? *$", "")
    return F.btrim(F.regexp_replace(s, " +", " "), F.lit(" "))
