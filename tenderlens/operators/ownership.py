"""Bids on which one registered firm quotes under several names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions import normalize_name
from tenderlens.functions.text import strip_unicode
from tenderlens.operators.co_bidding import bid_vendors
from tenderlens.operators.skew import join_group_stats, materialize


def same_owner_bids(processed: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per bid and tax number under which two or more of the bid's vendors are registered.

    ``registry``: name and tax_no; rows that lack either are passed over. ``sole_owner`` tells
    that nobody else quotes on the bid, ``owner_won`` that one of the names won it.
    """
    quotes = materialize(bid_vendors(processed))
    owners = (
        registry.where((strip_unicode(F.col("name")) != "") & (strip_unicode(F.col("tax_no")) != ""))
        .groupBy(normalize_name(F.col("name")).alias("vendor"))
        .agg(F.collect_set("tax_no").alias("tax_nos"))
    )
    quoting = quotes.groupBy("vendor").agg(F.count("*").alias("quotes")).join(owners, "vendor")
    registered = quotes.join(quoting.select("vendor"), "vendor", "left_semi")
    shared = (
        join_group_stats(registered, quoting, ["vendor"], "quotes", ["bid_id"])
        .select("bid_id", "vendor", "won", F.explode("tax_nos").alias("tax_no"))
        .groupBy("bid_id", "tax_no")
        .agg(F.array_sort(F.collect_list("vendor")).alias("vendor_names"), F.bool_or("won").alias("owner_won"))
        .where(F.size("vendor_names") > 1)
    )
    vendors = quotes.groupBy("bid_id").agg(F.count("*").alias("bid_vendors"))
    return shared.join(vendors, "bid_id").select(
        "bid_id", "tax_no", "vendor_names", "bid_vendors",
        (F.size("vendor_names") == F.col("bid_vendors")).alias("sole_owner"), "owner_won",
    )
