"""Counts of bids and anomaly flags by opening month and category, with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.text import strip_unicode

#: The three forms in which the portal writes dates, as a pattern and the format of the date in it.
DATE_FORMS = [
    (r"^([0-9]{2}-[0-9]{2}-[0-9]{4})(?: [0-9]{2}:[0-9]{2} [AP]M)?\z", "dd-MM-yyyy"),
    (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyy-MM-dd"),
]
FLAGS = {
    "winner_not_lowest": "anomaly_winner_not_lowest",
    "single_bidder": "anomaly_single_bidder",
    "large_gap": "anomaly_large_gap",
}


def portal_date(text: Column) -> Column:
    """The day a portal date names; null for other text and impossible dates."""
    day = strip_unicode(text)
    found = [F.try_to_date(F.nullif(F.regexp_extract(day, pattern, 1), F.lit("")), form) for pattern, form in DATE_FORMS]
    return F.coalesce(*found)


def anomaly_dashboard(processed: DataFrame, record_key: str = "rec_seq") -> DataFrame:
    """One row per month and category, per month, per category and in total.

    Each record is one bid; a flag holds for it if it holds on any of its rows. Months
    without a readable opening date are ``unknown``.
    """
    month = F.coalesce(F.date_format(portal_date(F.col("start_date")), "yyyy-MM"), F.lit("unknown"))
    bids = processed.groupBy(record_key).agg(
        F.first("start_date").alias("start_date"), F.first("category").alias("category"),
        *[F.bool_or(column).alias(flag) for flag, column in FLAGS.items()],
    )
    anything = F.lit(False)
    for flag in FLAGS:
        anything = anything | F.col(flag)
    level = (
        F.when(F.grouping_id() == 0, "month_category").when(F.grouping_id() == 1, "month")
        .when(F.grouping_id() == 2, "category").otherwise("total")
    )
    return (
        bids.select(month.alias("month"), "category", *FLAGS, anything.alias("flagged"))
        .cube("month", "category")
        .agg(
            level.alias("level"), F.count("*").alias("bids"),
            *[F.count_if(flag).alias(flag) for flag in (*FLAGS, "flagged")],
        )
        .select("level", "month", "category", "bids", *FLAGS, "flagged", (F.col("flagged") / F.col("bids")).alias("flagged_share"))
    )
