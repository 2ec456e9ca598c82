"""How long buyers take from a bid's closing to its result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.dashboard import portal_date
from tenderlens.operators.history import record_bid_id


def award_delays(records: DataFrame) -> DataFrame:
    """One row per buyer: days from closing to result of its awarded bids, and the closed
    bids that still wait for a result on the day of the last scrape (in UTC).

    Only the latest scrape of each bid counts. Bids without a readable closing date are left
    out, as are those that are still open. A null buyer is ``Unknown``.
    """
    read = F.struct(
        F.coalesce("bid.buyer", F.lit("Unknown")).alias("buyer"),
        portal_date(F.col("bid.end_date")).alias("closed"),
        portal_date(F.col("result.result_date")).alias("decided"),
    )
    latest = records.groupBy(record_bid_id(records).alias("bid_id")).agg(
        F.max_by(read, F.struct("scraped_at", "rec_seq")).alias("bid")
    )
    last_scrape = records.agg(F.max("scraped_at")).scalar()
    today = F.date_from_unix_date(F.floor(F.unix_seconds(last_scrape) / 86400).cast("int"))
    days = F.date_diff("decided", "closed").cast("long")
    waited = F.when(F.col("decided").isNull() & (F.col("closed") < today), F.date_diff(today, "closed").cast("long"))
    return (
        latest.select("bid.*")
        .select("buyer", days.alias("days"), waited.alias("waited"))
        .where("days is not null or waited is not null")
        .groupBy("buyer")
        .agg(
            F.count("days").alias("awarded"),
            # exact; its buffer holds one count for each different number of days
            F.median("days").alias("median_days"),
            F.max("days").alias("max_days"),
            F.count("waited").alias("waiting"),
            F.max("waited").alias("longest_wait_days"),
        )
    )
