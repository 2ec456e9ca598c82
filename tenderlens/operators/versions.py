"""The versions of each bid's record across scrapes, with the time span in which each held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.history import record_bid_id
from tenderlens.operators.ordered import previous_row, running_sum
from tenderlens.operators.records import result_is_empty
from tenderlens.operators.skew import materialize, null_safe_join
from tenderlens.schemas import BID_FIELDS, EVALUATION_FLAT, RESULT_COUNT_FIELDS, RESULT_FLAT


def record_state() -> Column:
    """A digest of all that a record's flat rows would say: equal for two records exactly if
    flattening gives them the same rows."""
    bid, result, quotes = F.col("bid"), F.col("result"), F.col("evaluations")
    no_result, blank = result_is_empty(result), {f: F.lit(0).cast("long") for f in RESULT_COUNT_FIELDS}
    no_quotes = F.array(F.struct(*[F.lit("").alias(f) for f in EVALUATION_FLAT]))
    said = F.struct(
        *[F.when(bid.isNull(), "").otherwise(bid[f]).alias(f) for f in BID_FIELDS],
        *[F.when(no_result, blank.get(f, F.lit(""))).otherwise(result[f]).alias(f) for f in RESULT_FLAT],
        F.when(F.coalesce(F.size(quotes), F.lit(0)) <= 0, no_quotes)
        .otherwise(F.transform(quotes, lambda q: F.struct(*[q[f].alias(f) for f in EVALUATION_FLAT])))
        .alias("quotes"),
    )
    return F.sha2(F.to_json(said, {"ignoreNullFields": "false"}), 256)


def with_state(records: DataFrame) -> DataFrame:
    """The records with their merge key ``bid_id`` and their ``state``."""
    return records.select(
        record_bid_id(records).alias("bid_id"), "rec_seq", "scraped_at", record_state().alias("state"),
        "bid", "result", "evaluations",
    )


def version_spans(states: DataFrame) -> DataFrame:
    """One row per version of a bid, from ``bid_id``, ``rec_seq``, ``scraped_at`` and ``state``.

    In order of ``scraped_at``, then ``rec_seq``, a record opens a version if its state is not
    that of the record before it; a state that returns later is a new version. ``rec_seq`` names
    the record that opened the version. The last version of a bid has no ``valid_to``.
    """
    order, time = ["scraped_at", "rec_seq"], F.unix_micros("scraped_at")
    rows = previous_row(states.select("bid_id", *order, "state"), ["bid_id"], order, time, ["state"])
    opens = ~F.col("__has_prev") | (F.col("state") != F.col("prev_state"))
    marked = materialize(rows.select("bid_id", *order, opens.cast("long").alias("opens")))
    spans = materialize(
        running_sum(marked, ["bid_id"], order, time, "opens", "version")
        .groupBy("bid_id", "version")
        .agg(F.min(F.struct(*order)).alias("first"), F.count("*").alias("scrapes"))
    )
    following = spans.select("bid_id", (F.col("version") - 1).alias("version"), F.col("first.scraped_at").alias("valid_to"))
    return null_safe_join(spans, following, ["bid_id", "version"], "left").select(
        "bid_id", "version", F.col("first.scraped_at").alias("valid_from"), "valid_to", "scrapes", "first.rec_seq"
    )
