"""Nested bid records to flat rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.schemas import (
    BID_FIELDS,
    EVALUATION_FLAT,
    RESULT_COUNT_FIELDS,
    RESULT_FIELDS,
    RESULT_FLAT,
)


def result_is_empty(result) -> F.Column:
    """A result that is null or has every field null counts as no result."""
    all_null = F.lit(True)
    for f in RESULT_FIELDS:
        all_null = all_null & result[f].isNull()
    return result.isNull() | all_null


def flatten_bids(records: DataFrame, keys: Sequence[str] = ("rec_seq",)) -> DataFrame:
    """One row per evaluation, or one placeholder row for a record without any.

    ``records`` has the key columns and nested ``bid``, ``result`` and
    ``evaluations``. A null bid gives '' for all bid fields; no result gives
    '', '', 0, 0, ''; the placeholder row has '' vendor fields. The record's own
    ``bid.bid_id`` wins over the children's. Other explicit nulls stay null.
    Rows = sum over records of max(1, number of evaluations).
    """
    keys = list(keys)
    exploded = records.select(
        *keys,
        "bid",
        "result",
        F.posexplode_outer("evaluations").alias("__pos", "__ev"),
    )
    bid, res, ev = F.col("bid"), F.col("result"), F.col("__ev")
    no_result = result_is_empty(res)
    placeholder = F.col("__pos").isNull()
    cols = [*map(F.col, keys), F.coalesce(F.col("__pos"), F.lit(0)).cast("int").alias("pos")]
    for f in BID_FIELDS:
        cols.append(F.when(bid.isNull(), F.lit("")).otherwise(bid[f]).alias(f))
    for f in RESULT_FLAT:
        default = F.lit(0).cast("long") if f in RESULT_COUNT_FIELDS else F.lit("")
        cols.append(F.when(no_result, default).otherwise(res[f]).alias(f))
    for f in EVALUATION_FLAT:
        cols.append(F.when(placeholder, F.lit("")).otherwise(ev[f]).alias(f))
    return exploded.select(*cols)


def flatten_bids_sql() -> str:
    """Reference SQL (DuckDB) for :func:`flatten_bids` over a ``tender_records`` view."""
    from pathlib import Path

    return (Path(__file__).with_name("flatten_bids.sql")).read_text(encoding="utf-8")
