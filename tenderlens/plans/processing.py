"""Records to processed rows, and the CSV round trip the report reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tenderlens.operators.anomalies import DEFAULT_GAP_THRESHOLD, process_flat
from tenderlens.operators.records import flatten_bids
from tenderlens.schemas import processed_schema
from tenderlens.sources.processed_csv import read_csv_exact, read_processed, write_csv

RECORD_KEY = (("rec_seq", T.LongType()), ("pos", T.IntegerType()))
LINE_KEY = (("line_id", T.LongType()), ("pos", T.IntegerType()))
CARD_KEY = (("crawl_id", T.StringType()), ("pos", T.LongType()))


def processed_rows(
    records: DataFrame, keys: Sequence[str] = ("rec_seq",), threshold: float = DEFAULT_GAP_THRESHOLD
) -> DataFrame:
    """Flatten, clean and flag all records at once: the 30 processed columns after the keys."""
    return process_flat(flatten_bids(records, keys), list(keys) + ["pos"], threshold)


def write_and_read_back(
    spark: SparkSession, processed: DataFrame, path: str, key=RECORD_KEY, missing_as_null: bool = True
) -> DataFrame:
    """Write processed rows as CSV, then read them back with the declared schema.

    With ``missing_as_null`` blanks and missing tokens come back null, as the
    report reads them; otherwise the rows come back exactly as written.
    """
    write_csv(processed, path)
    schema = processed_schema(key)
    if missing_as_null:
        return read_processed(spark, path, schema)
    return read_csv_exact(spark, path, schema)
