"""Batch jobs with committed progress that resume after a stop.

Each job works through its table in ascending key ranges and commits after
every batch; a restart goes on from the last committed key. The registered jobs run twice
on one state folder, the first run stopping halfway as an interrupted run
would, and return the output of the resumed run, which equals one full run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlens.sources.tables import read_table
from tenderlens.streaming.captures import extract_in_batches
from tenderlens.streaming.records import process_in_batches
from tenderlens.workspace import run_folder

DEFAULT_BATCHES = 6


def resume_processing_after_stop(spark: SparkSession, folder: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Process tender_records in rec_seq batches; stop halfway, resume, return the rows."""
    records = read_table(spark, folder, "tender_records")
    root = run_folder(spark, "resume_processing")
    process_in_batches(spark, records, root, batches, stop_after=batches // 2)
    return process_in_batches(spark, records, root, batches).result()


def resume_extraction_after_stop(spark: SparkSession, folder: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Extract records from captures in seq batches; stop halfway, resume, return the records."""
    from pyspark.sql import functions as F

    from tenderlens.schemas import BID_FIELDS

    caps = read_table(spark, folder, "captures")
    root = run_folder(spark, "resume_extraction")
    extract_in_batches(spark, caps, root, batches, stop_after=batches // 2)
    recs = extract_in_batches(spark, caps, root, batches).result()
    return recs.select("crawl_id", "pos", *[F.col("bid")[f].alias(f) for f in BID_FIELDS], "result", "evaluations")
