"""Jobs over the tender_records table: cleaning, flags, processing and the report.

Each job takes a session and the folder holding the tables, reads what it
needs, and returns a DataFrame. Jobs that write do so under a fresh run folder
inside the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators import (
    analytics,
    anomalies,
    awards,
    cleaning,
    co_bidding,
    dashboard,
    firms,
    insights,
    ownership,
    price_benchmark,
)
from tenderlens.operators.records import flatten_bids as flatten
from tenderlens.operators.skew import materialize, spread_for_cpu
from tenderlens.plans.processing import processed_rows, write_and_read_back
from tenderlens.schemas import FLAT_COLUMNS
from tenderlens.sources.processed_csv import header_schema, write_csv
from tenderlens.sources.processed_csv import read_processed as read_csv_with_missing
from tenderlens.sources.report_json import read_report, write_report
from tenderlens.sources.tables import read_table
from tenderlens.workspace import run_folder

ROW_KEY = ["rec_seq", "pos"]


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tender_records")


def flat_rows(spark: SparkSession, folder: str) -> DataFrame:
    return flatten(records(spark, folder), ["rec_seq"])


def cleaned_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_bids(records(spark, folder), ["rec_seq"])


def processed(spark: SparkSession, folder: str) -> DataFrame:
    return processed_rows(spread_for_cpu(records(spark, folder)), ["rec_seq"])


def processed_read_back(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Processed rows written as CSV and read back, blanks and missing tokens null."""
    path = run_folder(spark, job) + "/processed"
    return write_and_read_back(spark, processed(spark, folder), path)


# Flattening and cleaning -------------------------------------------------------

def flatten_bids(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vendor evaluation, or a placeholder row per record without any."""
    return flat_rows(spark, folder)


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor and winner price text as doubles, per flat row."""
    return cleaning.clean_prices(flat_rows(spark, folder)).select(*ROW_KEY, "vendor_price", "winner_price")


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised vendor and winner names, per flat row."""
    return cleaning.normalize_names(flat_rows(spark, folder)).select(*ROW_KEY, "vendor_name", "winner_name")


def _prices_and_names(spark: SparkSession, folder: str) -> DataFrame:
    return flat_rows(spark, folder).transform(cleaning.clean_prices).transform(cleaning.normalize_names)


def flag_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each flat row had no missing value before filling."""
    return cleaning.flag_complete(_prices_and_names(spark, folder), exclude=ROW_KEY).select(
        *ROW_KEY, "is_complete"
    )


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows with nulls filled by type after price and name cleaning."""
    return cleaning.fill_missing(_prices_and_names(spark, folder), exclude=ROW_KEY).select(
        *ROW_KEY, *FLAT_COLUMNS
    )


def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose (bid_id, vendor_name) pair occurs more than once in the table."""
    filled = cleaning.fill_missing(_prices_and_names(spark, folder), exclude=ROW_KEY)
    return cleaning.flag_duplicates(filled, ROW_KEY).select(*ROW_KEY, "bid_id", "vendor_name", "is_duplicate")


def clean_bids(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning step, written as CSV; returns the cleaned rows."""
    cleaned = materialize(cleaned_rows(spark, folder))
    write_csv(cleaned, run_folder(spark, "clean_bids") + "/cleaned")
    return cleaned


# Anomaly flags -----------------------------------------------------------------

def flag_winner_not_lowest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose bid was awarded above its lowest positive quote."""
    return anomalies.flag_winner_not_lowest(cleaned_rows(spark, folder), ROW_KEY).select(
        *ROW_KEY, "bid_id", "anomaly_winner_not_lowest"
    )


def flag_single_bidder(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of bids quoted under one vendor name only."""
    return anomalies.flag_single_bidder(cleaned_rows(spark, folder), ROW_KEY).select(
        *ROW_KEY, "bid_id", "anomaly_single_bidder"
    )


def flag_large_gap(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Rows of bids whose two lowest positive quotes differ by more than ``threshold``."""
    return anomalies.flag_large_gap(cleaned_rows(spark, folder), threshold, ROW_KEY).select(
        *ROW_KEY, "bid_id", "anomaly_large_gap"
    )


def flag_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with the three anomaly flags and their count."""
    return processed(spark, folder)


def process_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten, clean and flag every record; write processed CSV and the run figures.

    Returns the processed rows as written.
    """
    out = run_folder(spark, "process_records")
    rows = write_and_read_back(spark, processed(spark, folder), out + "/processed", missing_as_null=False)
    figures = materialize(rows.select(*insights.SUMMARY_COLUMNS))
    insights.processing_summary(figures).write.mode("overwrite").json(out + "/processing_summary")
    insights.price_statistics(figures).write.mode("overwrite").json(out + "/price_statistics")
    return rows


def write_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Processed rows written as CSV, read back exactly."""
    path = run_folder(spark, "write_processed") + "/processed"
    return write_and_read_back(spark, processed(spark, folder), path, missing_as_null=False)


def read_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Processed rows read back from CSV with blanks and missing tokens as null."""
    return processed_read_back(spark, folder, "read_processed")


# Report figures over rows read back from CSV ----------------------------------

def multi_bidder_share(spark: SparkSession, folder: str) -> DataFrame:
    return insights.multi_bidder_share(processed_read_back(spark, folder, "multi_bidder_share"))


def price_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    return insights.price_gap_stats(processed_read_back(spark, folder, "price_gap_stats"))


def repeat_winners(spark: SparkSession, folder: str) -> DataFrame:
    return insights.repeat_winners(processed_read_back(spark, folder, "repeat_winners"))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return insights.category_distribution(processed_read_back(spark, folder, "category_distribution"))


def overview(spark: SparkSession, folder: str) -> DataFrame:
    return insights.overview(processed_read_back(spark, folder, "overview"))


def anomaly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return insights.anomaly_totals(processed(spark, folder))


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(processed_read_back(spark, folder, "summary_report"))


def competition_band(spark: SparkSession, folder: str) -> DataFrame:
    return insights.competition_band(processed_read_back(spark, folder, "competition_band"))


def top_repeat_winners(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_repeat_winners(processed_read_back(spark, folder, "top_repeat_winners"))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_categories(processed_read_back(spark, folder, "top_categories"))


def _summary(rows: DataFrame) -> DataFrame:
    return insights.summary_report(insights.figure_rows(rows), insights.report_columns(rows))


def report_from_rows(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Build the report from read-back rows, write it and its console figures, and
    return the report parsed back from the written JSON. The rows are read once."""
    figures = insights.figure_rows(rows)
    write_report(insights.summary_report(figures, insights.report_columns(rows)), out + "/report")
    insights.competition_band(figures).write.mode("overwrite").json(out + "/competition_band")
    insights.top_repeat_winners(figures).write.mode("overwrite").json(out + "/top_repeat_winners")
    insights.top_categories(figures).write.mode("overwrite").json(out + "/top_categories")
    return read_report(spark, out + "/report")


def report_existing_folder(spark: SparkSession, path: str, out: str) -> DataFrame:
    """The report over a folder of processed CSV files, whichever columns their header names,
    written as one JSON object in ``out`` and parsed back."""
    rows = read_csv_with_missing(spark, path, header_schema(spark, path))
    write_report(_summary(rows), out)
    return read_report(spark, out)


def insights_report(spark: SparkSession, folder: str) -> DataFrame:
    """Processed rows to CSV, read back, report built and written as one JSON object."""
    out = run_folder(spark, "insights_report")
    rows = write_and_read_back(spark, processed(spark, folder), out + "/processed")
    return report_from_rows(spark, rows, out)


def write_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report written as one JSON object and parsed back."""
    out = run_folder(spark, "write_report")
    rows = write_and_read_back(spark, processed(spark, folder), out + "/processed")
    write_report(_summary(rows), out + "/report")
    return read_report(spark, out + "/report")


# Run diagnostics over rows before the CSV round trip --------------------------

def processing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return insights.processing_summary(processed(spark, folder))


def price_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return insights.price_statistics(processed(spark, folder))


def cleaning_profile(spark: SparkSession, folder: str) -> DataFrame:
    return insights.cleaning_profile(records(spark, folder), materialize(cleaned_rows(spark, folder)))


def anomaly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return insights.anomaly_profile(processed(spark, folder))


# Runs, history and further analyses --------------------------------------------

def upsert_latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all runs into one current record per bid, written as a table and read back."""
    from tenderlens.operators.history import latest_as_columns
    from tenderlens.plans.merge_table import merge_into

    target = run_folder(spark, "upsert_latest_records") + "/latest"
    merged = merge_into(spark, target, records(spark, folder))
    return latest_as_columns(merged)


def bid_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each bid's record with the time span in which it held, kept as a table."""
    from tenderlens.plans.history_table import load_runs, read_history

    target = run_folder(spark, "bid_history")
    load_runs(spark, target, records(spark, folder))
    return read_history(spark, target)


def result_changes_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    from tenderlens.operators.history import result_changes

    return result_changes(records(spark, folder))


def current_state_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report over only the latest scrape of each bid."""
    from tenderlens.operators.history import latest_records

    out = run_folder(spark, "current_state_report")
    latest = latest_records(records(spark, folder))
    rows = write_and_read_back(spark, processed_rows(latest, ["rec_seq"]), out + "/processed")
    return report_from_rows(spark, rows, out)


def anomaly_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Bids and their flags by opening month and category, over the latest scrape of each bid."""
    from tenderlens.operators.history import latest_records

    return dashboard.anomaly_dashboard(processed_rows(latest_records(records(spark, folder)), ["rec_seq"]))


def co_bidding_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors that keep quoting on the same bids, and how often each wins there."""
    return co_bidding.co_bidding_pairs(processed(spark, folder))


def same_owner_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Bids on which one registered firm quotes under several names."""
    return ownership.same_owner_bids(processed(spark, folder), read_table(spark, folder, "seller_registry"))


def award_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Days from closing to result per buyer, and the closed bids that still wait for one."""
    return awards.award_delays(records(spark, folder))


def award_price_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Unit prices of awards against the median of earlier awards of the same item."""
    from tenderlens.operators.history import latest_records

    return price_benchmark.award_price_benchmark(latest_records(records(spark, folder)))


def suspicious_awards(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.suspicious_awards(processed(spark, folder))


def bid_competition_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bid_competition_profile(processed(spark, folder))


def vendor_win_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.vendor_win_profile(processed(spark, folder))


def vendor_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.vendor_name_variants(flat_rows(spark, folder))


def rank_price_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rank_price_disagreement(cleaned_rows(spark, folder))


def buyer_anomaly_rates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.buyer_anomaly_rates(processed(spark, folder))


def category_winner_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_winner_concentration(
        processed_read_back(spark, folder, "category_winner_concentration")
    )


def duplicate_quote_bids(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.duplicate_quote_bids(cleaned_rows(spark, folder))


def single_bidder_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.single_bidder_share_by_category(
        processed_read_back(spark, folder, "single_bidder_share_by_category")
    )


def price_gap_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_gap_by_category(processed_read_back(spark, folder, "price_gap_by_category"))


def approx_price_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_price_gap_quantiles(processed_read_back(spark, folder, "approx_price_gap_quantiles"))


def approx_distinct_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_vendors(processed(spark, folder))


def approx_top_winners(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_winners(processed_read_back(spark, folder, "approx_top_winners"))


def approx_gap_median_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_gap_median_by_category(
        processed_read_back(spark, folder, "approx_gap_median_by_category")
    )


def vendor_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a vendor name with the firm it denotes, beyond name normalisation."""
    return firms.vendor_firms(flat_rows(spark, folder))


def vendor_resolution_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How well spellings are grouped into firms, by the tax numbers of registered sellers."""
    return firms.resolution_quality(vendor_entity_resolution(spark, folder), read_table(spark, folder, "seller_registry"))
