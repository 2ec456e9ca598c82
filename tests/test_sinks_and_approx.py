"""Sinks read back unchanged; approximate figures stay within their bounds."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlens.operators import analytics, insights
from tenderlens.plans.processing import processed_rows, write_and_read_back
from tenderlens.sources.report_json import read_report, write_report
from tenderlens.sources.tables import read_table


def test_report_round_trip_keeps_order(spark, data_dir, tmp_path):
    recs = read_table(spark, f"{data_dir}/sf0.001", "tender_records")
    rows = write_and_read_back(spark, processed_rows(recs), str(tmp_path / "p"))
    report = insights.summary_report(rows)
    write_report(report, str(tmp_path / "report"))
    back = read_report(spark, str(tmp_path / "report")).first()
    want = report.first()
    assert back == want
    assert list(back.categories.keys()) == list(want.categories.keys())
    line = spark.read.text(str(tmp_path / "report")).first().value
    assert line.index('"overview"') < line.index('"competition"') < line.index('"anomalies"')


def test_approximate_figures_within_bounds(spark, data_dir, tmp_path):
    recs = read_table(spark, f"{data_dir}/sf0.01", "tender_records")
    processed = processed_rows(recs)
    named = processed.where(F.col("vendor_name") != "")
    exact = named.select("vendor_name").distinct().count()
    approx = analytics.approx_distinct_vendors(processed).first()
    assert approx.vendor_rows == named.count()
    assert abs(approx.approx_vendors - exact) <= 0.02 * exact
    rows = write_and_read_back(spark, processed, str(tmp_path / "p"))
    gaps = sorted(r.gap for r in insights.bid_gaps(rows).collect())
    q = analytics.approx_price_gap_quantiles(rows).first()
    assert q.gap_count == len(gaps)
    n = len(gaps)
    for value, target in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        ranks = [i + 1 for i, g in enumerate(gaps) if g == value]
        assert ranks and min(abs(r / n - target) for r in ranks) <= 0.01
