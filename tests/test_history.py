"""Merging scrape runs, and result changes between consecutive scrapes."""

import random

from pyspark.sql import functions as F

from tenderlens.operators.history import latest_records, merge_latest
from tenderlens.sources.tables import read_table


def _key(r):
    return "" if r["bid"] is None else r["bid"]["bid_id"]


def test_latest_matches_plain(spark, data_dir):
    recs = read_table(spark, f"{data_dir}/odd", "tender_records")
    got = {r.bid_id: r.rec_seq for r in latest_records(recs).collect()}
    want = {}
    for r in recs.select("rec_seq", "scraped_at", "bid").collect():
        k = _key(r)
        if k not in want or (r.scraped_at, r.rec_seq) > want[k]:
            want[k] = (r.scraped_at, r.rec_seq)
    assert got == {k: v[1] for k, v in want.items()}


def test_merge_order_and_grouping_do_not_matter(spark, data_dir):
    recs = read_table(spark, f"{data_dir}/sf0.001", "tender_records")
    runs = [r.run_id for r in recs.select("run_id").distinct().collect()]
    random.Random(7).shuffle(runs)
    current = None
    for run in runs:
        current = merge_latest(current, recs.where(F.col("run_id") == run))
    once = latest_records(recs)
    assert sorted(current.select("bid_id", "rec_seq").collect()) == sorted(once.select("bid_id", "rec_seq").collect())
    again = merge_latest(current, recs)
    assert sorted(again.select("bid_id", "rec_seq").collect()) == sorted(once.select("bid_id", "rec_seq").collect())
