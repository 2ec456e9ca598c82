"""A seven-bid set worked out by hand: flags, report figures and run summaries."""

import pytest

from tenderlens.operators import analytics, insights
from tenderlens.plans.processing import processed_rows, write_and_read_back
from tests.builders import bid, quote, records, result


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        (1, bid("B1", category="IT"), result("Acme Pvt Ltd", "₹100"),
         [quote("Acme Pvt Ltd", "₹100", "L1"), quote("Beta Corp", "₹110", "L2"),
          quote("Gamma Inc", "₹120", "L3"), quote("Delta Co", "₹130", "L4")]),
        (2, bid("B2", category="IT"), result("ACME PVT. LTD.", "200"),
         [quote("Beta Corp", "100", "L1"), quote("ACME PVT. LTD.", "200", "L2")]),
        (3, bid("B3", category="Furniture"), result("Beta Corp", "500"), [quote("Beta Corp", "500", "L1")]),
        (4, bid("B4", category=""), None, []),
        (5, bid("B5", category="Furniture"), result("Gamma Inc", "100"),
         [quote("Gamma Inc", "100", "L1"), quote("Beta Corp", "100", "L1"), quote("Delta Co", "300", "L3")]),
        (6, bid("B6", category="IT"), result("Beta Corp", "100"),
         [quote("Beta Corp", "100", "L1"), quote("BETA CORP.", "150", "L2")]),
        (7, bid("B7", category="IT"), None, [quote("Gamma Inc", "N/A", ""), quote("Delta Co", "80", "L1")]),
    ]
    return records(spark, rows)


@pytest.fixture(scope="module")
def processed(golden):
    return processed_rows(golden).cache()


@pytest.fixture(scope="module")
def read_back(spark, processed, tmp_path_factory):
    return write_and_read_back(spark, processed, str(tmp_path_factory.mktemp("golden") / "processed")).cache()


def _flags(processed, bid_id):
    rows = processed.where(f"bid_id = '{bid_id}'").collect()
    return {f: {r[f] for r in rows} for f in
            ("anomaly_winner_not_lowest", "anomaly_single_bidder", "anomaly_large_gap", "is_duplicate")}


@pytest.mark.parametrize(
    "bid_id,not_lowest,single,gap,dup",
    [
        ("B1", False, False, False, False),
        ("B2", None, False, True, False),
        ("B3", False, True, False, False),
        ("B4", False, True, False, False),
        ("B5", False, False, False, False),
        ("B6", False, True, False, True),
        ("B7", False, False, False, False),
    ],
)
def test_flags(processed, bid_id, not_lowest, single, gap, dup):
    f = _flags(processed, bid_id)
    if not_lowest is None:
        # Only the row carrying the higher winning price differs; all rows share it here.
        assert f["anomaly_winner_not_lowest"] == {True}
    else:
        assert f["anomaly_winner_not_lowest"] == {not_lowest}
    assert f["anomaly_single_bidder"] == {single}
    assert f["anomaly_large_gap"] == {gap}
    assert f["is_duplicate"] == {dup}


def test_report_figures(read_back):
    assert insights.multi_bidder_share(read_back).first()[0] == 14.29
    assert insights.competition_band(read_back).first()["band"] == "low"
    gap = insights.price_gap_stats(read_back).first().asDict()
    assert gap == {"average": 90.0, "median": 75.0, "min": 10.0, "max": 200.0}
    winners = [(r.vendor_name, r.win_count, r.bid_ids) for r in insights.repeat_winners(read_back).collect()]
    assert winners == [("acme private limited", 2, ["B1", "B2"]), ("beta corporation", 2, ["B3", "B6"])]
    cats = [(r.category, r.bid_count) for r in insights.category_distribution(read_back).collect()]
    assert cats == [("IT", 4), ("Furniture", 2)]
    ov = insights.overview(read_back).first()
    assert (ov.total_bids, ov.total_rows, len(ov.columns)) == (7, 15, 30)
    totals = {r.anomaly: r.flagged_rows for r in insights.anomaly_totals(read_back).collect()}
    assert totals == {"anomaly_winner_not_lowest": 2, "anomaly_single_bidder": 4, "anomaly_large_gap": 2}


def test_summary_report_nests_the_figures(read_back):
    rep = insights.summary_report(read_back).first()
    assert rep.overview.total_bids == 7
    assert rep.competition.multi_bidder_percentage == 14.29
    assert rep.pricing.l1_l2_gap.median == 75.0
    assert [w.vendor_name for w in rep.vendors.repeat_winners] == ["acme private limited", "beta corporation"]
    assert list(rep.categories.items()) == [("IT", 4), ("Furniture", 2)]
    assert rep.anomalies == {"anomaly_winner_not_lowest": 2, "anomaly_single_bidder": 4, "anomaly_large_gap": 2}


def test_run_summaries(processed):
    ps = insights.processing_summary(processed).first()
    assert (ps.total_rows, ps.unique_bids, ps.unique_vendors) == (15, 7, 5)
    assert ps.complete_pct == 100.0
    assert (ps.duplicate_rows, ps.anomalous_rows) == (2, 6)
    st = insights.price_statistics(processed).first()
    assert (st.min_price, st.max_price, st.median_price) == (80.0, 500.0, 110.0)
    assert round(st.mean_price, 2) == 160.77
    ap = insights.anomaly_profile(processed).first().asDict()
    assert ap == {"winner_not_lowest_rows": 2, "single_bidder_bids": 3, "large_gap_bids": 1,
                  "rows_with_flag": 6, "rows_with_two_flags": 2}


def test_suspicious_awards(processed):
    rows = analytics.suspicious_awards(processed).collect()
    assert [(r.bid_id, r.lowest_quote, r.winner_price, r.winners, r.flagged_rows, r.excess_pct) for r in rows] == [
        ("B2", 100.0, 200.0, ["acme private limited"], 2, 100.0)
    ]


def test_empty_report(spark, read_back):
    empty = read_back.limit(0)
    rep = insights.summary_report(empty).first()
    assert rep.overview.total_bids == 0 and rep.overview.total_rows == 0
    assert rep.competition.multi_bidder_percentage == 0.0
    assert rep.pricing.l1_l2_gap.asDict() == {"average": 0.0, "median": 0.0, "min": 0.0, "max": 0.0}
    assert rep.vendors.repeat_winners == [] and rep.categories == {}
    assert insights.price_statistics(empty).count() == 0


def test_firm_key_groups_suffix_variants(spark):
    from pyspark.sql import functions as F

    from tenderlens.operators.analytics import firm_key

    names = ["acme private limited", "acme privatelimited", "acme pvt ltd", "élan industries", "elan industries co",
             "anantya traders & company", "anantya traders and co", "co op stores",
             "राम", "रमा"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = {r.n: r.k for r in df.select("n", firm_key(F.col("n")).alias("k")).collect()}
    assert keys["acme private limited"] == keys["acme privatelimited"] == keys["acme pvt ltd"] == "acme"
    assert keys["élan industries"] == keys["elan industries co"] == "elan industries"
    assert keys["anantya traders & company"] == keys["anantya traders and co"] == "anantya traders"
    assert keys["co op stores"] == "op stores"
    assert keys["राम"] == "राम" != keys["रमा"]  # vowel signs tell names apart
