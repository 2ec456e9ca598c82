"""Single steps, analyses and capture reports against figures worked out by hand from the
seven made-up bids and the small pages of the other tests."""

import pytest

from tenderlens.operators import analytics, anomalies, cleaning, insights, pages
from tests.test_golden_report import golden, processed, read_back
from tests.test_pages import ex

KEY = ["rec_seq", "pos"]
ACME, BETA, GAMMA, DELTA = "acme private limited", "beta corporation", "gamma incorporated", "delta company"


@pytest.fixture(scope="module")
def cleaned(golden):
    return cleaning.clean_bids(golden, ["rec_seq"]).cache()


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()} if columns else {tuple(r) for r in df.collect()}


def test_single_flags_equal_the_joint_ones(cleaned, processed):
    flags = {
        "anomaly_winner_not_lowest": anomalies.flag_winner_not_lowest(cleaned, KEY),
        "anomaly_single_bidder": anomalies.flag_single_bidder(cleaned, KEY),
        "anomaly_large_gap": anomalies.flag_large_gap(cleaned, 0.5, KEY),
        "is_duplicate": cleaning.flag_duplicates(cleaned.drop("is_duplicate"), KEY),
    }
    for flag, single in flags.items():
        assert rows(single, *KEY, flag) == rows(processed, *KEY, flag)
    assert rows(cleaned) == rows(processed, *cleaned.columns)


def test_profiles_of_vendors_and_bids(processed, cleaned, golden):
    assert {r for r in rows(analytics.vendor_win_profile(processed)) if r[0] in (ACME, BETA, GAMMA, DELTA)} == {
        (ACME, 2, 2, 2, 1, 1.0), (BETA, 6, 5, 2, 4, 0.4), (GAMMA, 3, 3, 1, 1, 1 / 3), (DELTA, 3, 3, 0, 1, 0.0),
    }
    bids = {r.bid_id: tuple(r)[1:] for r in analytics.bid_competition_profile(processed).collect()}
    assert bids["B5"] == (3, 1, 3, 3, 100.0, 300.0, 200.0, [GAMMA], False)
    assert bids["B6"] == (2, 1, 1, 2, 100.0, 150.0, 50.0, [BETA], True)
    assert rows(analytics.duplicate_quote_bids(cleaned)) == {("B6", 2, 1, 1)}
    profile = insights.cleaning_profile(golden, cleaned).first()
    assert (profile.records_read, profile.flat_rows, profile.complete_rows, profile.duplicate_rows) == (7, 15, 15, 2)


def test_figures_by_category(read_back):
    assert rows(analytics.single_bidder_share_by_category(read_back)) == {("IT", 4, 1, 25.0), ("Furniture", 2, 1, 50.0)}
    gaps = {r.category: (r.bids_with_gap, round(r.average_gap, 2), r.median_gap) for r in analytics.price_gap_by_category(read_back).collect()}
    assert gaps == {"IT": (3, 53.33, 50.0), "Furniture": (1, 200.0, 200.0)}
    assert rows(analytics.approx_gap_median_by_category(read_back)) == {("IT", 3, 50.0), ("Furniture", 1, 200.0)}
    tops = {tuple(r)[:5] for r in analytics.category_winner_concentration(read_back).collect()}
    assert tops == {("IT", 3, 2, ACME, 2), ("Furniture", 2, 2, BETA, 1)}


def test_top_lists(read_back):
    assert rows(analytics.approx_top_winners(read_back)) == {(ACME, 2), (BETA, 2), (GAMMA, 1)}
    assert rows(insights.top_repeat_winners(read_back)) == {(1, ACME, 2, 0), (2, BETA, 2, 0)}
    assert rows(insights.top_repeat_winners(read_back, 1)) == {(1, ACME, 2, 1)}
    assert rows(insights.top_categories(read_back, 1)) == {(1, "IT", 4, 1)}


def test_ranks_buyers_and_spellings(spark):
    quotes = [("X", " l1 ", 120.0), ("X", "L2", 100.0), ("Y", "L1", 5.0), ("Z", "L2", 1.0), ("Z", "L1", 0.0)]
    found = analytics.rank_price_disagreement(spark.createDataFrame(quotes, "bid_id string, vendor_rank string, vendor_price double"))
    assert rows(found) == {("X", 1, 120.0, 100.0)}
    flagged = [("P", "1", 0), ("P", "1", 2), ("P", "2", 0), ("", "1", 0)]
    found = analytics.buyer_anomaly_rates(spark.createDataFrame(flagged, "buyer string, bid_id string, anomaly_count long"))
    assert rows(found) == {("P", 2, 1, 0.5), ("", 1, 0, 0.0)}
    names = spark.createDataFrame([("Acme Co",), ("ACME  co",), ("Acme Co",), (None,), (" ",)], "vendor_name string")
    assert [tuple(r) for r in analytics.vendor_name_variants(names).collect()] == [("acme company", 2, 3, ["ACME  co", "Acme Co"])]


def test_capture_reports(ex):
    assert rows(pages.filter_awarded_pages(ex.parsed), "seq", "n_cards") == {(1, 3), (2, 2), (3, 1), (9, 1)}
    assert rows(pages.listing_repeats(pages.extract_listing_cards(ex.parsed))) == {("G/1", 2, 1, 1, 2)}
    health = pages.crawl_capture_health(ex.parsed)
    counts = ("crawl_id", "captures", "listing_pages", "detail_pages", "failed", "login_redirects", "challenges")
    assert rows(health, *counts) == {("A", 7, 3, 4, 1, 1, 0), ("B", 3, 2, 1, 0, 0, 1)}
    assert pages.url_retry_stats(ex.parsed).count() == 0
    twice = pages.url_retry_stats(ex.parsed.unionByName(ex.parsed.withColumn("seq", ex.parsed.seq + 100)))
    assert {(r.captures, r.latest_seq, r.latest_usable) for r in twice.collect() if r.url.endswith("View/101")} == {(2, 104, True)}
    assert pages.unreadable_pages(ex.parsed).count() == 0
