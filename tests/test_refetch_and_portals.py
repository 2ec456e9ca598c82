"""Which pages to fetch again, choices between a page and its alternate, and broken pages;
all pages are made up for the tests."""

import datetime as dt
import time

import pytest

from tenderlens.functions import html_pages
from tenderlens.operators import pages

B = pages.PORTAL.base
RESULT, ALTERNATE = f"{B}/bidding/bid/getBidResultView/", f"{B}/bidding/bid/getSinglePacketResultView/"
GOOD = "<p>Seller list</p>"
CAPTURES = "seq long, crawl_id string, kind string, url string, final_url string, html string, fetched_at timestamp"


def store(spark, fetches, portal=pages.PORTAL):
    """``fetches``: (seq, url, final url or None for the same, html)."""
    rows = [(seq, "A", "detail", url, final or url, html, dt.datetime(2025, 1, 1)) for seq, url, final, html in fetches]
    return pages.capture_store(spark.createDataFrame(rows, CAPTURES), portal)


def cards(spark, hrefs):
    rows = [(1, i, f"B{i}", href) for i, href in enumerate(hrefs)]
    return pages.resolve_bid_urls(spark.createDataFrame(rows, "seq long, card_pos int, bid_id string, href string"))


def test_links_without_an_address_stay_blank(spark):
    found = cards(spark, ["", None, "/showbidDocument/7", "x/8/"]).orderBy("card_pos").collect()
    assert [r.target_url for r in found] == ["", "", RESULT + "7", RESULT + "8"]
    assert found[0].bid_url == found[1].bid_url == ""


def test_alternates_replace_pages_of_no_use(spark):
    home = "https://tenderportal.example/"
    resolved = cards(spark, ["/d/1", "/d/2", "/d/3", f"{B}/x/getBidResultView?id=4", "/d/5", ""])
    fetched = store(spark, [
        (1, RESULT + "1", None, GOOD), (2, ALTERNATE + "1", None, GOOD),
        (3, RESULT + "2", None, ""), (4, ALTERNATE + "2", None, GOOD),
        (5, RESULT + "3", home, GOOD), (6, ALTERNATE + "3", None, GOOD),
        # Without a result page there is no alternate, whatever the link looks like.
        (7, f"{B}/x/getBidResultView?id=4", home, GOOD), (8, f"{B}/x/getSinglePacketResultView?id=4", None, GOOD),
        (9, RESULT + "5", None, GOOD + '<div id="challenge-running"></div>'),
    ])
    found = pages.choose_captures(resolved, pages.latest_detail_captures(fetched)).orderBy("card_pos").collect()
    assert [(r.result_url, r.result_seq, r.eval_seq) for r in found] == [
        (RESULT + "1", 1, 1), (ALTERNATE + "2", 4, 4), (ALTERNATE + "3", 5, 6), ("", 7, None), (RESULT + "5", 9, None), ("", None, None),
    ]


def test_worklist_names_each_page_once_with_its_reason(spark):
    resolved = cards(spark, [f"/d/{i}" for i in range(1, 8)] + ["/d/1", ""])
    fetched = store(spark, [
        (1, RESULT + "2", None, GOOD + '<iframe src="/captcha"></iframe>'), (2, ALTERNATE + "2", None, None),
        (3, RESULT + "3", None, '<div id="challenge-running">seller</div>'),
        (4, RESULT + "4", "https://sso.tenderportal.example/login", GOOD),
        (5, RESULT + "5", f"{B}/auth/logout", GOOD),
        (6, RESULT + "6", f"{B}/home", GOOD),
        (7, RESULT + "7", None, GOOD),
    ])
    found = {r.target_url[-1]: tuple(r)[1:] for r in pages.refetch_worklist(resolved, fetched).collect()}
    assert found == {
        "1": (["B0", "B7"], 0, None, "never_fetched"), "2": (["B1"], 2, 2, "failed"), "3": (["B2"], 1, 3, "challenge"),
        "4": (["B3"], 1, 4, "login"), "5": (["B4"], 1, 5, "home"), "6": (["B5"], 1, 6, "other"),
    }


def test_checks_follow_the_portal(spark):
    other = pages.Portal("https://bids.elsewhere.example")
    assert (other.host, other.domain) == ("bids.elsewhere.example", "elsewhere.example")
    fetches = [(1, f"{other.base}/bidding/bid/1", None, GOOD), (2, "x", "https://sso.elsewhere.example/", GOOD), (3, RESULT + "1", None, GOOD)]
    found = store(spark, fetches, other).orderBy("seq").collect()
    assert [(r.valid_detail_url, r.login_redirect) for r in found] == [(True, False), (False, True), (False, False)]


@pytest.mark.parametrize("part", ["<div>", "<p><button><div>", "</span><div>", "<td><div></b>"])
def test_pages_that_close_nothing_take_linear_time(part):
    start = time.perf_counter()
    page = html_pages.parse_page("detail", part * 50_000 + GOOD)
    assert page["challenge"] is False and time.perf_counter() - start < 20
