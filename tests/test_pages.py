"""Extraction from captured pages, on small pages written for the test."""

import datetime as dt

import pytest

from tenderlens.operators import pages
from tenderlens.plans.capture_jobs import Extraction

B = "https://bids.tenderportal.example"


def card(bid_id, href, title="T", qty=" 5 ", buyer="Dept", extra=""):
    link = f'<a class="bid_no_hover" href="{href}">{bid_id}</a>' if href is not None else (
        f'<a class="bid_no_hover">{bid_id}</a>')
    return (
        f'<div class="card"><div class="block_header">{link}</div><div class="card-body">'
        f'<a data-content="{title}">{title[:3]}...</a><div><strong>Quantity:</strong>{qty}</div>'
        f'<div class="col-md-5"><strong>Department Name And Address:</strong> {buyer}</div>'
        f'<span class="start_date"> 01-02-2025 </span><span class="end_date">15-02-2025</span>{extra}</div></div>'
    )


def listing(cards, pager):
    return f'<html><body><div id="bidCard">{"".join(cards)}</div>{pager}<p>Awarded bids</p></body></html>'


PAGER_NEXT = '<div class="pagination2"><span class="current">1</span><a class="page-link">2</a><a class="page-link">7</a><a class="next">Next</a></div>'
PAGER_LAST = '<div class="pagination2"><span class="current">2</span><a class="page-link">1</a><span class="next">Next</span></div>'

TABLE_THREE = (
    '<span class="result_date">20-02-2025</span><div id="collapseThree"><table><thead><tr><th>No.</th>'
    '<th>Seller Name</th><th>Total Price</th><th>Rank</th><th>Status</th></tr></thead><tbody>'
    '<tr><td>1</td><td><span class="cid">Acme Pvt Ltd (MSE)</span></td><td><span class="bid_price">₹1,20,000</span></td><td>l1</td><td>Qualified</td></tr>'
    '<tr><td>2</td><td><span>Beta Corp<b>Reseller</b></span></td><td>1,35,000</td><td>L2</td><td>Qualified</td></tr>'
    '<tr><td>3</td><td><span><b>Gamma</b> Inc</span></td><td>1,40,000</td><td>L1</td><td>Disqualified</td></tr>'
    '<tr><td>4</td><td>  </td><td>9</td><td>L1</td><td></td></tr>'
    '<tr><td colspan="5">End of list</td></tr></tbody></table></div>'
)
# A decoy table first, no panel, no tbody, and a 'Vendor Price' header that takes the name role.
TABLE_HEADER = (
    '<div class="result_date">21-02-2025</div><table><tr><th>Item</th></tr><tr><td>a</td><td>b</td></tr></table>'
    '<table><thead><tr><th>Seller</th><th>Vendor Price</th><th>Rank</th></tr></thead>'
    '<tr><td>Delta &amp; Co</td><td>Delta Two\nline (x)</td><td>L1</td></tr></table>'
)
CHALLENGE = '<html><body><div id="challenge-running"></div><iframe src="https://x/turnstile/f"></iframe></body></html>'


def _captures(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        # crawl A: page 1 with three cards (one blank id), page 2 ends the walk (no next).
        (1, "A", "listing", f"{B}/all-bids", f"{B}/all-bids",
         listing([card("G/1", "/showbidDocument/101"), card("  ", "/showbidDocument/999"),
                  card("G/2", "showbidDocument/102/")], PAGER_NEXT)),
        (2, "A", "listing", f"{B}/all-bids?page=2", f"{B}/all-bids?page=2",
         listing([card("G/3", f"{B}/showbidDocument/103?x=1"), card("G/1", None)], PAGER_LAST)),
        (3, "A", "listing", f"{B}/all-bids?page=3", f"{B}/all-bids?page=3", listing([card("G/9", "/x/9")], "")),
        # detail pages
        (4, "A", "detail", f"{B}/bidding/bid/getBidResultView/101", f"{B}/bidding/bid/getBidResultView/101",
         "<html><body>" + TABLE_THREE + "</body></html>"),
        (5, "A", "detail", f"{B}/bidding/bid/getBidResultView/102", f"{B}/bidding/bid/getBidResultView/102", ""),
        (6, "A", "detail", f"{B}/bidding/bid/getSinglePacketResultView/102",
         f"{B}/bidding/bid/getSinglePacketResultView/102", "<html><body>" + TABLE_HEADER + "</body></html>"),
        (7, "A", "detail", f"{B}/showbidDocument/103?x=1", "https://sso.tenderportal.example/login",
         "<html><body>Please log in</body></html>"),
        # crawl B: an empty page mid-walk ends the walk before page 2.
        (8, "B", "listing", f"{B}/all-bids", f"{B}/all-bids", listing([], PAGER_NEXT)),
        (9, "B", "listing", f"{B}/all-bids?page=2", f"{B}/all-bids?page=2",
         listing([card("G/4", "/showbidDocument/104")], PAGER_LAST)),
        (10, "B", "detail", f"{B}/bidding/bid/getBidResultView/104", f"{B}/bidding/bid/getBidResultView/104", CHALLENGE),
    ]
    data = [(s, c, k, u, f, h, t + dt.timedelta(minutes=s)) for s, c, k, u, f, h in rows]
    return spark.createDataFrame(
        data, "seq long, crawl_id string, kind string, url string, final_url string, html string, fetched_at timestamp"
    )


@pytest.fixture(scope="module")
def ex(spark):
    return Extraction.from_captures(_captures(spark))


def test_cards(ex):
    cards = {(r.seq, r.card_pos): r for r in pages.extract_listing_cards(ex.parsed).collect()}
    assert sorted(cards) == [(1, 0), (1, 2), (2, 0), (2, 1), (3, 0), (9, 0)]
    c = cards[(1, 0)]
    assert (c.bid_id, c.title, c.quantity, c.buyer, c.start_date) == ("G/1", "T", "5", "Dept", "01-02-2025")
    assert cards[(2, 1)].href is None


def test_urls(ex):
    urls = {(r.seq, r.card_pos): r for r in pages.resolve_bid_urls(pages.extract_listing_cards(ex.parsed)).collect()}
    assert urls[(1, 0)].result_url == f"{B}/bidding/bid/getBidResultView/101"
    assert urls[(1, 2)].bid_url == f"{B}/showbidDocument/102/" and urls[(1, 2)].numeric_id == "102"
    assert urls[(2, 0)].numeric_id == "" and urls[(2, 0)].target_url == f"{B}/showbidDocument/103?x=1"
    assert urls[(2, 1)].bid_url == "" and urls[(2, 1)].target_url == ""
    assert urls[(1, 0)].alt_url == f"{B}/bidding/bid/getSinglePacketResultView/101"


def test_pagination(ex):
    p = {r.seq: (r.current_page, r.total_pages, r.has_next, r.has_next_link)
         for r in pages.extract_pagination(ex.parsed).collect()}
    assert p[1] == (1, 7, True, True)
    assert p[2] == (2, 1, False, False)
    assert p[3] == (1, 1, False, False)


def test_walk(ex):
    walk = [(r.crawl_id, r.rank, r.bid_id) for r in pages.take_listings(ex.parsed, None).orderBy("crawl_id", "rank").collect()]
    assert walk == [("A", 1, "G/1"), ("A", 2, "G/2"), ("A", 3, "G/3"), ("A", 4, "G/1")]
    assert [r.rank for r in pages.take_listings(ex.parsed, 3).collect()] == [1, 2, 3]
    summary = {r.crawl_id: (r.listing_pages, r.pages_walked, r.cards_walked, r.stop_reason)
               for r in pages.crawl_walk_summary(ex.parsed).collect()}
    assert summary == {"A": (3, 2, 4, "no_next"), "B": (2, 1, 0, "empty_page")}


def test_classification(ex):
    flags = {r.seq: r for r in ex.classified().collect()}
    assert flags[4].has_bid_content and flags[4].valid_detail_url and not flags[4].challenge
    assert flags[7].login_redirect and not flags[7].valid_detail_url
    assert flags[10].challenge
    assert not flags[5].has_bid_content


def test_vendor_tables(ex):
    # Text fragments are stripped and joined with no separator: "<b>Gamma</b> Inc" reads "GammaInc".
    t = {r.seq: r for r in pages.locate_vendor_tables(ex.parsed).collect()}
    assert (t[4].panel, t[4].name_col, t[4].price_col, t[4].rank_col, t[4].status_col) == ("collapseThree", 1, 2, 3, 4)
    assert (t[6].panel, t[6].name_col, t[6].price_col, t[6].rank_col) == ("header", 1, None, 2)
    ev = [(r.seq, r.row_pos, r.vendor_name, r.vendor_price, r.vendor_rank, r.status_flag)
          for r in ex.evaluations().orderBy("seq", "row_pos").collect()]
    assert ev == [
        (4, 0, "Acme Pvt Ltd", "₹1,20,000", "l1", "Qualified"),
        (4, 1, "Beta Corp", "1,35,000", "L2", "Qualified"),
        (4, 2, "GammaInc", "1,40,000", "L1", "Disqualified"),
        (6, 0, "Delta Two", "", "L1", ""),
    ]
    res = {r.seq: r for r in ex.results().collect()}
    assert (res[4].winner_name, res[4].winner_price, res[4].num_bidders, res[4].result_date) == (
        "GammaInc", "1,40,000", 3, "20-02-2025")
    assert (res[6].winner_name, res[6].result_date) == ("Delta Two", "21-02-2025")


def test_choices_and_records(ex):
    ch = {r.bid_id: r for r in ex.walk_choices().collect()}
    assert (ch["G/2"].result_seq, ch["G/2"].eval_seq) == (6, 6)
    assert ch["G/2"].chosen_result_url == f"{B}/bidding/bid/getSinglePacketResultView/102"
    assert (ch["G/3"].result_seq, ch["G/3"].eval_seq) == (7, None)
    recs = {r.pos: r for r in ex.records().where("crawl_id = 'A'").collect()}
    assert recs[1].result.winner_name == "GammaInc" and len(recs[1].evaluations) == 3
    # The repeated id at walk position 4 has no link, so it shares the entries of G/1.
    assert recs[4].result == recs[1].result and recs[4].evaluations == recs[1].evaluations
    assert recs[2].bid.result_url.endswith("getSinglePacketResultView/102")
    assert recs[3].result.num_bidders == 0 and recs[3].evaluations == []
    cov = {r.crawl_id: r.asDict() for r in pages.extraction_coverage(ex.walk_choices(), ex.evaluations()).collect()}
    assert cov["A"] == {"crawl_id": "A", "listed": 4, "with_result": 3, "without_result": 1,
                        "eval_filled": 2, "eval_empty": 0, "eval_failed": 2}


def test_parsed_pages_are_freed_at_once_and_fields_come_in_small_batches():
    import gc

    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    from tenderlens.functions import html_pages

    page = '<div id="bidCard"><div class="card"><p><strong>Quantity:</strong> 12 <b>x</b></p></div></div>'
    html_pages.parse_page("listing", page)
    gc.collect()
    gc.disable()
    try:
        assert html_pages.parse_page("listing", page)["cards"][0]["quantity"] == "12"
        assert gc.collect() == 0
    finally:
        gc.enable()
    batch = pa.RecordBatch.from_pydict({"kind": ["listing"] * 600, "html": [page] * 600})
    out = list(html_pages.parse_arrow_batches([batch], to_arrow_schema(pages.PAGE_FIELDS), []))
    assert sum(b.num_rows for b in out) == 600 and max(b.num_rows for b in out) < 300
