"""Nested records from captures equal a plain-Python walk of the same parsed pages.

The pages are parsed once by the library; everything after the parse (the
listing walk, links, capture choice with its fallback, vendor rows, results and
last-entry-wins assembly) is restated here row by row.
"""

import pytest

from tenderlens.plans.capture_jobs import Extraction
from tenderlens.sources.tables import read_table

B = "https://bids.tenderportal.example"
VIEW, ALT = "getBidResultView", "getSinglePacketResultView"


def _digits(s):
    return s != "" and all("0" <= ch <= "9" for ch in s)


def _resolve(href):
    if href is None:
        bid_url = ""
    elif href.startswith("/"):
        bid_url = B + href
    elif href.startswith("http"):
        bid_url = href
    else:
        bid_url = B + "/" + href
    last = bid_url.rstrip("/").split("/")[-1]
    numeric = last if _digits(last) else ""
    result_url = B + "/bidding/bid/" + VIEW + "/" + numeric if numeric else ""
    return bid_url, numeric, result_url


def _roles(headers):
    cols = {}
    for i, h in enumerate(headers):
        h = h.lower()
        if any(w in h for w in ("seller", "vendor", "bidder")):
            cols["name"] = i
        elif any(w in h for w in ("price", "value", "quote")):
            cols["price"] = i
        elif "rank" in h:
            cols["rank"] = i
        elif "status" in h:
            cols["status"] = i
    return cols


def _vendor_rows(page):
    if page["panel"] is None:
        return []
    cols = _roles(page["headers"])
    out = []
    for cells in page["rows"] or []:
        if len(cells) < 2 or "name" not in cols or cols["name"] >= len(cells):
            continue
        c = cells[cols["name"]]
        name = c["cid"] if c["cid"] is not None else (c["span_first"] if c["span_first"] is not None else c["text"])
        name = name.split("(")[0].split("\n")[0].split("\r")[0].strip()
        if not name:
            continue

        def text(role, price=False):
            i = cols.get(role)
            if i is None or i >= len(cells):
                return ""
            if price and cells[i]["bid_price"] is not None:
                return cells[i]["bid_price"]
            return cells[i]["text"]

        out.append((name, text("rank"), text("price", True), text("status")))
    return out


def plain_records(store):
    pages = {r["seq"]: r for r in store}
    latest = {}
    for r in store:
        if r["kind"] == "detail" and (r["url"] not in latest or r["seq"] > latest[r["url"]]["seq"]):
            latest[r["url"]] = r
    by_crawl = {}
    for r in sorted((r for r in store if r["kind"] == "listing"), key=lambda r: r["seq"]):
        by_crawl.setdefault(r["crawl_id"], []).append(r)
    out = {}
    for crawl, listing in by_crawl.items():
        walk = []
        for page in listing:
            cards = [c for c in (page["cards"] or []) if c["bid_id"] != ""]
            if not cards:
                break
            walk.extend(cards)
            if not (page["has_pager"] and not page["has_span_next"] and page["has_a_next"]):
                break
        entries_result, entries_eval, rows = {}, {}, []
        for pos, c in enumerate(walk, start=1):
            bid_url, numeric, result_url = _resolve(c["href"])
            alt_url = result_url.replace(VIEW, ALT)
            target = result_url or bid_url
            result_seq = eval_seq = None
            if target:
                P = latest.get(target)
                used = P
                if (P is None or P["failed"] or not P["has_bid_content"]) and VIEW in result_url:
                    used, result_url = latest.get(alt_url), alt_url
                if used is not None and not used["failed"]:
                    result_seq = used["seq"]
                u = result_url or bid_url
                E = latest.get(u)
                if E is not None and not E["failed"] and not E["challenge"]:
                    if E["valid_detail_url"]:
                        eval_seq = E["seq"]
                    elif VIEW in u:
                        result_url = u.replace(VIEW, ALT)
                        E2 = latest.get(result_url)
                        if E2 is not None and not E2["failed"] and not E2["challenge"] and E2["valid_detail_url"]:
                            eval_seq = E2["seq"]
            if result_seq is not None:
                entries_result[c["bid_id"]] = result_seq
            if eval_seq is not None:
                entries_eval[c["bid_id"]] = eval_seq
            rows.append((pos, c, bid_url, numeric, result_url))
        for pos, c, bid_url, numeric, result_url in rows:
            bid_id = c["bid_id"]
            result = None
            if bid_id in entries_result:
                page = pages[entries_result[bid_id]]
                vendors = _vendor_rows(page)
                l1 = [v for v in vendors if v[1].upper() == "L1"]
                winner = l1[-1] if l1 else ("", "", "", "")
                result = (bid_id, winner[0], winner[2], len(vendors), len(vendors), page["result_date"] or "")
            evaluations = []
            if bid_id in entries_eval:
                evaluations = [(bid_id, n, rk, p, st, "") for n, rk, p, st in _vendor_rows(pages[entries_eval[bid_id]])]
            out[(crawl, pos)] = (bid_id, c["title"], c["quantity"], c["buyer"], c["start_date"], c["end_date"],
                                 bid_url, numeric, result_url, result, evaluations)
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_records_match_plain_walk(spark, data_dir, scale):
    ex = Extraction.from_captures(read_table(spark, f"{data_dir}/{scale}", "captures"))
    store = [r.asDict(recursive=True) for r in ex.parsed.collect()]
    want = plain_records(store)
    got = {}
    for r in ex.records().collect():
        b = r.bid
        res = None if r.result is None else tuple(r.result)
        evs = [tuple(e) for e in r.evaluations]
        got[(r.crawl_id, r.pos)] = (b.bid_id, b.title, b.quantity, b.buyer, b.start_date, b.end_date,
                                    b.bid_url, b.numeric_id, b.result_url, res, evs)
    assert set(got) == set(want)
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert diffs[:5] == []
