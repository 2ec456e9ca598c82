"""Award delays, firms quoting under several names, and fill rates per crawl, against brute force."""

import datetime
import random
import statistics

from tenderlens.operators.awards import award_delays
from tenderlens.operators.drift import BID_TEXTS, QUOTE_TEXTS, RESULT_TEXTS, extraction_drift
from tenderlens.operators.ownership import same_owner_bids
from tenderlens.sources.tables import read_table

FORMS = ("%d-%m-%Y", "%d-%m-%Y %I:%M %p", "%Y-%m-%d %H:%M:%S")


def day(text):
    for form in FORMS:
        try:
            return datetime.datetime.strptime((text or "").strip(), form).date()
        except ValueError:
            pass
    return None


def test_award_delays_equal_plain(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        recs = read_table(spark, f"{data_dir}/{folder}", "tender_records")
        latest, last = {}, None
        for r in recs.collect():
            key = "" if r.bid is None else r.bid.bid_id
            latest[key] = max(latest.get(key, (r.scraped_at, -1, None)), (r.scraped_at, r.rec_seq, r), key=lambda v: v[:2])
            last = max(last or r.scraped_at, r.scraped_at)
        today = last.astimezone(datetime.timezone.utc).date()
        buyers = {}
        for _, _, r in latest.values():
            closed, decided = day(r.bid and r.bid.end_date), day(r.result and r.result.result_date)
            buyer = "Unknown" if r.bid is None or r.bid.buyer is None else r.bid.buyer
            if closed and decided:
                buyers.setdefault(buyer, ([], []))[0].append((decided - closed).days)
            elif closed and closed < today:
                buyers.setdefault(buyer, ([], []))[1].append((today - closed).days)
        expected = {
            (b, len(d), statistics.median(d) if d else None, max(d, default=None), len(w), max(w, default=None))
            for b, (d, w) in buyers.items()
        }
        assert expected and {tuple(r) for r in award_delays(recs).collect()} == expected
    assert award_delays(recs.limit(0)).count() == 0


def test_drift_equals_brute_force(spark):
    draw = random.Random(6)
    text = lambda: draw.choice([None, "", "  ", "x", "y", "z"])
    group = lambda names: tuple(text() for _ in names)
    rows = [
        (f"c{draw.choice([1, 2, 4])}", *group(BID_TEXTS), draw.choice([None, group(RESULT_TEXTS)]),
         draw.choice([None, [], [group(QUOTE_TEXTS) for _ in range(draw.randint(1, 3))]]))
        for _ in range(40)
    ] + [("c5", *group(BID_TEXTS), None, None)]
    started = {"c1": 9, "c2": 3, "c3": 5, "c4": 12, "c5": 20}
    struct = lambda names: "struct<" + ", ".join(f"{n}: string" for n in names) + ">"
    schema = f"crawl_id string, {', '.join(f'{n} string' for n in BID_TEXTS)}, result {struct(RESULT_TEXTS)}, evaluations array<{struct(QUOTE_TEXTS)}>"
    filled, expected, before = lambda t: bool((t or "").strip()), set(), {}
    for crawl in sorted(started, key=started.get):
        values = {n: [] for n in (*BID_TEXTS, "result", "evaluations", *RESULT_TEXTS, *QUOTE_TEXTS)}
        for _, *texts, result, quotes in (r for r in rows if r[0] == crawl):
            values["result"].append(result is not None)
            values["evaluations"].append(bool(quotes))
            for names, found in [(BID_TEXTS, texts), (RESULT_TEXTS, result or ()), *((QUOTE_TEXTS, q) for q in quotes or ())]:
                for name, value in zip(names, found):
                    values[name].append(filled(value))
        for name, found in values.items():
            share, old = sum(found) / len(found) if found else None, before.get(name)
            change = None if share is None or old is None else share - old
            expected.add((crawl, name, len(found), sum(found), share, old, change))
            before[name] = old if share is None else share
    crawls = spark.createDataFrame(list(started.items()), "crawl_id string, started long")
    table = spark.createDataFrame(rows, schema)
    assert {tuple(r) for r in extraction_drift(table, crawls).collect()} == expected
    assert extraction_drift(table.limit(0), crawls).where("total = 0 and fill_share is null").count() == 15 * len(started)
