"""Pairs of vendors and the dashboard against brute force, on bids made up for the tests."""

import datetime
import itertools
import random

import pytest

from tenderlens.operators.co_bidding import co_bidding_pairs
from tenderlens.operators.dashboard import anomaly_dashboard


@pytest.mark.parametrize("large", [1000, 3])
def test_pairs_equal_brute_force(spark, large):
    draw = random.Random(large)
    vendors = [f"v{i:02}" for i in range(40)]
    rows = [("hot", v, draw.choice(vendors)) for v in vendors] + [("hot too", v, "v07") for v in vendors[5:25]]
    rows += [(f"b{draw.randint(0, 30)}", draw.choice(vendors), draw.choice(vendors)) for _ in range(120)]
    rows += [(b, v, "v01") for b in (" ", "Unknown", " ", "b1") for v in ("v01", "none", "", "v02")]
    quotes, wins = {}, set()
    for bid, vendor, winner in rows:
        if bid.strip() and bid != "Unknown":
            wins.add((bid, winner))
            if vendor not in ("", "none"):
                quotes.setdefault(vendor, set()).add(bid)
    expected = set()
    for a, b in itertools.combinations(sorted(quotes), 2):
        common = quotes[a] & quotes[b]
        if len(common) > 1:
            won = [sum((bid, v) in wins for bid in common) for v in (a, b)]
            expected.add((a, b, len(common), *won, len(common) / len(quotes[a] | quotes[b])))
    table = spark.createDataFrame(rows, "bid_id string, vendor_name string, winner_name string")
    assert {tuple(r) for r in co_bidding_pairs(table, large).collect()} == expected
    assert co_bidding_pairs(table.limit(0), large).count() == 0


def month_of(text):
    for form in ("%d-%m-%Y", "%d-%m-%Y %I:%M %p", "%Y-%m-%d %H:%M:%S"):
        try:
            return datetime.datetime.strptime(text.strip(), form).strftime("%Y-%m")
        except ValueError:
            pass
    return "unknown"


def test_dashboard_subtotals_are_sums(spark):
    dates = ["01-02-2024", " 29-02-2024 11:30 PM ", "2024-03-05 00:00:00", "30-02-2024", "2024-02-05", "Unknown", "", "31-12-2023 12:00 AM"]
    draw = random.Random(4)
    rows = []
    for bid in range(60):
        date, category = draw.choice(dates), draw.choice(["IT", "", "Unknown"])
        rows += [(bid, date, category, *[draw.random() < 0.3 for _ in range(3)]) for _ in range(draw.randint(1, 3))]
    bids = {}
    for bid, date, category, *flags in rows:
        old = bids.get(bid, (0, 0, (False,) * 3))[2]
        bids[bid] = month_of(date), category, tuple(a or b for a, b in zip(old, flags))
    expected = {}
    for month, category, flags in bids.values():
        keys = ("month_category", month, category), ("month", month, None), ("category", None, category), ("total", None, None)
        for key in keys:
            counts = expected.setdefault(key, [0] * 5)
            for i, one in enumerate((True, *flags, any(flags))):
                counts[i] += one
    table = spark.createDataFrame(
        rows, "rec_seq long, start_date string, category string, anomaly_winner_not_lowest boolean, "
        "anomaly_single_bidder boolean, anomaly_large_gap boolean",
    )
    found = anomaly_dashboard(table).collect()
    assert {tuple(r) for r in found} == {(*key, *counts, counts[4] / counts[0]) for key, counts in expected.items()}
    assert anomaly_dashboard(table.limit(0)).where("level != 'total'").count() == 0
