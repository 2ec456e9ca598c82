"""Hard negatives against brute force, on vectors made up for the tests."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tenderlens.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<double>, label int, anchor_id string"


def brute_force(rows):
    usable = {}
    for r in rows:
        parts = (r.vec_id, r.label, r.embedding, *(r.embedding or []))
        if None not in parts and all(map(math.isfinite, r.embedding)):
            one = (r.label, [math.floor(256 * x) for x in r.embedding])
            usable[r.vec_id] = min(usable.get(r.vec_id, one), one)
    found = set()
    for anchor, (label, y) in usable.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, (_, x) in usable.items() if i != anchor)
        for minus, positive in [(s, i) for s, i in scored if usable[i][0] == label][:5]:
            fit = [(s, i) for s, i in scored if usable[i][0] != label and -30 * minus <= -100 * s <= -90 * minus]
            found |= {(anchor, positive, rank, i, -minus, -s) for rank, (s, i) in enumerate(fit[:10], 1)}
    return found


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS", 20)  # several blocks of anchors
    draw = random.Random(3)
    vector = lambda: [round(draw.gauss(0.1, 0.3), 1) for _ in range(4)]
    rows = [(i, vector(), draw.randint(0, 3), "own") for i in range(200)]
    rows += [(i + 200, rows[5][1], i % 2, None) for i in range(30)]  # ties
    rows += [(300, None, 1, ""), (301, [0.1, None, 0.2, 0.3], 1, ""), (302, [math.nan] * 4, 1, ""), (303, vector(), None, "")]
    rows += [(305, [math.inf] * 4, 1, ""), (310, [], 1, ""), (315, [0.5], 9, ""), (None, vector(), 1, ""), rows[0]]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mining.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == brute_force(table.collect())
    assert mining.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_packed_products_are_exact():
    draw = np.random.default_rng(1)
    for size in (3, 400, 2.0**28, 2.0**40):
        x, y = (np.floor(draw.normal(0, size, (n, 6))) for n in (23, 4))
        exact = [[sum(int(a) * int(b) for a, b in zip(row, other)) for row in x] for other in y]
        limited = [[max(-mining.MOST, min(mining.MOST, s)) for s in row] for row in exact]
        assert mining.packed_products(x, y).tolist() == limited
