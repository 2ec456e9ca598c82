"""Unit prices of awards against earlier ones, compared with brute force."""

import datetime
import random
import statistics

import pytest
from tenderlens.operators.price_benchmark import award_price_benchmark, earlier_medians


@pytest.mark.parametrize("chunk_bits", [0, 3, 11])
def test_medians_of_a_frequent_item(spark, chunk_bits):
    draw, start = random.Random(4), datetime.date(2024, 1, 1)
    rows = [
        (draw.choice(["pump"] * 9 + ["desk"]), start + datetime.timedelta(draw.randint(0, 20)), float(draw.choice([7, 7, 7, draw.randint(1, 90)])))
        for _ in range(600)
    ]
    expected = set()
    for item, decided in {row[:2] for row in rows}:
        earlier = [unit for i, d, unit in rows if i == item and d < decided]
        same_day = sum(row[:2] == (item, decided) for row in rows)
        expected.add((item, decided, same_day, len(earlier), statistics.median(earlier) if earlier else None))
    table = spark.createDataFrame(rows, "item string, result_day date, unit_price double")
    assert {tuple(r) for r in earlier_medians(table, chunk_bits).collect()} == expected
