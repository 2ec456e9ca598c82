"""Processed rows survive the CSV round trip; the report reader nulls missing tokens."""

from tenderlens.plans.processing import processed_rows, write_and_read_back
from tenderlens.sources.processed_csv import MISSING_TOKENS
from tests.builders import bid, quote, records, result


def _awkward(spark):
    # Made-up text with commas, quotes, line breaks, tabs, spaces and non-ASCII.
    return records(spark, [
        (1, bid("B,1", title='Say "hi"\nthere', buyer="  spaced\t", category="₹ वस्तु"),
         result("Winner, Inc", "1,000"), [quote("Alpha \"A\"", "10"), quote("N/A", "20")]),
        (2, bid("NA", category="None", buyer="", quantity=" "), None, []),
    ])


def test_exact_round_trip(spark, tmp_path):
    rows = processed_rows(_awkward(spark))
    back = write_and_read_back(spark, rows, str(tmp_path / "p"), missing_as_null=False)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_missing_tokens_become_null(spark, tmp_path):
    rows = processed_rows(_awkward(spark))
    back = write_and_read_back(spark, rows, str(tmp_path / "p"))
    r2 = back.where("rec_seq = 2").first()
    assert r2.bid_id is None and r2.category is None and r2.buyer is None
    assert r2.quantity == " "
    r1 = {r.pos: r for r in back.where("rec_seq = 1").collect()}
    # "N/A" normalises to "n/a", itself a missing token.
    assert r1[1].vendor_name is None and r1[0].vendor_name == 'alpha "a"'
    assert r1[0].title == 'Say "hi"\nthere'
    assert "none" not in MISSING_TOKENS and "None" in MISSING_TOKENS


def test_compressed_csv_is_smaller_and_reads_back(spark, scratch):
    from pathlib import Path

    from tenderlens.sources.processed_csv import header_schema, read_csv_exact, write_csv

    rows = spark.range(2000).selectExpr("cast(id as string) as bid_id", "'line one\\nline, \"two\"' as title").coalesce(1)
    for codec in ("none", "gzip"):
        write_csv(rows, f"{scratch}/{codec}", compression=codec)
    plain, packed = (sum(f.stat().st_size for f in Path(scratch, c).glob("part-*")) for c in ("none", "gzip"))
    assert 4 * packed < plain
    back = read_csv_exact(spark, f"{scratch}/gzip", header_schema(spark, f"{scratch}/gzip"))
    assert back.exceptAll(rows).count() == 0 and back.count() == 2000
