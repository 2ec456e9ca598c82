"""Queries with reference SQL agree with DuckDB on the same tables."""

import duckdb
import pytest

from tenderlens.operators.records import flatten_bids
from tenderlens.sources.tables import read_table


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_flag_complete_matches_sql(spark, data_dir, scale):
    from tenderlens.operators.cleaning import clean_flat, flag_complete_sql

    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.sql(f"CREATE VIEW tender_records AS SELECT * FROM '{folder}/tender_records.parquet'")
    want = sorted(tuple(r) for r in con.sql(flag_complete_sql()).fetchall())
    flat = flatten_bids(read_table(spark, folder, "tender_records"))
    got = sorted(tuple(r) for r in clean_flat(flat).select("rec_seq", "pos", "is_complete").collect())
    assert got == want
