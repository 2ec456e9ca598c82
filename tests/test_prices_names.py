"""Price and name cleaning, including Unicode whitespace and word boundaries."""

import pytest
from pyspark.sql import functions as F

from tenderlens.functions import clean_price, normalize_name
from tenderlens.functions.names import normalize_name_columns
from tenderlens.functions.prices import clean_price_columns

PRICES = [
    ("1,23,456.00", 123456.0), ("₹1,23,456", 123456.0), ("", 0.0), ("N/A", 0.0), (None, 0.0),
    ("5000.50", 5000.5), ("1,234,567.89", 1234567.89), ("NIL", 0.0), ("Rs. 1,200.50", 1200.5),
    ("1.5 Lakh", 1.5), ("-500", -500.0), ("₹ -500", -500.0), ("Rs -500", 500.0), ("1 23 456", 1.0),
    ("1 23 456", 123456.0), ("1e3", 1000.0), ("1e3d", 1.0), (".5", 0.5), ("Rs .5", 5.0),
    ("1.234,56", 1.23456), ("0x1p3", 0.0), ("-", 0.0), ("on request", 0.0), ("nan", 0.0), ("inf", 0.0),
    ("1_000", 1.0), ("INR 45,000/-", 45000.0), ("₹ 11,66,769.00", 1166769.0), (" 2400 ", 2400.0),
    ("none", 0.0), ("\t12 ", 12.0),
]

NAMES = [
    ("ABC PVT LTD", "abc private limited"), ("XYZ CORP", "xyz corporation"),
    ("SUNSHINE ENTERPRISES", "sunshine enterprises"), ("  ABC   PVT   LTD  ", "abc private limited"),
    ("ABC Pvt. Ltd.", "abc private limited"), ("ABC Pvt.Ltd.", "abc privatelimited"),
    ("P.V.T. Works", "pvt works"), ("Co-op Inc", "company-op incorporated"),
    ("Coco Corporation", "coco corporation"), ("Éco", "éco"), ("A . B", "a  b"), (None, "none"),
    ("(P) Ltd", "(p) limited"), ("Acme Pvt\tLtd", "acme private limited"), ("pvt_ltd", "pvt_ltd"),
    ("co2 co", "co2 company"), ("\x1cX\x1f", "x"),
]


@pytest.mark.parametrize("raw,expected", PRICES)
def test_clean_price(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "p string")
    assert df.select(clean_price(F.col("p"))).first()[0] == expected
    assert clean_price_columns(df, ["p"]).first()[0] == expected


@pytest.mark.parametrize("raw,expected", NAMES)
def test_normalize_name(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "n string")
    assert df.select(normalize_name(F.col("n"))).first()[0] == expected
    assert normalize_name_columns(df, ["n"]).first()[0] == expected
