"""Grouping of vendor spellings into firms, and its precision and recall, on made-up names."""

import itertools
import re

from tenderlens.operators.firms import firm_names, resolution_quality

#: Made-up registrations: tax number and name.
REGISTRY = [
    ("T1", "Navdeep Polyvision Traders Pvt Ltd"), ("T1", "NAVDEEPPOLYVISION TRADERS"), ("T1", "नवदीप पॉलीविज़न ट्रेडर्स"),
    ("T1", "Navdeep Polyvsion Traders"), ("T1", "Nawdip Polyvision Traders Ltd."), ("T1", "नवदीप पॉलीविज़न ट्रेडर्स"),
    ("T2", "Sūrya Agencies"), ("T2", "सूर्या एजेंसीज"), ("T3", "Surya Agencies & Co"), ("T4", "Kamal Engineering"),
    (" ", "Kamal Engineering Ltd"), (None, "Kamal Engineering"), ("T5", None), ("T6", "Pvt Ltd"), ("T7", "Never Quoted"),
]


def test_spellings_of_a_firm_share_its_name(spark):
    names = [(n, 1) for n in {name for _, name in REGISTRY}]
    found = {r.spelling: r.firm_name for r in firm_names(spark.createDataFrame(names, "spelling string, rows long")).collect()}
    assert len({found[name] for tax, name in REGISTRY if tax == "T1"}) == 1
    assert found["सूर्या एजेंसीज"] == found["Surya Agencies & Co"] == found["Sūrya Agencies"] != found["Kamal Engineering"]
    assert None not in found and "Pvt Ltd" not in found


def test_quality_equals_listing_all_pairs(spark):
    quoted = [(n, 1) for n in {name for _, name in REGISTRY} - {"Never Quoted"}]
    firms = firm_names(spark.createDataFrame(quoted, "spelling string, rows long"))
    named = {r.spelling: r.firm_name for r in firms.collect()}
    known = [(tax, name) for tax, name in REGISTRY if tax and tax.strip() and name in named]
    counts = {scope: [0, 0, 0] for scope in ("all", "cross_script", "same_script")}
    for (tax, name), (tax_2, name_2) in itertools.combinations(known, 2):
        indic = [bool(re.search("[ऀ-ॿ]", n)) for n in (name, name_2)]
        hits = tax == tax_2, named[name] == named[name_2], tax == tax_2 and named[name] == named[name_2]
        for scope in ("all", "cross_script" if indic[0] != indic[1] else "same_script"):
            counts[scope] = [a + b for a, b in zip(counts[scope], hits)]
    registry = spark.createDataFrame(REGISTRY, "tax_no string, name string")
    found = {r.scope: r for r in resolution_quality(firms, registry).collect()}
    assert {scope: list(r)[1:4] for scope, r in found.items()} == counts
    assert found["cross_script"].recall == 1.0 and 0 < found["all"].precision < 1
    empty = resolution_quality(firms, registry.limit(0)).collect()
    assert len(empty) == 3 and all(tuple(r)[1:] == (0, 0, 0, None, None) for r in empty)
