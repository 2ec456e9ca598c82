"""Operators on sets of documents against brute force, on rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from tenderlens.llm import edit_fingerprints, quality_rules, repeated_passages, simhash, url_filter
from tenderlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, own string"


def made_documents(spark):
    """Random words with exact copies, near copies, shared passages and odd rows."""
    draw = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    shared, base = text(60), text(300)
    texts = [None, "", " \n ", "one two", base, base, base + " more", base.replace("w1 ", "W1  ")]
    texts += [text(40) + "\n" + shared + " " + text(draw.randint(0, 50)) for _ in range(8)]
    texts += [text(draw.randint(1, 200)) for _ in range(20)] + [shared[: len(shared) // 2], "x " * 80]
    rows = [(i, t, "en", "own") for i, t in enumerate(texts)] + [(3, "one two", None, None), (None, "alone here", "en", "")]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages_equal_brute_force(spark):
    docs = made_documents(spark)
    rows = docs.collect()
    split = [(r.text or "").encode().split() for r in rows]
    seen = {}
    for words in split:
        for i in range(len(words) - 34):
            window = tuple(words[i : i + 35])
            seen[window] = seen.get(window, 0) + 1
    expected = []
    for row, words in zip(rows, split):
        gone = set()
        for i in range(len(words) - 34):
            if seen[tuple(words[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        expected.append((str(row.doc_id), len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    got = [(str(r.own.doc_id), r.n_words, r.n_removed, (r.own.text or "").encode().split()) for r in found]
    assert sorted(got) == sorted(expected)
    assert found[0].own.asDict().keys() == set(docs.columns)
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_windows_of_many_texts_are_hashed_side_by_side():
    draw = random.Random(4)
    words = [b"", b"a", b"aa", b"12345678", b"123456789", b"\x00", b"\x00\x00", b"x" * 64, b"x" * 65, b"x" * 500]
    texts = [b"", b" \n", *(b" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(40)), b"\t"]
    hashes, begins = repeated_passages.word_hashes(texts)
    split = [text.split() for text in texts]
    assert np.diff(begins).tolist() == [len(found) for found in split]
    assert len(set(zip(sum(split, []), hashes.tolist()))) == len(set(hashes.tolist())) == len(words) - 1
    together = list(zip(*(c.tolist() for c in repeated_passages.stretches(hashes, begins))))
    alone = []
    for i, text in enumerate(texts):
        found = repeated_passages.stretches(*repeated_passages.word_hashes([text]))
        alone += [(i, *row[1:]) for row in zip(*(c.tolist() for c in found))]
    assert together == alone and len(alone) > 40


def test_simhash_groups_equal_brute_force(spark):
    docs = made_documents(spark)
    found = simhash.near_duplicate_groups(docs).collect()
    prints = [np.uint64(r.print & (2**64 - 1)) for r in found]
    group = list(range(len(found)))
    for i in range(len(found)):
        for j in range(i):
            if int(np.bitwise_count(prints[i] ^ prints[j])) <= 3:
                group = [group[i] if g == group[j] else g for g in group]
    for i, row in enumerate(found):
        members = [found[j].doc_id for j in range(len(found)) if group[j] == group[i] and found[j].doc_id is not None]
        assert row.component_id == min(members, default=None)
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in found}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_quality_counts_equal_a_plain_count():
    draw = random.Random(8)
    texts = [None, "", " \n\n", "a b c", "a b c a b c", "x x x x", "\u00e9 # $1 \n\u00e9 # $1 \n  \nWHY!"]
    texts += ["".join(draw.choice(["a", "b", "#", " ", " ", "\n"]) for _ in range(draw.randint(1, 80))) for _ in range(200)]
    for text in texts:
        words = (text or "").split()
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        expected = len(words), sum(map(len, words)), sum(w.count(c) for w in words for c in "#*$%&|<>")
        counts = dict(zip(quality_rules.COUNTS, quality_rules.measure(text)))
        assert tuple(counts.values())[:3] == expected
        assert (counts["n_repeat_words"], counts["n_dup_lines"]) == (len(again), len(lines) - len(set(lines)))


def test_fingerprint_equals_a_vote_of_each_bit():
    for text in (None, "", " \t", "One two", "one TWO three", "a b c a b c a b", "\u00c9t\u00e9 x y z"):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        expected = sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))
        assert simhash.fingerprint(text, 3) & (2**64 - 1) == expected


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_close_fingerprints_meet_in_some_chain(spark, distance):
    draw = random.Random(distance)
    prints = {}
    for pair in range(300):
        one = draw.getrandbits(64)
        other = one
        for bit in draw.sample(range(64), distance + pair % 2):
            other ^= 1 << bit
        prints.update({one: pair, other: pair})
    signed = [(p - (p >> 63 << 64), "") for p in prints]
    blocks = simhash.filed(spark.createDataFrame(signed, "print long, text string").select("print"), distance)
    batches = blocks.sort("file", "block").toArrow().to_batches(max_chunksize=7)
    found = [row for batch in simhash.link_blocks(iter(batches), distance) for row in batch.to_pylist()]
    linked = {prints[row["a"] & (2**64 - 1)] for row in found}
    assert all(prints[row["b"] & (2**64 - 1)] in linked for row in found)
    assert linked == set(range(0, 300, 2))


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(50)) for name in ("a", "b", "c"))
    rows = [(None, one), (None, one), (5, two), (5, two), (7, two), (7, three), (None, three), (8, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", "own") for i, t in rows], SCHEMA)
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == [("5", two), ("7", three), ("8", ""), ("None", one)]
    assert simhash.one_of_each_group(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert len({roots[i] for i in range(61)}) == 1 and roots[100] == roots[101] != roots[0]


def test_binomial_bound_is_exact():
    assert quality_rules.at_most(0, 59, 0.05, 0.05) and not quality_rules.at_most(0, 58, 0.05, 0.05)
    assert not quality_rules.at_most(0, 0, 0.05, 0.05)


def test_quality_cutoffs(spark):
    good, junk = " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i}$$" for i in range(60))
    rows = [(i, good, "en", "") for i in range(1500)] + [(2000, junk, "en", ""), (2001, None, None, None), (2002, "short", "en", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(1500)] + [(2000, 0), (2000, 1)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).where("doc_id >= 1499").collect()}
    assert [judged[i].kept for i in (1499, 2000, 2001, 2002)] == [True, False, False, False]
    assert (judged[2000].n_symbols, judged[2000].word_chars, judged[2001].n_words) == (120, len(junk) - 59, 0)
    assert quality_rules.keep_good_documents(docs, labels.limit(0)).count() == 1501


def test_texts_without_words_in_languages_with_cutoffs(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good, ("en", "de")[i % 2], "") for i in range(3600)]
    rows += [(4000, None, "en", ""), (4001, "", "de", ""), (4002, " \n", "en", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(3600)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, labels)
    assert sorted(r.doc_id for r in judged.where("not kept").collect()) == [4000, 4001, 4002]
    assert quality_rules.keep_good_documents(docs, labels).count() == 3600


def test_fingerprints_follow_the_order_of_documents(spark):
    docs = made_documents(spark).where("own = 'own'")
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    found = edit_fingerprints.fingerprint_documents(docs).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for i, (text, row) in enumerate(zip(texts, found)):
        quarter, following = len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - quarter] + following[:quarter]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        walks = edit_fingerprints.Walks()
        kinds = edit_fingerprints.kinds_of(edited)
        assert row.edited_fingerprint == walks.fingerprint(kinds, walks.walk(kinds))
    assert found[4].fingerprint == found[5].fingerprint
    classes = edit_fingerprints.similarity_classes(spark.createDataFrame(found)).collect()
    class_of = {r.fingerprint: r.class_id for r in classes}
    assert class_of[found[5].fingerprint] == class_of[found[4].fingerprint] == 4
    assert edit_fingerprints.fingerprint_documents(docs.limit(0)).count() == 0


def test_similar_fingerprints_share_a_class(spark):
    draw = random.Random(4)
    made = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    # Fingerprints made up for the test. ``lead`` is in the first band of 2 and 3, their only common one.
    lead, rest = made(8), made(56)
    changed = "".join("g" if i % 8 == 0 else digit for i, digit in enumerate(rest))
    fine = made(127)
    rows = [(None, "00" + lead + made(56)), (1, "00" + lead + made(56)), (2, "00" + lead + rest), (3, "00" + lead + changed)]
    rows += [(4, "02" + fine), (5, "03" + fine[::2]), (6, "03" + made(64)), (7, "00"), (8, "00"), (9, "02" + fine)]
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    class_of = {r.fingerprint: r.class_id for r in edit_fingerprints.similarity_classes(prints).collect()}
    assert [class_of[fingerprint] for _, fingerprint in rows] == [None, 1, 2, 2, 4, 4, 6, 7, 7, 4]
    assert edit_fingerprints.similarity_classes(prints.limit(0)).count() == 0


def test_links_join_what_is_alike():
    draw = random.Random(6)
    base = "".join(draw.choices("0123456789abcdef", k=127))
    edit = lambda text, share: "".join(draw.choice("0123456789abcdef") if draw.random() < share else c for c in text)
    prints = [f"{level:02d}" + edit(base[:: 1 << level], draw.random())[: draw.randint(0, 127)] for level in (0, 1, 2) for _ in range(40)]
    prints = sorted(set(prints))
    group = list(range(len(prints)))
    joined = list(group)
    for i in range(len(prints)):
        for j in range(i):
            if edit_fingerprints.likeness(prints[i], prints[j]) >= 0.6:
                group = [group[i] if g == group[j] else g for g in group]
    for i, j in edit_fingerprints.links(prints, 0.6):
        assert edit_fingerprints.likeness(prints[i], prints[j]) >= 0.6
        joined = [joined[i] if g == joined[j] else g for g in joined]
    same = lambda of: {(i, j) for i in range(len(of)) for j in range(i) if of[i] == of[j]}
    assert same(joined) == same(group)


@pytest.mark.parametrize(
    "url, host, path, rule",
    [
        ("http://WWW.Example.com/en/1?x", "www.example.com", "/en/1", "www.example.com/en/"),
        ("https://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/"),
        ("https://notexample.com/en/1#t", "notexample.com", "/en/1", "com/"),
        ("http://a.net/fr/", "a.net", "/fr/", "net/fr/"),
        ("http://a.com", "a.com", "", None),
        ("no scheme", "", "", None),
        (None, "", "", None),
    ],
)
def test_url_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    row = url_filter.judge_urls(pages).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)


def test_digest_keeps_separators_that_are_no_white_space_of_words(spark, scratch):
    texts = [None, " a  b \x85", "a ", "\ta\nb \n"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    found = {r.doc_id: r.kept_sha256 for r in repeated_passages.documents_without_repeats(spark, scratch).collect()}
    words = [b" ".join((t or "").encode().split()) for t in texts]
    assert found == {i: hashlib.sha256(w).hexdigest() for i, w in enumerate(words)}
