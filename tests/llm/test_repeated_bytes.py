"""Removal of repeated strings against brute force, on texts made up for the tests."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tenderlens.llm import repeated_bytes

SCHEMA = "doc_id long, text string, start string, own string"


def brute_force(texts):
    raw = [(t or "").encode() for t in texts]
    length, seen = repeated_bytes.LENGTH, {}
    for text in raw:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    for text in raw:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        yield bytes(b for b, out in zip(text, gone) if not out), len(text), sum(gone), sum(part != b"" for part in bytes(gone).split(b"\0"))


@pytest.mark.parametrize("part", [4096, 3])
def test_removal_equals_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(repeated_bytes, "PART", part)
    monkeypatch.setattr(repeated_bytes, "TOGETHER", 16)
    monkeypatch.setattr(repeated_bytes, "PIECE", 1 << 12)
    repeated_bytes._hashing.cache_clear()
    draw = random.Random(part)
    text = lambda n: "".join(draw.choices("abcdefg é\n", k=n))
    base, shared = text(1500), text(520)
    texts = [None, "", "a", base, base, base[:700] + "x" + base[700:], base[3:450], base[200:], shared, "a" * 900, "ab" * 600]
    texts += [text(draw.randint(0, 600)) + shared[draw.randint(0, 3) : draw.randint(380, 520)] + text(draw.randint(0, 600)) for _ in range(25)]
    texts += [text(draw.randint(300, 1200)) for _ in range(10)] + [text(50) + base[900:1400] + text(9000) + base[880:1330]]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)] + [(None, text(700), None, "own")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = repeated_bytes.remove_repeated_bytes(table).collect()
    got = [(str(r.own.doc_id), (bytes(r.kept or b""), r.n_bytes, r.n_removed, r.n_spans)) for r in found]
    expected = brute_force([r[1] for r in rows])
    assert sorted(got) == sorted((str(r[0]), e) for r, e in zip(rows, expected))
    assert found[0].own.asDict().keys() == set(table.columns) - {"text"}
    assert repeated_bytes.remove_repeated_bytes(table.limit(0)).count() == 0


def test_segments_of_one_anchor_take_little_memory():
    n, draw = repeated_bytes.TOGETHER, np.random.default_rng(2)
    codes = np.tile(draw.integers(97, 123, repeated_bytes.WIDTH, np.uint8), (n, 1))
    codes[np.arange(n), draw.integers(0, repeated_bytes.WIDTH, n)] = 65
    columns = {"text_key": np.arange(n), "at": np.full(n, 1000), "anchor": np.ones(n, int), "parts": np.full(n, 3)}
    rows = pa.table(columns | {"bytes": pa.array([c.tobytes() for c in codes], pa.binary())})
    tracemalloc.start()
    found = repeated_bytes._string_rows(rows)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows > n and most < 10 * codes.nbytes
