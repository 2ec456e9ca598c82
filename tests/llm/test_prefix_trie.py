"""The conversation trie against brute force, on conversations made up for the tests."""

import hashlib
import random

import pytest

from tenderlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, kind string"


def brute_force(rows):
    paths = {}
    for r in sorted(rows, key=lambda r: (r.turn is not None, r.turn or 0)):
        if r.conv_id is not None:
            path = paths.setdefault(r.conv_id, ())
            if (r.turn, r.role, r.text) != (None, None, None):
                paths[r.conv_id] = (*path, (r.role or "", r.text or ""))
    members = {}
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    found = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(o[:-1] == p for o in below if o)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(i) for i in ids if paths[i] == path)
        parent = members[path[:-1]][0] if path else None
        children = sum(len(p) == len(path) + 1 for p in below)
        found.append((ids[0], len(path), parent, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("ranges", [1, 40])
def test_nodes_equal_brute_force(spark, monkeypatch, ranges):
    monkeypatch.setattr(prefix_trie, "RANGE", 1_000_000 if ranges == 1 else 20)
    monkeypatch.setattr(prefix_trie, "IDS_PER_ROW", 3)
    monkeypatch.setattr(prefix_trie, "BATCH", 7)
    draw = random.Random(ranges)
    rows = []
    for conv_id in range(150):
        size = draw.choice([0, 1, 2, 3, 5, 9])
        rows += [(conv_id, t, draw.choice(["user", "bot"]) if t > 2 else "user", "ab"[draw.random() < 0.2] * (t + 1), "", None) for t in range(size)]
        rows += [(conv_id, None, None, None, "x", None)] * (size == 0)
    rows += [(200 + i, t, "user", f"turn {t}", "", None) for i in range(20) for t in range(70 - i % 3)]
    rows += [(300, None, None, "ä", "", None), (300, 4, None, "", "", None), (None, 1, "user", "a", "", None)]
    rows += [(301, 1, "user", "same", "", None)] * 2
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    found = prefix_trie.prefix_nodes(table).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force(table.collect())
    assert prefix_trie.prefix_nodes(table.limit(0)).count() == 0


def test_depth_with_most_trailing_zeros():
    zeros = lambda n: (n & -n).bit_length()
    for low in range(20):
        for high in range(low + 1, 40):
            assert prefix_trie.fattest(low, high) == max(range(low + 1, high + 1), key=zeros)
