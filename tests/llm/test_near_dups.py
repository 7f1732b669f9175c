import random
from itertools import combinations

import numpy as np
import pytest

from lakeshore.llm import near_dups
from lakeshore.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def shingle_set(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def by_hand(rows, width):
    """(doc_id, shingles, component) by comparing all pairs."""
    sets = [(d, shingle_set(t, width)) for d, t in rows]
    component = {d: d for d, _ in rows}
    for (a, x), (b, y) in combinations(sets, 2):
        if x and y and None not in (a, b) and 100 * len(x & y) >= 80 * len(x | y):
            low, high = sorted((component[a], component[b]))
            component = {d: low if c == high else c for d, c in component.items()}
    return sorted(((d, len(s), component[d], d == component[d]) for d, s in sets), key=str)


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def family(seed, size):
    """Invented texts: copies of a few originals with more and more changed words."""
    rng = random.Random(seed)
    originals = [" ".join(rng.choices(WORDS, k=n)) for n in (1, 2, 3, 5, 9, 60, 150, 150)]
    return [edited(rng, rng.choice(originals), rng.choice([0, 0, 1, 2, 4])) for _ in range(size)]


def check(spark, rows, width=4):
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, node string, root int").repartition(5)
    got = [tuple(r) for r in near_dups.near_duplicates(docs, width).collect()]
    assert sorted(got, key=str) == by_hand(rows, width)


def test_families_match_all_pairs(spark):
    check(spark, list(enumerate(family(1, 250))))


def test_large_groups_in_blocks_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK_SHINGLES", 6_000)
    check(spark, list(enumerate(family(2, 200), 1000)), width=5)


def test_bands_are_shuffled_once(spark, monkeypatch):
    graphs = []
    monkeypatch.setattr(near_dups, "connected_components", lambda edges: graphs.append(edges) or connected_components(edges))
    near_dups.near_duplicates(spark.createDataFrame(list(enumerate(family(3, 40))), "doc_id long, text string"))
    # A final plan before it runs, with the joins of large tables.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = graphs[0].where("node != hub")._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    by_band = [line for line in plan if "Exchange hashpartitioning(band" in line]
    assert sum("ReusedExchange" not in line for line in by_band) == 1


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one "), (6, "one "), (7, "É a b c d"), (8, "é a b c d"),
            (9, "a b c d " * 9_000), (10, "A\vB C D " * 9_000), (10, "one more text with other words"), (12, "one more text with other words"), (12, "ONE")]
    check(spark, rows)
    free = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, "one two")], "doc_id long, text string")
    assert {tuple(r) for r in near_dups.near_duplicates(free).collect()} == {(None, 1, None, True), (3, 1, 3, True)}


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(0)
    for size in (1, 3, 40, 5_000):
        pool = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
        agree = [np.mean(near_dups.sketch(near_dups._mix(pool[:size * 3 // 2] + np.uint64(k))) == near_dups.sketch(near_dups._mix(pool[size // 2:] + np.uint64(k))))
                 for k in range(30)]
        a, b = set(pool[:size * 3 // 2].tolist()), set(pool[size // 2:].tolist())
        assert abs(np.mean(agree) - len(a & b) / len(a | b)) < 0.06


@pytest.mark.parametrize("edges", [[], [(i, i + 1) for i in range(60)], [(5, i) for i in range(50)] + [(70, 71), (71, 71), (72, 72)]])
def test_components(spark, edges):
    got = dict(map(tuple, connected_components(spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()))
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    assert got == root


def test_empty_table(spark):
    assert near_dups.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
