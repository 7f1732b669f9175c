import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lakeshore.llm import prefix_join

WORDS = [f"w{i}" for i in range(300)]


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def by_hand(rows, width, percent):
    """(doc_id, shingles, component) by comparing all pairs."""
    sets = [(d, shingle_set(t, width)) for d, t in rows]
    component = {d: d for d, _ in rows}
    for (a, x), (b, y) in combinations(sets, 2):
        if x and y and None not in (a, b) and 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((component[a], component[b]))
            component = {d: low if c == high else c for d, c in component.items()}
    return sorted(((d, len(s), component[d]) for d, s in sets), key=str)


def family(seed, size):
    """Made-up texts: copies of a few originals with changed words, many of them holding one shared passage."""
    rng = random.Random(seed)
    originals = [" ".join(rng.choices(WORDS, k=n)) for n in (1, 2, 3, 6, 12, 50, 90, 140, 140)]
    passage = " ".join(rng.choices(WORDS, k=60))
    out = []
    for _ in range(size):
        words = rng.choice(originals).split(" ")
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        out.append(" ".join([*words, passage] if rng.random() < 0.4 else words))
    return out


def check(spark, rows, width=4, percent=85):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, node string, root int").repartition(5)
    got = [tuple(r) for r in prefix_join.similar_documents(docs, width, percent).collect()]
    assert sorted(got, key=str) == by_hand(rows, width, percent)


@pytest.mark.parametrize("width,percent", [(4, 85), (2, 60)])
def test_groups_match_all_pairs(spark, width, percent):
    check(spark, list(enumerate(family(width, 260))), width, percent)


def test_large_clusters_in_blocks_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(prefix_join, "BLOCK_SHINGLES", 5_000)
    monkeypatch.setattr(prefix_join, "LEADERS", 2)
    check(spark, list(enumerate(family(7, 220), 100)), 3, 70)


def test_sets_in_one_task_match_all_pairs():
    rng = np.random.default_rng(0)
    for percent in (60, 85, 100):
        pool = [np.unique(rng.integers(0, 900, rng.integers(1, 60))) for _ in range(8)]
        sets = [np.unique(np.where(rng.random(len(p)) < rng.choice([0, 0.05, 0.2]), rng.integers(0, 900, len(p)), p)).astype(np.uint64) for p in pool for _ in range(12)]
        want = np.arange(len(sets))
        for i, j in combinations(range(len(sets)), 2):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                want[want == want[j]] = want[i]
        for asking in (None, np.ones(len(sets), bool)):
            got = prefix_join.linked_groups(sets, percent, asking)
            assert ((got[:, None] == got) == (want[:, None] == want)).all()


def test_odd_rows(spark):
    check(spark, [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one "), (6, "one "), (7, "É a b c d"), (8, "é a b c d"), (9, "a b c d " * 9_000),
                  (10, "A\vB C D " * 9_000), (10, "one more text with other words"), (12, "one more text with other words"), (12, "ONE"), (None, "one")])
    assert prefix_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_that_only_quote_each_other_form_no_cluster(spark, monkeypatch):
    """Each made-up text shares a quarter with the text before it and another with the next."""
    rng, members = random.Random(3), []
    shared, own = ([" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for _ in range(61)] for n in (50, 100))
    rows = [(i, f"{a} {b} {c}") for i, (a, b, c) in enumerate(zip(shared, own, shared[1:]))]
    verified = prefix_join._verified
    monkeypatch.setattr(prefix_join, "_verified", lambda found, *rest: members.append(found) or verified(found, *rest))
    check(spark, [*rows, (100, rows[0][1] + " more")])
    sizes = Counter(r.root for r in members[0].collect())
    assert 2 <= sizes[0] <= max(sizes.values()) < 10


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(1)
    for percent in (60, 85, 100):
        for n in [*range(1, 40), 300, 5_000]:
            whole = np.unique(rng.integers(0, 2**64, n, np.uint64))
            for smallest in {-(-n * percent // 100), n}:
                part = np.sort(rng.permutation(whole)[:smallest])
                assert np.isin(prefix_join.part_keys(part, percent), prefix_join.part_keys(whole, percent)).any()
                swapped = n * (100 - percent) // (100 + percent)
                other = np.unique(np.concatenate([rng.permutation(whole)[swapped:], rng.integers(0, 2**64, swapped, np.uint64)]))
                assert np.isin(prefix_join.part_keys(other, percent), prefix_join.part_keys(whole, percent)).any()
