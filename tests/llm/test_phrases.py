import random
import re
from collections import Counter

import pytest

from lakeshore.llm import phrases


def by_hand(rows, min_count, top):
    """The report from counting every phrase in plain Python."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    inner = {(lang, words[i:i + k], a) for (lang, words), a in found.items() for k in range(2, len(words)) for i in range(len(words) - k + 1)}
    out = []
    for lang in totals:
        scored = []
        for (_, words), a in ((key, a) for key, a in found.items() if key[0] == lang and (*key, a) not in inner):
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, " ".join(words).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, x, y, totals[lang], -s) for rank, (s, a, p, x, y) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def corpus(seed, size=300):
    """Made-up texts over few words, with one pair in a third of all places and one shared passage."""
    rng = random.Random(seed)
    passage = "as stated in the general terms of use"
    rows = []
    for _ in range(size):
        words = rng.choices(["hot pair", "the", "The", "of", "a", "é", "x.", "y,", "z\n", "rare%d" % rng.randrange(99), passage], [9, 5, 2, 4, 3, 2, 1, 1, 1, 1, 1], k=rng.randrange(40))
        rows.append((rng.choice(["en", "en", "de", None]), rng.choice([" ", " ", "\t "]).join(words)))
    return [*rows, ("en", None), ("fr", ""), ("en", " \t.,"), ("es", "word " * 5_000), rows[0], rows[0]]


@pytest.mark.parametrize("limits", [{}, {"GROUP_SUFFIXES": 400, "CHUNK_WORDS": 97}, {"MAX_BROADCAST_WORDS": 3, "GROUP_SUFFIXES": 900}])
def test_counts_match_plain_python(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(phrases, name, value)
    rows = corpus(len(limits))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, words string, n int").repartition(5)
    assert sorted(map(tuple, phrases.mine_phrases(docs, min_count=12, top=40).collect())) == by_hand(rows, 12, 40)


def test_large_products_are_exact(spark):
    row = spark.createDataFrame([(3 * 10**9, 10**12 + 7, 3 * 10**9 + 1, 4 * 10**9)], "a long, n long, l long, r long")
    score = row.select(phrases._score(row.a, row.n, row.l, row.r)).first()[0]
    assert score == 1000 * 3 * 10**9 * (10**12 + 7) // ((3 * 10**9 + 1) * 4 * 10**9)


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
