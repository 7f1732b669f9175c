import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeshore.llm import lexical_rank

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_hand(docs, items, k):
    counts = [(d, Counter(split(t))) for d, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, _ in items if i is not None}:
        wanted = {t for i, text in items if i == item for t in split(text)}
        scores = []
        for d, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            if score > 0 and d is not None:
                scores.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"PASS_CHARS": 200, "DOCUMENT_TILE": 7, "QUERY_TILE": 3}])
def test_ranking_matches_plain_python(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_rank, name, value)
    rng = random.Random(4)
    words = ["Ab", "ab", "é", "É", "x1", "the", "the", "the", "a_b", "c-d", " ", "zz"] + [f"w{i}" for i in range(40)]
    texts = [rng.choice([" ", "\n", "; "]).join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(150)]
    docs = [*enumerate(texts + texts[:40]), (500, None), (501, ""), (502, " ,."), (503, "the ab " * 20_000), (None, texts[0]), (3, texts[9]), (3, texts[3])]
    items = [*enumerate(texts[:15]), (20, None), (21, ""), (22, "unknown"), (23, "the"), (0, texts[30]), (None, "the")]
    frame = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, score int, item_id int").repartition(4)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int")
    assert sorted(map(tuple, lexical_rank.rank_documents(frame, asked, 5).select("item_id", "rank", "doc_id", "score").collect())) == by_hand(docs, items, 5)


def test_products_beyond_exact_doubles():
    rng = np.random.default_rng(1)
    weights, impact = rng.integers(0, 2**32, (3, 50)), rng.integers(0, 10**6, (50, 4))
    assert (lexical_rank.exact_product(weights, impact.astype(float)) == weights @ impact).all()


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "some text")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert lexical_rank.rank_documents(docs, items.limit(0)).count() == 0
    assert lexical_rank.rank_documents(docs.limit(0), items).count() == 0
