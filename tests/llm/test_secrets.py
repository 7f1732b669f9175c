"""All credentials here are made up for the tests."""

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from lakeshore.llm import secrets

KEY = "AKIA" + "Q7" * 8
RANDOM = "zX9" * 8


def kinds(text):
    return [(s.kind, text[s.start:s.end]) for s in secrets.scan(text)]


def by_hand(text):
    """The kinds reported alone, by a plain reading of their patterns."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_weak_parts_need_complements_in_reach():
    assert kinds(f"see {RANDOM} there") == []
    assert kinds("user: maria and https://db.example.com/x") == []
    assert kinds(f"user: maria {RANDOM}") == [("identifier", "user: maria"), ("secret", RANDOM)]
    assert kinds(f"user: maria {' ' * 300} {RANDOM}") == []
    assert kinds(f"{KEY} on https://db.example.com with {RANDOM}") == [
        ("access", KEY), ("endpoint", "https://db.example.com"), ("secret", RANDOM)]


def test_parts_of_addresses_and_names_made_of_words_are_no_secrets():
    assert kinds("User: maria wrote https://example.com/Docs/Release2024/UserGuide here") == []
    for name in ("getUserAccountByIdV2FromDatabase", "AbstractSingletonProxyFactory2Bean", "docs/Release2024/UserGuide", "convertUtf8StringToUpperCase"):
        assert kinds(f"account: none. Call {name} then") == []
    address = f"postgres://svc:{RANDOM}@db.example.com/Main2Database/AndMoreOfIt"
    assert ("secret", RANDOM) in kinds(f"user: svc {address}") and len(kinds(f"user: svc {address}")) == 3


def test_most_random_strings_look_random():
    rng = random.Random(4)
    for size, least in ((20, 0.9), (40, 0.98)):
        drawn = ["".join(rng.choices(string.ascii_letters + string.digits, k=size)) for _ in range(2_000)]
        assert sum(map(secrets.looks_random, drawn)) > least * len(drawn)


def test_linked_parts_match_all_pairs():
    rng = random.Random(5)
    pieces = ["user: maria", KEY, RANDOM, "https://db.example.com/x", "password=abcdefgh1", "word " * 25, "ab" * 20]
    for _ in range(300):
        text = " ".join(rng.choices(pieces, k=rng.randrange(1, 9)))
        found = by_hand(text)
        parts = [("identifier", *m.span()) for m in re.finditer("user: maria", text)] + [("secret", *m.span()) for m in re.finditer(RANDOM, text)]
        parts += [("endpoint", *m.span()) for m in re.finditer(r"https\S+", text)]
        names = [s for s in found + parts if s[0] in ("identifier", "access")]
        keys = [s for s in found + parts if s[0] in ("secret", "assign", "hex")]

        def near(span, others):
            return any(a <= span[2] + secrets.REACH and b >= span[1] - secrets.REACH for _, a, b in others)

        linked = {s for s in parts if (s[0] == "identifier" or near(s, names)) and (s[0] == "secret" or near(s, keys))}
        assert {(s.kind, s.start, s.end) for s in secrets.scan(text)} == set(found) | linked


def test_names_and_schemes_in_any_case():
    for name in ("User: maria", "DB_USER=svc", "AWS_ACCESS_KEY_ID=abc", "userName = maria"):
        assert [kind for kind, _ in kinds(f"{name}\n{RANDOM}")] == ["identifier", "secret"]
    assert kinds(f"{KEY} on HTTPS://db.example.com with {RANDOM}")[1] == ("endpoint", "HTTPS://db.example.com")


def test_failing_matches_are_dropped_and_long_s_is_no_letter_s():
    assert kinds("password = short, AKIA123, " + "ab" * 15) == []
    assert kinds("paſſword = longenough") == []
    assert kinds('"Api_Key" : "abcdefgh"')[0][0] == "assign"


def test_odd_texts(spark):
    texts = [None, "", "é" * 5 + " TOKEN=abcdefgh1", "a" * 200_000, "token=" * 20_000, "f" * 100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in docs.select("doc_id", secrets.secret_spans(F.col("text")).alias("found")).collect():
        assert [tuple(s) for s in row.found if s.kind in secrets.ALONE] == by_hand(texts[row.doc_id] or "")


def test_job_matches_a_plain_scan(spark, sf001):
    rows = {r.doc_id: r for r in secrets.secret_scan_job(spark, sf001).collect()}
    for doc_id, text in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        alone = by_hand(text or "")
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in alone)
        assert rows[doc_id].base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert [rows[doc_id][f"n_{k}"] for k in secrets.ALONE] == [sum(s[0] == k for s in alone) for k in secrets.ALONE]
        assert set(filter(None, written.split(","))) <= set(rows[doc_id].spans.split(","))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert secrets.secret_scan_job(spark, str(tmp_path)).count() == 0
