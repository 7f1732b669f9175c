import hashlib
from collections import defaultdict

import numpy as np

from lakeshore.llm import line_dedup

SPACE = " \t\n\x0b\x0c\r"
LONG = "A line that is long enough to count as a passage"


def lowered(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def by_hand(rows):
    """(doc_id, lines, dropped lines, kept text) of each (doc_id, text) row, by the rule as stated."""
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[lowered(line)].add(doc_id)
    keeper = {key: max((d for d in ids if d is not None), default=None)
              for key, ids in holders.items() if len(key) >= 40 and len(ids) >= 5}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if keeper.get(lowered(line), doc_id) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def check(spark, rows):
    """Compare with the rule; return how many lines each document loses."""
    docs = spark.createDataFrame([(d, t, "x", "y") for d, t in rows], "doc_id long, text string, kept string, keys string")
    got = [(r.row.doc_id, r.n_lines, r.n_dropped, r.kept) for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == sorted(by_hand(rows), key=str)
    return {r[0]: r[2] for r in got}


def test_lines_of_five_documents_stay_in_the_largest_id(spark):
    rows = [(i, f"own {i}\n  {LONG.upper() if i % 2 else LONG}\t\nend\n{LONG}") for i in range(5)]
    assert check(spark, rows) == {0: 2, 1: 2, 2: 2, 3: 2, 4: 0}
    assert check(spark, rows[:4]) == dict.fromkeys(range(4), 0)


def test_odd_rows(spark):
    accent = "É" + "é" * 39
    rows = [(1, None), (2, ""), (None, LONG), (3, "\n\n"), (4, LONG + "\n" + LONG), (4, LONG), (5, LONG), (6, LONG), (7, "x " * 50_000),
            (8, LONG), (9, accent), (10, accent.lower()), (11, accent), (12, accent), (13, accent), (14, "é" * 39), (15, LONG[:39])]
    dropped = check(spark, rows)
    assert dropped[None] == 1 and dropped[8] == 0 and dropped[10] == 0


def test_a_full_filter_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_filter_bits", lambda docs: 8)
    monkeypatch.setattr(line_dedup, "SEGMENT_BITS", 8)
    assert check(spark, [(i, f"{LONG}\n{LONG} {i}") for i in range(20)])[3] == 1


def test_filter_holds_every_repeated_line(spark):
    docs = spark.createDataFrame([(i, f"{LONG} {i % 50}\n{LONG} {i} once") for i in range(100)], "doc_id long, text string").repartition(7)
    found = np.unpackbits(line_dedup.repeated_line_filter(docs))
    at = [line_dedup._positions(np.frombuffer(line_dedup.line_key(f"{LONG} {i}"), np.uint64), len(found)) for i in range(50)]
    assert all(found[a].all() for a in at)
    assert found.sum() < 110


def test_job_matches_the_rule(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_lines, r.kept_sha256) for r in line_dedup.line_dedup_job(spark, sf001).collect()}
    assert got == {d: (n, hashlib.sha256(kept.encode()).hexdigest()) for d, n, _, kept in by_hand(rows)}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert line_dedup.line_dedup_job(spark, str(tmp_path)).count() == 0
