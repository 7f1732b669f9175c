import re
from collections import Counter

from lakeshore.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    """The measures of one text, by their definitions."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_of_odd_texts(spark):
    texts = [None, "", " \n ", "a", "a b c a b c", "x " * 200, "a b a b a b a", "ä|ö <#>\n\nä|ö <#>\r\nä|ö <#>", "one two three " * 20_000,
             " ".join(f"w{i}" for i in range(60)) + "\n1 2 3 1 2 3 2 3", "🙂 " * 3]
    docs = spark.createDataFrame([(i, t, 1, 2.0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int, score double")
    got = quality.judge_documents(docs, spark.createDataFrame([], "doc_id long")).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (*(r[m] for m in quality.MEASURES), r.base_failed) == by_hand(texts[r.row.doc_id])
        assert r.kept == (not r.base_failed)


def test_windows_of_a_long_text_with_nearly_equal_hashes_are_different(spark):
    # Made-up words: the hashes of the first two windows that start with x differ in their low 20 bits only.
    text = "x y 8280739 x y 11310199 " + " ".join(f"w{i}" for i in range(600_000))
    docs = spark.createDataFrame([(1, text), (2, f"{text} x y 11310199")], "doc_id long, text string")
    got = quality._with_repeated_words(quality.with_hashes(docs)).select("row.doc_id", "n_repeat_words").collect()
    assert dict(map(tuple, got)) == {1: 0, 2: 6}


def test_job_measures_and_held_out_labels(spark, data_dir):
    """Documents with odd ids are judged by labels of even ones."""
    base = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_documents(docs.repartition(16), quality.trusted_labels(spark, base).where("doc_id % 2 = 0"))
    found = Counter((r.quality, r.kept) for r in judged.select("row.doc_id", "kept", "base_failed").where("NOT base_failed").join(
        labels.where("doc_id % 2 = 1"), "doc_id").collect())
    assert found[1, True] > 0.995 * (found[1, True] + found[1, False])
    assert found[0, False] > 0.9 * (found[0, True] + found[0, False])


def test_measures_match_on_the_table(spark, sf001):
    texts = dict(map(tuple, spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()))
    for r in quality.quality_job(spark, sf001).collect():
        assert (*(r[m] for m in quality.MEASURES), r.base_failed) == by_hand(texts[r.doc_id])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.judge_documents(docs, docs).count() == 0


def test_every_trusted_document_counts(spark):
    """Made-up texts: 24,000 trusted documents, of which one in a hundred has words of its own."""
    def text(i):
        return " ".join(f"{'rare' if i % 100 == 0 else 'good'}{(i + k * k) % 97}" for k in range(60))

    docs = spark.createDataFrame([(i, text(i)) for i in range(24_000)], "doc_id long, text string").repartition(8)
    good = quality.with_hashes(quality._trusted_texts(docs, docs.union(docs)))
    halves = quality._bucket_counts(good, good["row.half"])
    assert sum(map(sum, halves)) == 24_000 * (2 * 60 - 1)
    assert min(map(sum, halves)) > 11_000 * (2 * 60 - 1)
    assert quality.judge_documents(docs, docs).where("kept").count() == 24_000


def test_trusted_documents_are_found_without_shuffling_texts(spark, monkeypatch, capsys):
    """With one bit for each id, many other documents meet a bit by chance."""
    monkeypatch.setattr(quality, "BITS_PER_ID", 1)
    docs = spark.range(-60_000, 60_000).selectExpr("IF(id = 0, NULL, id) AS doc_id", "concat('text ', id) AS text")
    ids = spark.range(-90_000, 90_000, 3).selectExpr("id AS doc_id").where("id <> 0")
    found = quality._mark_ids(docs.union(docs.where("doc_id = 3")), ids)
    assert found.count() == 120_001
    found = found.where("found")
    assert sorted(r.doc_id for r in found.collect()) == sorted([i for i in range(-60_000, 60_000, 3) if i] + [3])
    found.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
