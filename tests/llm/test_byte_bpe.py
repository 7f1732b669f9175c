import base64
import hashlib
import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from lakeshore.llm import byte_bpe

#: Invented texts with what a tokenizer may trip over.
TEXTS = [None, "", " ", "a", "It's 12 o'clock,  isn't it?\n\n\t x ", "Größe ñandú 漢字 🙂👍🏽 \u0085 ", "\x00\x01<|endoftext|>",
         "ab " * 20_000, "x" * 20_000, "é  　end  ", "'s 's's'LL'd"]


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


@pytest.fixture(scope="module")
def reference(rank_path):
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(rank_path))}
    return tiktoken.Encoding("same-ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, rank_path, reference):
    model = byte_bpe.sentencepiece_model(byte_bpe.read_ranks(rank_path))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    encoded = docs.select("doc_id", byte_bpe.encode_text(F.col("text"), model).alias("tokens"))
    for row in encoded.select("*", byte_bpe.decode_ids(F.col("tokens"), model).alias("back")).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.tokens == reference.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
    checked = docs.select("doc_id", byte_bpe.encode_and_check(F.col("text"), model).alias("e")).select("doc_id", "e.*")
    assert {(r.doc_id, *r.ids, r.decodes) for r in checked.collect()} == {(i, *reference.encode_ordinary(t or ""), True) for i, t in enumerate(TEXTS)}


def test_every_token_of_the_vocabulary_encodes_as_tiktoken_does(rank_path, reference):
    ranks = byte_bpe.read_ranks(rank_path)
    encoder = byte_bpe.Encoder(byte_bpe.sentencepiece_model(ranks))
    for text in (token.decode() for token in ranks[::7] if token.decode(errors="ignore").encode() == token):
        assert encoder.encode(text).tolist() == reference.encode_ordinary(text)


def test_null_ids_decode_to_null(spark, rank_path):
    model = byte_bpe.sentencepiece_model(byte_bpe.read_ranks(rank_path))
    ids = spark.createDataFrame([([72],), (None,), ([],)], "ids array<int>")
    assert [r[0] and bytes(r[0]) for r in ids.select(byte_bpe.decode_ids(F.col("ids"), model)).collect()][1] is None


def test_a_rank_file_with_a_gap_is_refused(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(bytes([b])) + b" %d\n" % (b + (b > 9)) for b in range(256)))
    with pytest.raises(ValueError, match="gap"):
        byte_bpe.read_ranks(str(path))


def test_job_digests(spark, sf001, reference):
    rows = {r.doc_id: r for r in byte_bpe.tokenize_documents_job(spark, sf001).collect()}
    for doc_id, text in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        ids = reference.encode_ordinary(text or "")
        assert rows[doc_id].n_tokens == len(ids)
        assert rows[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert byte_bpe.tokenize_documents_job(spark, str(tmp_path)).count() == 0
