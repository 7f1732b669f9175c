import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    ids = [{r[0] for r in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, sf001)
        assert done.dtypes == docs.dtypes, name
        done = docs = corpus_pipeline.settle(done, "stage")
        ids.append({r[0] for r in done.select("doc_id").collect()})
    assert ids[0] > ids[1] == ids[2] > ids[3] >= ids[4]
    good = {r[0] for r in spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").select("doc_id").collect()}
    assert len(good & ids[1]) > 0.9 * len(good)
    encoded = corpus_pipeline.encode_texts(spark, docs, sf001)
    assert encoded.where("NOT decodes").count() == 0
    assert encoded.count() == docs.count()


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_quality_rules_learn_from_all_trusted_documents(spark, sf001, monkeypatch):
    from pyspark.sql import functions as F

    from lakeshore.llm import quality
    from lakeshore.llm.common import count_words

    def ngrams(docs):
        return docs.agg(F.sum(F.greatest(2 * count_words(F.col("text")) - 1, F.lit(0)))).first()[0]

    learnt, log_ratios = [], quality.log_ratios
    monkeypatch.setattr(quality, "log_ratios", lambda good, every: learnt.append((sum(good), sum(every))) or log_ratios(good, every))
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    corpus_pipeline.keep_good_documents(spark, docs, sf001)
    assert learnt[0] == (ngrams(docs.join(quality.trusted_labels(spark, sf001), "doc_id", "left_semi")), ngrams(docs))
