import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns, name
        assert 0.5 * before.count() <= docs.count() <= before.count(), name
    assert corpus_pipeline.run(spark, folder).where("rate is null").count() == 0


def test_stages_take_odd_and_empty_tables(spark, docs, data_dir):
    rows = [(None, None), (1, ""), (1, ""), (2, "the the the"), (2, "the the the"), (3, "12"), (None, "some words here")]
    for table in (docs(rows), docs([])):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, f"{data_dir}/sf0.001").collect()


def test_one_document_of_each_group_stays(spark, docs):
    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in ("sun", "moon", "star"))
    table = docs([(1, one), (1, two), (1, two), (2, one), (None, one), (None, three), (None, three)])
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (1, two), (None, three)], key=str)
