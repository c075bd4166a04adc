import corpus_pipeline


def test_pipeline_keeps_one_clean_copy_of_each_document(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).toPandas()
    assert set(packed.doc_id) == {row.doc_id for row in docs.collect()}
    assert packed.groupby("sequence_id").length.sum().max() <= 1024


def test_run_on_an_empty_table(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
