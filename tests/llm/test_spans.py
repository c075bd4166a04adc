from pyspark.sql import functions as F

from paystream.llm.spans import sample_texts


def test_copies_count_once_in_a_sample(spark):
    distinct = spark.range(2000).select(F.concat(F.lit("text "), F.col("id").cast("string")).alias("text"))
    repeated = distinct.limit(200).crossJoin(spark.range(50)).select("text")
    sample = sample_texts(distinct.union(repeated), "text", 400, 100)
    assert len(set(sample)) == len(sample) and 300 < len(sample) < 500
    assert sample == sample_texts(distinct, "text", 400, 100)


def test_a_sample_takes_the_middle_of_long_texts(spark):
    docs = spark.createDataFrame([("a" * 50 + "b" * 10 + "c" * 50,), ("short",), ("",), (None,)], "text string")
    assert [(len(part), "b" * 10 in part) for part in sample_texts(docs, "text", 10, 20)] == [(20, True), (5, False)]
