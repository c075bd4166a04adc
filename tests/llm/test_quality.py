import re
from collections import Counter

from pyspark.sql import functions as F

from paystream.llm.quality import keep_good_documents, quality_verdicts

WORD = r"[^\x20\x09-\x0D]+"


def plain_signals(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(repeated),
    )


def test_signals_equal_a_plain_count(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "source")
    odd = [None, "", " \n\t", "a b", "a b a b a b a", "x\n\nx\n x", "é\u00a0ü # |\x0b<b>", "a b c " * 9000]
    docs = docs.union(spark.createDataFrame([(-i, t, "x") for i, t in enumerate(odd, 1)], docs.schema))
    texts = {row.doc_id: row.text for row in docs.collect()}
    for row in quality_verdicts(docs).collect():
        signals = plain_signals(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == signals
        assert row.base_failed == (signals[0] < 50 or 100 * signals[4] > 50 * signals[0])
        assert not (row.base_failed and row.kept)


def test_labelled_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet")).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    judged = rows.filter("not base_failed").toPandas()
    assert (judged.kept == (judged.quality == 1)).mean() > 0.98


def test_filter_keeps_clashing_columns_and_repeated_rows(spark):
    text = "the cat and the dog of this house is at home with a friend in it " + " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "row"), (1, text, "row"), (2, None, None)], "n_words long, text string, row string")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == 2
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_results_can_be_filtered_by_every_column(spark, data_root):
    found = quality_verdicts(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    rows = found.collect()
    for name in found.columns:
        value = rows[0][name]
        assert found.filter(F.col(name) == F.lit(value)).count() == sum(row[name] == value for row in rows)
