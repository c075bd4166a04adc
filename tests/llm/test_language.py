import numpy as np
import pytest

from paystream.llm.language import LanguageModel, codewords, decode, fold, predict_languages, train

SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_codewords_differ_in_several_bits():
    for n in (3, 4, 5, 9, 40):
        codes = codewords(n)
        distances = (codes[:, None] != codes[None]).sum(axis=2)[~np.eye(n, dtype=bool)]
        assert distances.min() >= 2


def test_decoding_corrects_a_wrong_bit():
    codes = codewords(4)
    margins = 3 * codes.copy()
    margins[:, 0] *= -0.5
    best, score = decode(LanguageModel(("a", "b", "c", "d"), codes, np.empty(0)), margins)
    assert best.tolist() == [0, 1, 2, 3] and (score > 0.25).all()


def test_held_out_accuracy(docs):
    held_out = fold("doc_id", 3) == 1
    model = train(docs.filter(~held_out))
    result = predict_languages(docs.filter(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    rows = result.toPandas()
    assert len(rows) > 200 and (rows.lang == rows.lang_pred).mean() > 0.97
    assert rows.score.between(0, 1).all()


def test_odd_rows(spark):
    texts = ["the cat and the dog " * 20, "le chat et le chien " * 20]
    known = spark.createDataFrame([(i, texts[i % 2], ["en", "fr"][i % 2], "x") for i in range(8)], SCHEMA)
    odd = [None, "", " 12 + 3 ", "é", "Я", "ab", texts[0] * 2000, texts[1], texts[1]]
    rows = spark.createDataFrame([(i % 8, t, None, "x") for i, t in enumerate(odd)], SCHEMA)
    found = predict_languages(rows, train(known)).toPandas()
    assert found.lang_pred.tolist()[:3] == ["und"] * 3
    assert found.lang_pred.tolist()[6:] == ["en", "fr", "fr"]
    assert set(found.lang_pred[3:6]) <= {"en", "fr"}


def test_without_labels_or_with_one_language(spark):
    rows = spark.createDataFrame([(1, "some words", None, "x"), (2, None, "en", "x")], SCHEMA)
    assert predict_languages(rows, train(rows)).toPandas().lang_pred.tolist() == ["und", "und"]
    single = spark.createDataFrame([(1, "some words", "en", "x")], SCHEMA)
    assert predict_languages(rows, train(single)).toPandas().lang_pred.tolist() == ["en", "und"]
    assert predict_languages(rows.limit(0), train(rows.limit(0))).count() == 0
