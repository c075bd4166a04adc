"""All passwords, keys and tokens here are made up for the test."""

import time

import pyarrow as pa
import pytest

from paystream.llm.secret_scan import MASK, beyond, find_secrets, mask_secrets, model_spans, rule_spans, secret_part, train
from paystream.llm.spans import with_added
from paystream.llm.utf8 import texts_of

DOCS = "doc_id long, text string, n_chars int, spans string"
HEX = "0123456789abcdef01234567"


@pytest.fixture(scope="module")
def model(spark, data_root):
    return train(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))


def test_patterns():
    def spans(text):
        return [(text[start:end], kind) for start, end, kind in rule_spans(text)]

    assert spans('é PassWord" : "abc123" x') == [('PassWord" : "abc123', "assign")]
    assert spans("token=abc12 API_KEY=abcdef apikey:'zzzzzzz'") == [("API_KEY=abcdef", "assign"), ("apikey:'zzzzzzz", "assign")]
    assert spans("AKIA" + "A1" * 8 + "b AKIAAAA") == [("AKIA" + "A1" * 8, "access")]
    assert spans(f"{HEX[:23]} X{HEX}X") == [(HEX, "hex")]


def test_field_finds_what_the_patterns_miss(model):
    texts = [
        "please log in, my credential is Zk3+xQ9/7LmPw2Rt8VbN4sYd and then go on with the work",
        "the bearer : 'q8WnZt5RkLp2XvB7mJcD4hFg' was sent to all of them by mail this week",
        "there is nothing to hide in these plain words about the work of the week, is there",
        "an extraordinarily incomprehensible counterrevolutionary institutionalization on 2026-01-31 at example.com/about",
    ]
    found = model_spans(texts_of(pa.array(texts)), model)
    assert [[text[s:e] for s, e, _ in spans] for text, spans in zip(texts, found)] == [
        ["Zk3+xQ9/7LmPw2Rt8VbN4sYd"], ["q8WnZt5RkLp2XvB7mJcD4hFg"], [], [],
    ]


PADDED, SHORT, SYMBOLS = "QWxhZGRpbjpvcGVuIHNlc2FtZQ==", "x7Kq9Zt2", "q8$WnZt5!RkLp2#XvB7"


@pytest.mark.parametrize("secret", [PADDED, SHORT, SYMBOLS])
def test_tagged_words_are_taken_whole(spark, model, secret):
    for word in ("{}", '"{}"', "'{}',", "{}.", "key={}", 'auth:"{}";', '{{"pwd":"{}"}}', 'key="{}"###'):
        word = word.format(secret)
        start, end = secret_part(word)
        assert word[start:end] == secret
    texts = [f"please log in, the credential is {around} and then go on with the work" for around in (secret, f'"{secret}",', f"{secret}.")]
    found = model_spans(texts_of(pa.array(texts)), model)
    assert [[text[s:e] for s, e, _ in spans] for text, spans in zip(texts, found)] == [[secret]] * 3
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], DOCS)
    assert [r.text for r in mask_secrets(docs, model).collect()] == [text.replace(secret, MASK) for text in texts]


def test_the_rest_of_a_secret_that_a_pattern_cuts_is_found_too():
    text = f"password={SYMBOLS}"
    rules = [(0, 11, "assign")]
    assert beyond(rules, [(9, len(text), "model")]) == [(11, len(text), "model")]
    assert beyond(rules, [(9, 11, "model"), (20, 24, "model")]) == [(20, 24, "model")]


def test_odd_rows_and_masking(spark, model):
    texts = [None, "", "  ", f'é token = "{HEX}" end', "word " * 30000 + f"passwd={HEX}", "plain", "plain"]
    docs = spark.createDataFrame([(i // 2, t, 0, "x") for i, t in enumerate(texts)], DOCS)
    spans = [r.spans for r in find_secrets(docs, model).collect()]
    assert [len(s) for s in spans] == [0, 0, 0, 2, 2, 0, 0]
    assert [tuple(s) for s in spans[3]] == [("assign", 2, 35, True), ("hex", 11, 35, True)]
    masked = mask_secrets(docs, model)
    assert masked.columns == docs.columns
    rows = masked.collect()
    assert rows[0].text is None and rows[3].text == f'é {MASK}" end' and rows[3].n_chars == len(rows[3].text)
    assert rows[4].text.endswith("word " + MASK) and rows[5].text == "plain"
    assert find_secrets(docs.limit(0), model).count() == 0


def test_training_without_texts(spark):
    assert train(spark.createDataFrame([(1, None, 0, "x")], DOCS)).weights.any()


def test_many_secrets_in_one_text_take_little_time():
    rules = [(10 * i, 10 * i + 6, "hex") for i in range(16_000)]
    added = [(10 * i + 4, 10 * i + 9, "model") for i in range(16_000)]
    began = time.monotonic()
    free = beyond(rules, added)
    assert free == [(10 * i + 6, 10 * i + 9, "model") for i in range(16_000)]
    assert len(with_added(rules, free, ("hex", "model"))) == 32_000
    assert time.monotonic() - began < 1
