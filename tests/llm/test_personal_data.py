"""All addresses and numbers here are made up for the test."""

import random
import re
import time

import numpy as np
import pytest

from paystream.llm.personal_data import (
    ANCHOR, Tagger, find_personal_data, labelled_windows, laid_out, model_spans, open_characters, rule_spans, train,
)


@pytest.fixture(scope="module")
def tagger(spark, data_root):
    return train(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))


def test_patterns():
    def spans(text):
        return [(text[start:end], kind) for start, end, kind in rule_spans(text)]

    assert spans("é a.b+c@mail.example.com.") == [("a.b+c@mail.example.com", "email")]
    assert spans("10.0.0.255 and 10.0.0.256") == [("10.0.0.255", "ip")]
    assert spans("4111 1111-1111 1111 or 4111111111111112") == [("4111 1111-1111 1111", "card")]
    assert spans("+1 (212) 555-0100, +1 555") == [("+1 (212) 555-0100", "phone")]


def test_patterns_match_as_plain_expressions_do():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    }
    rng = random.Random(9)
    for _ in range(20_000):
        text = "".join(rng.choice("ab12.@@.-_ é") for _ in range(rng.randrange(24)))
        for kind, pattern in plain.items():
            assert [s[:2] for s in rule_spans(text) if s[2] == kind] == [m.span() for m in re.finditer(pattern, text)]


def test_long_runs_take_seconds():
    began = time.monotonic()
    for text in ("x" * 1_000_000 + "@", "1" * 1_000_000, "0" * 5000 + "1.1.1.1", "a@" * 200_000, "+1" * 200_000):
        rule_spans(text)
    assert time.monotonic() - began < 10


def test_unread_windows_change_nothing(tagger, spark, data_root):
    texts = [r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(60).collect()]
    texts += ["write to bob at mailhost dot org or call (212) 555-0100", "", "9" * 500, "x" * 200 + " 4111 1111 1111 1112"]
    row, first = laid_out(texts)
    everywhere, _ = open_characters(row, tagger, np.arange(first[-1]))
    sought = np.array([b + m.start() for t, b in zip(texts, first) for m in ANCHOR.finditer(t)])
    near, _ = open_characters(row, tagger, sought)
    runs = np.split(everywhere, np.flatnonzero(np.diff(everywhere) > 1) + 1)
    assert set(near) <= set(everywhere) and all(set(run) <= set(near) for run in runs if np.isin(run, sought).any())


def test_added_spans_on_planted_data(tagger):
    planted = ["bob at mailhost dot org", "(212) 555-0100", "jane @ example.com", "4111 1111 1111 1112"]
    texts = [f"as was said in the house, {value} and the rest of it follows here" for value in planted]
    for text, value, spans in zip(texts, planted, model_spans(texts, tagger)):
        at = text.index(value)
        assert any(start < at + len(value) and at < end for start, end, _ in spans), value


def test_gradient_is_the_slope_of_the_loss():
    from paystream.llm import crf

    windows, tags = labelled_windows(["some words of a text that goes on for a while here"])
    tagger = Tagger.new()
    slopes = tagger.gradient(windows, tags)

    def loss():
        emissions, change = tagger.emissions(windows), tagger.weights[5]
        total, path = emissions[:, 0], emissions[np.arange(len(tags)), 0, tags[:, 0]]
        for t in range(1, tags.shape[1]):
            total = np.logaddexp.reduce(total[:, :, None] + change, axis=1) + emissions[:, t]
            path = path + change[tags[:, t - 1], tags[:, t]] + emissions[np.arange(len(tags)), t, tags[:, t]]
        return (np.logaddexp.reduce(total, axis=1) - path).mean()

    for i, weight in enumerate(tagger.weights):
        at = np.unravel_index(np.abs(slopes[i]).argmax(), weight.shape)
        weight[at] += 1e-5
        above = loss()
        weight[at] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(slopes[i][at], rel=1e-3)
        weight[at] += 1e-5


def test_held_out_windows(tagger):
    windows, tags = labelled_windows(["and the words of another text stand here, as long as it takes to fill it"] * 60, seed=77)
    from paystream.llm import crf

    found = np.stack([crf.viterbi(e, tagger.weights[5]) for e in tagger.emissions(windows)])
    assert (found == tags)[tags > 0].mean() > 0.9 and (found == 0)[tags == 0].mean() > 0.97


def test_odd_rows(spark, tagger):
    texts = [None, "", "no data", "x" * 40000 + " call (212) 555-0100 now", "call (212) 555-0100 now", "1" * 30000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = [r.spans for r in find_personal_data(docs, tagger).collect()]
    assert rows[:3] == [[], [], []]
    assert [(s.kind, s.by_rule) for s in rows[4]] == [("phone", False)]
    assert find_personal_data(docs.limit(0), tagger).count() == 0
    assert model_spans([], tagger) == []
