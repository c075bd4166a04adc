import random
import re

import pytest

from paystream.llm.components import connected_components
from paystream.llm.similarity import similar_documents, subset_limit

DOCS = "doc_id long, text string, set_id string, component string"


def plain_components(texts, words, percent):
    """Compare all pairs of small rows."""
    sets = {}
    for key, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
        sets[key] = set(found)
    component = {key: key for key in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {key: (len(sets[key]), component[key]) for key in texts}


def made_up_texts(seed):
    """Originals of many lengths and copies with words changed, added or cut off, all made up for the test."""
    rng = random.Random(seed)
    texts = [None, "", " \n ", "One", "one", "one two", "ONE two", "é ü", "long " * 3000]
    for length in [*range(3, 22), 40, 60, 90, 150, 400]:
        base = [rng.choice("abcdefghijklmnop") + str(rng.randrange(90)) for _ in range(length)]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(1 + length // 18 + 2)):
                copy[rng.choice((0, -1, rng.randrange(len(copy))))] = str(rng.randrange(10**6))
            texts.append(" ".join(copy[: len(copy) - rng.randrange(2)] + ["x"] * rng.randrange(2)))
    return dict(enumerate(texts))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_components_equal_comparing_all_pairs(spark, words, percent):
    texts = made_up_texts(words)
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in texts.items()], DOCS).repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words=words, percent=percent).collect()}
    assert found == plain_components(texts, words, percent)


def test_family_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("paystream.llm.similarity.SETS_PER_BLOCK", 4)
    monkeypatch.setattr("paystream.llm.similarity.LISTS_PER_TASK", 700)
    texts = made_up_texts(7)
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in texts.items()], DOCS)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words=4, percent=85).collect()}
    assert found == plain_components(texts, 4, 85)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(5, "a b c d e f", "x", "y"), (5, "a b c d e f", "x", "y"), (None, "a b c d e f", "x", "y"), (None, None, "x", "y")]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted(((r.doc_id, r.component_id) for r in similar_documents(docs).collect()), key=str)
    assert found == [(5, 5), (5, 5), (None, 5), (None, None)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_small_sets_allow_one_missing_shingle():
    assert subset_limit(85) == 13 and subset_limit(80) == 9


def test_components_of_a_chain(spark):
    chain = spark.range(1, 60).selectExpr("pmod(id * 37, 61) AS a", "pmod((id + 1) * 37, 61) AS b")
    rows = connected_components(chain).collect()
    assert len(rows) == 60 and len({r.component for r in rows}) == 1
    assert rows[0].component == min(r.node for r in rows)
