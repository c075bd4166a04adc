import random
import re
from collections import Counter

import pytest

from paystream.llm.spelling import near_pairs, spelling_variants

DOCS = "doc_id long, text string, word string, n long"


def edits(word, letters):
    """Every text that one inserted, deleted or replaced letter makes of a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    ) - {word}


def plain_variants(texts, least_often):
    """The same rows by trying every edit of every word."""
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in texts]
    counts = Counter(word for text in lower for word in re.findall("[a-zA-ZÀ-ÿ]+", text) if len(word) >= 6)
    counts = {word: n for word, n in counts.items() if n >= least_often}
    near = {word: edits(word, set("".join(counts))) & set(counts) for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(map(str, rows))


def made_up_words(rng, n):
    """Words and misspellings of them, made up for the test."""
    words = ["".join(rng.choice("abÉé÷") for _ in range(rng.randrange(5, 9))) for _ in range(n)]
    return words + [rng.choice(sorted(edits(word, "abcÿ"))) for word in words for _ in range(4)]


def test_variants_equal_trying_every_edit(spark):
    rng = random.Random(4)
    words = made_up_words(rng, 60)
    texts = [rng.choice([" ", "-", "1", "\n"]).join(rng.choices(words, [1 / (i + 1) ** 2 for i in range(len(words))], k=400)) for _ in range(60)]
    # a chain of forms, each ten times as often as the one before
    texts += ["chains " * 5 + "chainse " * 50 + "Chainsea " * 500, None, "", "ABCDEF abcdef Abcdefg", texts[0]]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCS).repartition(4)
    found = spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = sorted(str(tuple(row)) for row in found.collect())
    assert str(("chains", "chainse", "chainsea", 5, 1, 50)) in found
    assert found == plain_variants(texts, 5)


@pytest.mark.parametrize("most_compared", [0, 3, 10_000])
def test_crowded_chunks_lose_no_pair(spark, most_compared):
    words = sorted({word for word in made_up_words(random.Random(5), 80) if len(word) > 1} | {"ab", "abc", "abcdefgh", "bbcdefgh"})
    found = near_pairs(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), most_compared)
    pairs = {(row.word, row.other) for row in found.collect()}
    assert found.count() == len(pairs)
    assert pairs == {(a, b) for a in words for b in edits(a, set("".join(words))) & set(words) if a < b}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, None, "", 1), (2, "a b", "", 1)], DOCS)).collect() == []
