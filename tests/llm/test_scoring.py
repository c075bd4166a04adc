import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from paystream.llm.language import fold
from paystream.llm.scoring import (
    DEPTH, _from_path, _from_planes, gram_lists, gram_scores, grams, score_documents, unpack_rising,
)
from paystream.llm.utf8 import texts_of

DOCS = "doc_id long, text string, number int, training int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")) + [None]


def test_baseline_equals_a_plain_count_and_the_tree_compresses(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    odd = [None, "", "É é", "zzqx " * 9, "word " * 30000]
    docs = docs.union(spark.createDataFrame([(-1 - i, t, 0, 0) for i, t in enumerate(odd)], DOCS).select("doc_id", "text"))
    held_out = fold("doc_id", 5) == 1
    texts = {r.doc_id: (r.text, r.held) for r in docs.withColumn("held", held_out).collect()}
    counts = Counter(w for text, held in texts.values() if not held for w in words(text))
    total = sum(counts.values())
    scale = math.log10(total + 0.5 * (len(counts) + 1))
    rows = score_documents(docs, ~held_out).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = words(texts[row.doc_id][0])
        assert (row.n_tokens, row.train_tokens) == (len(found), total)
        assert row.n_known == sum(counts[w] > 0 for w in found)
        assert math.isclose(row.base_score, sum(math.log10(counts[w] + 0.5) - scale for w in found), rel_tol=1e-9)
        assert row.score < 0
    held = [r for r in rows if texts[r.doc_id][1] and r.doc_id >= 0]
    # held-out texts cost far less than the 4.3 bits that single letters would
    assert sum(r.bits_per_byte for r in held) / len(held) < 2.7


def recursive_chance(counts, context, prefix, bits):
    """Chance of a 1 after `prefix` of a byte's bits, and evidence, by the plain definition."""
    def kt(zeros, ones):
        gamma = math.lgamma
        return gamma(zeros + 0.5) + gamma(ones + 0.5) - gamma(zeros + ones + 1) - math.log(math.pi)

    def went(tail):
        both = [0, 0]
        for (seen, byte), n in counts.items():
            if seen[: len(tail)] == tail and byte >> (8 - bits) == prefix:
                both[byte >> (7 - bits) & 1] += n
        return both

    def evidence(tail):
        own = kt(*went(tail))
        if len(tail) == DEPTH:
            return own
        longer = {seen[: len(tail) + 1] for seen, _ in counts if seen[: len(tail)] == tail}
        return np.logaddexp(own, sum(evidence(more) for more in longer)) - math.log(2)

    chance = 0.5
    for depth in range(DEPTH, -1, -1):
        zeros, ones = went(context[:depth])
        own = 1 if depth == DEPTH else math.exp(kt(zeros, ones) - math.log(2) - evidence(context[:depth]))
        chance = own * (ones + 0.5) / (zeros + ones + 1) + (1 - own) * chance
    return chance


def test_tree_equals_the_plain_definition_and_bytes_sum_to_one(spark):
    found, n = np.unique(grams(texts_of(pa.array(["abracadabra abraxas", "", "é", None])))[0], return_counts=True)
    counts = dict(zip(found.tolist(), n.astype(float).tolist()))
    seen, unseen = int(found[-1]) >> 8, 3 << 40 | 2 << 8 | 1
    asked = {context << 8 | byte: 0.0 for context in (seen, unseen) for byte in range(256)}
    # two blocks, of which the second repeats some grams of the first
    blocks = [asked | {gram: n - 1 for gram, n in counts.items()}, dict.fromkeys(counts, 1.0)]
    lists = [gram_lists(i, np.array(list(block)), np.array(list(block.values())), 3) for i, block in enumerate(blocks)]
    rows = gram_scores(spark.createDataFrame(pa.Table.from_batches(lists)), 3).collect()
    scores = [{}, {}]
    for row in rows:
        grams_of_row = _from_path(unpack_rising(row.paths, np.uint64)).tolist()
        scores[row.block] |= dict(zip(grams_of_row, _from_planes(row.scores, np.float32).tolist()))
    assert set(scores[0]) == set(asked | counts) and scores[1].items() <= scores[0].items() and set(scores[1]) == set(counts)
    scores = scores[0]

    def spelled(context):
        return tuple(context >> 8 * back & 255 for back in range(DEPTH))

    plain = {(spelled(gram >> 8), gram & 255): n for gram, n in counts.items()}
    for context in (seen, unseen):
        assert math.isclose(sum(10 ** scores[context << 8 | byte] for byte in range(256)), 1, abs_tol=1e-4)
        expected = 0
        for bits in range(8):
            one = recursive_chance(plain, spelled(context), ord("b") >> (8 - bits), bits)
            expected += math.log10(one if ord("b") >> (7 - bits) & 1 else 1 - one)
        assert math.isclose(scores[context << 8 | ord("b")], expected, abs_tol=1e-4)


def test_contexts_tell_all_bytes_apart_six_back():
    def last_context(text):
        return int(grams(texts_of(pa.array([text])))[0][-1]) >> 8

    assert last_context("xabcdef") == int.from_bytes(b"abcdef", "big")
    for one, other in (("да", "до"), ("東京", "東亰"), ("7", "8"), ("(", ")"), ("abcdef", "zbcdef")):
        assert last_context(one) != last_context(other)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0, 0), (1, "a b", 0, 0), (None, "a", 0, 0)], DOCS)
    assert sorted(r.n_tokens for r in score_documents(docs, F.lit(True)).collect()) == [2, 3, 3]
    assert score_documents(docs, F.lit(False)).count() == 3
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0
