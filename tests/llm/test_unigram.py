import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from paystream.llm.unigram import MODEL_FILE, decode_documents, encode, encode_documents, load_pieces
from paystream.llm.utf8 import texts_of

DOCS = "doc_id long, text string, decoded int"


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def best_score(text, pieces):
    """Score of the best segmentation by plain recursion over a whole text."""
    scores = {b: s for i, (b, s) in enumerate(zip(pieces.bodies, pieces.scores)) if b and not 0 <= i - pieces.first_byte < 256}
    body = (" " + text).encode() if text else b""

    @cache
    def best(at):
        if at == len(body):
            return 0.0
        found = [scores[body[at:end]] + best(end) for end in range(at + 1, min(at + 60, len(body)) + 1) if body[at:end] in scores]
        size = len(body[at:].decode()[0].encode())
        if body[at : at + size] not in scores:
            found.append(pieces.scores.min() - 10 + best(at + size))
        return max(found, default=-np.inf) if body[at] & 0xC0 != 0x80 else -np.inf

    return best(0)


def test_segmentation_is_the_best_one(pieces):
    texts = ["hello world", "", "  two  spaces ", "naïve Ünïcode ▁ 𝔘🎉 x", "aaaaaaaaaa", "\n\t tabs", "The the THE"]
    ids, first = encode(texts_of(pa.array(texts)), pieces)
    for i, text in enumerate(texts):
        mine, score, at = ids[first[i] : first[i + 1]], 0.0, 0
        while at < len(mine):
            if 0 <= mine[at] - pieces.first_byte < 256:
                lead = mine[at] - pieces.first_byte
                at += 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                score += pieces.scores.min() - 10
            else:
                score += pieces.scores[mine[at]]
                at += 1
        assert score == pytest.approx(best_score(text, pieces))


def test_round_trip(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = [None, "", " ", "▁ ▁", "x" * 50000, "é 🎉\u0000", "word " * 20000, "same", "same"]
    docs = docs.union(spark.createDataFrame([(-1 - i, t, 0) for i, t in enumerate(odd)], DOCS).drop("decoded"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decode_documents(encode_documents(docs)).collect()
    assert len(rows) == len(texts) and all(r.decoded == texts[r.doc_id] for r in rows)
    assert decode_documents(encode_documents(docs.limit(0))).count() == 0
