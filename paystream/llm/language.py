"""Language identification with error-correcting output codes.

Each language has a codeword. One binary classifier per bit tells from byte
n-grams which side of that bit a text is on; the language whose codeword loses
least against all the bits wins, so a few wrong bits are corrected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.utf8 import LOWER, Texts, chunks, texts_of

UNKNOWN = "und"
BUCKET_BITS = 15
ROWS_PER_LANGUAGE = 5_000  # bound of the labelled sample that the classifiers learn from
EXHAUSTIVE_UP_TO = 5  # languages; beyond, random splits are enough
EVIDENCE_GRAMS = 200  # n-grams after which more text adds no confidence
SURE = 0.7  # below this share of belief a prediction is ambiguous

_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (languages x bits, +1 or -1) and the bits' weights per n-gram bucket."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray


def gram_buckets(texts: Texts) -> np.ndarray:
    """Bucket of the three bytes from each position on; the last bucket where a text ends sooner."""
    data = LOWER[texts.data].astype(np.uint32)
    buckets = np.full(len(data), 1 << BUCKET_BITS, np.uint32)
    grams = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    buckets[: len(grams)] = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    for back in (1, 2):
        last = texts.offsets[1:] - back
        buckets[last[last >= texts.offsets[:-1]]] = 1 << BUCKET_BITS
    return buckets


def codewords(n: int) -> np.ndarray:
    """Codewords of n languages: all two-sided splits of a few, else distinct random ones."""
    if n <= EXHAUSTIVE_UP_TO:
        sides = [chosen for size in range(1, n) for chosen in combinations(range(n), size) if 0 in chosen]
        codes = -np.ones((n, len(sides)))
        for bit, chosen in enumerate(sides):
            codes[list(chosen), bit] = 1
        return codes
    splits = np.random.default_rng(n).permuted(np.arange(n)[:, None].repeat(12 * n.bit_length(), 1), axis=0)
    return np.where(splits < n // 2, 1.0, -1.0)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language of a task: how often each n-gram bucket occurs."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for first, past, texts in chunks(texts_of(batch.column(1))):
            buckets = gram_buckets(texts)
            for row in range(first, past):
                begin, end = texts.offsets[row - first : row - first + 2]
                total = totals.setdefault(languages[row], np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                np.add.at(total, buckets[begin:end], 1)
    for language, total in totals.items():
        found = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([language] * len(found)), "bucket": found, "n": total[found]}
        )


def train(docs: DataFrame, lang: str = "lang", text: str = "text", per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most about `per_language` random rows of each language with text.

    Rows without a language or text teach nothing. The sample depends on the
    texts alone, so repeated training gives the same model.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    rows = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(rows))
    codes = codewords(len(languages))
    if codes.shape[1] == 0:
        return LanguageModel(languages, codes, np.zeros(((1 << BUCKET_BITS) + 1, 0), np.float32))
    share = F.coalesce(*(F.when(F.col("lang") == name, F.lit(min(1.0, per_language / n))) for name, n in rows.items()))
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counted = sample.mapInArrow(count_grams, "lang string, bucket long, n long")
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    for row in counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[languages.index(row["lang"]), row["bucket"]] = row["n"]
    shares = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    weights = [
        np.log(shares[codes[:, bit] > 0].mean(axis=0)) - np.log(shares[codes[:, bit] < 0].mean(axis=0))
        for bit in range(codes.shape[1])
    ]
    return LanguageModel(languages, codes, np.vstack([np.stack(weights, 1), np.zeros(len(weights))]).astype(np.float32))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best language and its share of belief, from each text's evidence per bit."""
    if len(model.languages) == 1:
        return np.zeros(len(margins), np.int64), np.ones(len(margins))
    # a bit that separates its sides clearly in any text weighs more
    weight = np.abs(margins) / np.maximum(np.abs(margins).sum(axis=1, keepdims=True), 1e-9)
    losses = (np.logaddexp(0, -margins[:, None, :] * model.codes[None]) * weight[:, None, :]).sum(axis=2)
    belief = np.exp(losses.min(axis=1, keepdims=True) - losses)
    belief /= belief.sum(axis=1, keepdims=True)
    return belief.argmax(axis=1), belief.max(axis=1)


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    counted = np.concatenate([[0], np.cumsum(_ASCII_LETTER[texts.data])])
    found = np.diff(counted[texts.offsets]) > 0
    for row in np.flatnonzero(~found):
        body = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
        found[row] = any(map(str.isalpha, body.tobytes().decode()))
    return found


def identify(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and share of belief of each text; `und` and 0 for a null text or one without a letter."""
    names = np.array([*model.languages, UNKNOWN], object)
    predicted, scores = [np.empty(0, object)], [np.empty(0)]
    for _, _, texts in chunks(texts_of(column)):
        known = has_letter(texts) & bool(model.languages)
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        if model.languages:
            sums = np.zeros((len(texts.data) + 1, model.weights.shape[1]))
            np.cumsum(model.weights[gram_buckets(texts)], axis=0, out=sums[1:])
            grams = np.maximum(np.diff(texts.offsets) - 2, 1)
            evidence = np.diff(sums[texts.offsets], axis=0)
            best, score = decode(model, evidence * (np.minimum(grams, EVIDENCE_GRAMS) / grams)[:, None])
        predicted.append(names[np.where(known, best, -1)])
        scores.append(np.where(known, score, 0.0))
    return np.concatenate(predicted), np.concatenate(scores)


def predict_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, lang_pred, score (0 to 1) and ambiguous.

    A null text, one without a letter, or a model without languages gives
    `und` with score 0. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # buckets x bits, whatever the corpus

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predicted, score = identify(batch.column(1), shared.value)
            yield pa.RecordBatch.from_pydict({
                key: batch.column(0),
                "lang_pred": pa.array(predicted, pa.string()),
                "score": score,
                "ambiguous": score < SURE,
            })

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        predict, f"`{key}` {kind}, lang_pred string, score double, ambiguous boolean"
    )


def keep_clear_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents whose language is known and not ambiguous, with their own columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def clear(bodies: pd.Series) -> pd.Series:
        return pd.Series(identify(pa.array(bodies, pa.string()), shared.value)[1] >= SURE)

    return docs.filter(clear(text))


def fold(key: str, folds: int) -> Column:
    """Fold of a row, from the checksum of its key as text; a null key is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)), F.lit(0))
