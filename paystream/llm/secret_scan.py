"""Secret scan: exact patterns, and a conditional random field for what they miss.

The field tags each word as beginning, inside or outside of a secret, from its
shape, its neighbours and how the whole text looks.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm import crf
from paystream.llm.spans import Span, covered, find_spans, sample_texts, with_added
from paystream.llm.utf8 import LOWER, Texts, chunks, hash_ranges, slices, texts_of, words_of

KINDS = ("assign", "access", "hex", "model")
KEYWORDS = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MASK = "[SECRET]"
# what a tagged word can have before and after its secret
NAME = re.compile(r"""[A-Za-z][A-Za-z_.-]*["']?[:=](?!//)(?=.*\w)""")
AROUND = "\"'`,.;:()[]{}<>"

SAMPLE_ROWS = 2_000  # texts that lend their words to training
WINDOW = 16
BUCKETS = 1 << 12
OUTSIDE, BEGIN, INSIDE = range(3)

_BYTES = np.arange(256)
# classes of characters that make up a word's shape
_CLASSES = np.stack([
    (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b"+/_-=$!#%&*^~")), np.isin(_BYTES, list(b"\"':")), _BYTES > 127,
])


def rule_spans(text: str) -> list[Span]:
    """Matches of the three patterns that are long enough, left to right."""
    spans: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [(*m.span(), "hex") for m in HEX.finditer(text)]


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and first words of the texts, and per word its feature buckets.

    The features are its own shape, the next word's shape, the last two words,
    and its shape together with the share of digits in the text.
    """
    starts, ends, first = words_of(texts)
    n = len(starts)
    shape = np.minimum(np.log2(np.maximum(ends - starts, 1)).astype(np.int64), 7)
    kind = np.zeros(len(texts.data) + 1, np.int64)
    for bit, member in enumerate(_CLASSES):
        np.cumsum(member[texts.data], out=kind[1:])
        counts = kind[ends] - kind[starts]
        shape = shape * 2 + (counts > 0)
        if bit == 2:
            share = np.minimum(3 * counts // np.maximum(ends - starts, 1), 2)
            digits = kind[texts.offsets]
    shape = shape * 3 + share
    dense = (np.diff(digits) * 50 > np.diff(texts.offsets)).astype(np.int64)
    name = (hash_ranges(LOWER[texts.data], starts, ends) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    features = np.zeros((n, 5), np.int64)
    features[:, 0] = shape
    features[:, 4] = shape * 2 + dense[owner]
    same = owner[1:] == owner[:-1]
    features[:-1, 1] = np.where(same, shape[1:], 0)
    features[1:, 2] = np.where(same, name[:-1], 0)
    features[2:, 3] = np.where(owner[2:] == owner[:-2], name[:-2], 0)
    return starts, ends, first, features % BUCKETS


@dataclass(frozen=True)
class SecretModel:
    """Weights per feature kind, bucket and tag; scores of tag after tag."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights[kind][features[..., kind]] for kind in range(features.shape[-1]))


def labelled_lines(texts: list[str], seed: int = 5) -> tuple[list[str], list[np.ndarray]]:
    """Training texts of WINDOW words with their tags: words of real texts, half with an invented secret among them."""
    rng = np.random.default_rng(seed)
    names = ["password", "passwd", "secret", "token", "api_key", "apikey", "key", "credential", "auth", "pwd", "bearer"]
    alphabets = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"]
    alphabets.append(alphabets[2] + "$!#%&*^~" * 2)
    lines, tags = [], []
    for text in texts:
        words = text.split()
        for at in rng.integers(0, max(len(words) - WINDOW, 0) + 1, 2):
            line = (words[at : at + WINDOW] + ["."] * WINDOW)[:WINDOW]
            tag = np.zeros(WINDOW, np.int64)
            if rng.random() < 0.5:
                value = "".join(rng.choice(list(alphabets[rng.integers(4)]), rng.integers(*((16, 48) if rng.random() < 0.6 else (7, 16)))))
                value += str(rng.choice(["", "", "=", "=="]))
                quote = rng.choice(["", '"', "'"])
                stop = rng.choice(["", "", ",", "."])
                place = rng.integers(2, WINDOW - 1)
                line[place - 2 : place + 1] = [str(rng.choice(names)), str(rng.choice(["=", ":", "is"])), f"{quote}{value}{quote}{stop}"]
                tag[place] = BEGIN
                if place + 1 < WINDOW and rng.random() < 0.2:
                    line[place + 1] = "".join(rng.choice(list(alphabets[2]), 24))
                    tag[place + 1] = INSIDE
            elif rng.random() < 0.3:  # long numbers and names aren't secrets
                line[rng.integers(WINDOW)] = str(rng.choice(["2026-01-31", "4111 1111", str(rng.integers(10**15)), "a.b@example.com"]))
                line = " ".join(line).split()[:WINDOW]
            lines.append(" ".join(line))
            tags.append(tag)
    return lines, tags


def train(docs: DataFrame, text: str = "text", rows: int = SAMPLE_ROWS, epochs: int = 40) -> SecretModel:
    """Fit the field on about `rows` random texts of the corpus with invented secrets put in."""
    # a few windows per text are enough, so only a middle part of it travels
    lines, tags = labelled_lines(sample_texts(docs, text, rows, 2000) or ["."])
    features = word_features(texts_of(pa.array(lines)))[3].reshape(len(lines), WINDOW, -1)
    labels = np.stack(tags)
    weights, transitions = np.zeros((features.shape[-1], BUCKETS, 3)), np.zeros((3, 3))
    seen, seen_pairs = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(epochs):
        by_emission, by_pair = crf.gradient(SecretModel(weights, transitions).emissions(features), labels, transitions)
        step = np.zeros_like(weights)
        for kind in range(len(weights)):
            np.add.at(step[kind], features[..., kind], by_emission)
        step += 1e-5 * weights
        seen += step**2
        seen_pairs += by_pair**2
        weights -= 0.3 * step / np.sqrt(seen)
        transitions -= 0.3 * by_pair / np.sqrt(seen_pairs)
    return SecretModel(weights, transitions)


def secret_part(word: str) -> tuple[int, int]:
    """Where the secret of a tagged word begins and ends: all but a leading name and the quotes and punctuation around."""
    end = len(word.rstrip(AROUND))
    start = end - len(word[:end].lstrip(AROUND + "="))
    name = NAME.match(word, start, end)
    if name:
        start = end - len(word[name.end() : end].lstrip(AROUND + "="))
    if word[:start].endswith(('"', "'")):
        closing = word.rfind(word[start - 1], start)
        if closing > 0 and not any(map(str.isalnum, word[closing:end])):
            end = min(end, closing)
    return start, end


def model_spans(texts: Texts, model: SecretModel) -> list[list[Span]]:
    """Secrets that the field finds in each text.

    A word is surely outside if no transitions can make up for its own score,
    so the best path is decoded only between such words, and stays exact.
    """
    starts, ends, first, features = word_features(texts)
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    if not len(starts):
        return spans
    emissions = model.emissions(features)
    change = model.transitions
    gain = max(
        (change[:, tag] - change[:, OUTSIDE]).max() + (change[tag] - change[OUTSIDE]).max() for tag in (BEGIN, INSIDE)
    )
    open_words = np.flatnonzero(emissions[:, OUTSIDE] - emissions[:, BEGIN:].max(axis=1) < gain)
    owner = np.searchsorted(first, open_words, "right") - 1
    breaks = np.flatnonzero((np.diff(open_words) > 1) | (np.diff(owner) > 0)) + 1
    known, byte, char = -1, 0, 0  # the text, and a place in it as bytes and characters
    for run, text in zip(np.split(open_words, breaks), owner[np.append(0, breaks)] if len(owner) else []):
        begin, end = max(run[0] - 1, first[text]), min(run[-1] + 2, first[text + 1])
        tags = crf.viterbi(emissions[begin:end], change)
        offset = texts.offsets[text]
        for word in np.flatnonzero(tags != OUTSIDE) + begin:
            body = texts.data[starts[word] : ends[word]].tobytes().decode()
            start, end = secret_part(body)
            if start < end:
                if text != known:
                    known, byte, char = text, offset, 0
                char += len(texts.data[byte : starts[word]].tobytes().decode())
                at, byte = char, starts[word]
                spans[text].append((at + start, at + end, "model"))
    return spans


def beyond(by_rule: list[Span], added: list[Span]) -> list[Span]:
    """The parts of the added spans that no rule's span covers."""
    parts, (starts, ends) = [], covered(by_rule)
    for at, end, kind in added:
        for i in range(bisect_right(ends, at), bisect_left(starts, end)):
            if at < starts[i]:
                parts.append((at, starts[i], kind))
            at = ends[i]
        if at < end:
            parts.append((at, end, kind))
    return parts


def find_secrets(docs: DataFrame, model: SecretModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key and `spans` of kind assign, access or hex (by rule) and model.

    A null or empty text has no spans; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(bodies: list[str]) -> list[list[dict]]:
        added: list[list[Span]] = []
        for _, _, texts in chunks(texts_of(pa.array(bodies, pa.string()))):
            added += model_spans(texts, shared.value)
        ruled = [rule_spans(body) for body in bodies]
        return [with_added(rules, beyond(rules, more), KINDS) for rules, more in zip(ruled, added)]

    return find_spans(docs, key, text, find)


def mask_secrets(docs: DataFrame, model: SecretModel, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by a mark, and `length` brought up to date."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    at = docs.columns.index(text)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for _, _, texts in chunks(texts_of(batch.column(at))):
                found += model_spans(texts, shared.value)
            masked = [body and _mask(body, more) for body, more in zip(batch.column(at).to_pylist(), found)]
            columns = [*batch.columns[:at], pa.array(masked, pa.string()), *batch.columns[at + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    docs = docs.mapInArrow(mask, docs.schema)
    return docs.withColumn(length, F.length(text).cast(docs.schema[length].dataType)) if length in docs.columns else docs


def _mask(text: str, added: list[Span]) -> str:
    spans = sorted((start, end) for start, end, _ in [*rule_spans(text), *added])
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])
