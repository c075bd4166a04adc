"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie of pieces."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from paystream.llm.utf8 import IS_CONTINUATION, Texts, chunks, hash_ranges, texts_of

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"  # stands for a space in the vocabulary
SPACE = 0x20
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Pieces:
    """Pieces as bytes with their log scores, and the trie that finds them.

    From state s, byte c leads to t = base[s] + c if owner[t] == s; piece[t]
    is the piece that ends there, or -1.
    """

    bodies: list[bytes]
    scores: np.ndarray
    first_byte: int
    base: np.ndarray
    owner: np.ndarray
    piece: np.ndarray


def double_array(bodies: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Base, owner and piece arrays of the trie of `bodies` (bytes to number)."""
    children: dict[bytes, list[int]] = {b"": []}
    for body in bodies:
        for end in range(1, len(body) + 1):
            if body[:end] in children:
                continue
            children[body[:end]] = []
            children[body[: end - 1]].append(body[end - 1])
    size = 64 * len(children) + 512
    base, owner, piece = (np.full(size, -1, np.int32) for _ in range(3))
    taken = bytearray(size)
    taken[0], owner[0] = 1, 0
    free, open_from, top, waiting = 1, 1, 1, [(b"", 0)]
    for prefix, state in waiting:
        codes = sorted(children[prefix])
        if not codes:
            continue
        if len(codes) == 1:  # most states; they fill the gaps
            free = taken.index(0, max(free, codes[0]))
            at = free - codes[0]
        else:
            at, tries = max(open_from - codes[0], 0), 0
            while any(taken[at + code] for code in codes):
                at, tries = at + 1, tries + 1
            if tries > 50:  # crowded; begin further on next time
                open_from = at
        base[state] = at
        for code in codes:
            taken[at + code] = 1
            owner[at + code] = state
            body = prefix + bytes([code])
            piece[at + code] = bodies.get(body, -1)
            waiting.append((body, at + code))
        top = max(top, at + 257)
    return base[:top], owner[:top], piece[:top]


@cache
def load_pieces(path: str) -> Pieces:
    """Read a vocabulary with byte fallback.

    Merge-ordered vocabularies carry ranks in place of log scores; they get
    the log probability that a word of their rank has by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.vocab_size()
    scores = np.array([model.get_score(i) for i in range(n)])
    if scores.min() < -1000:
        scores = -np.log(np.arange(1, n + 1) * np.log(n))
    bodies = [b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(MARK, " ").encode() for i in range(n)]
    first_byte = next(i for i in range(n) if model.is_byte(i))
    findable = {body: i for i, body in enumerate(bodies) if body and not model.is_byte(i)}
    if any(b" " in body.lstrip(b" ") for body in findable):
        raise ValueError("pieces that go on after a space can't be found word by word")
    for byte in range(256):
        bodies[first_byte + byte] = bytes([byte])
    return Pieces(bodies, scores, first_byte, *double_array(findable))


def best_pieces(data: np.ndarray, first: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of the best segmentation of every word, and where each word's begin.

    `first` holds the words' offsets. All positions walk the trie together;
    then words are solved side by side, one position at a time.
    """
    n, place = len(data), np.arange(len(data))
    past = np.repeat(first[1:], np.diff(first))
    state, active, length = np.zeros(n, np.int64), place, 0
    starts, ends, ids = [], [], []
    while len(active):
        code = data[active + length].astype(np.int64)
        step = np.maximum(pieces.base[state] + code, 0)
        alive = (pieces.base[state] >= 0) & (pieces.owner[step] == state) & (step > 0)
        active, state, length = active[alive], step[alive], length + 1
        whole = pieces.piece[state] >= 0
        starts.append(active[whole])
        ends.append(active[whole] + length)
        ids.append(pieces.piece[state[whole]])
        more = active + length < past[active]
        active, state = active[more], state[more]
    # a character without a piece of its own can be spelled in bytes
    heads = np.flatnonzero(~IS_CONTINUATION[data])
    lengths = np.diff(heads, append=n)
    width = np.zeros(n, np.int64)
    width[heads] = lengths
    covered = np.zeros(n, bool)
    for begin, end in zip(starts, ends):
        covered[begin[width[begin] == end - begin]] = True
    spelled = ~covered[heads]
    starts.append(heads[spelled])
    ends.append(heads[spelled] + lengths[spelled])
    ids.append(np.full(spelled.sum(), -1))
    start, end, piece = map(np.concatenate, (starts, ends, ids))
    score = np.where(piece >= 0, pieces.scores[piece], pieces.scores.min() - UNKNOWN_PENALTY)

    depth = start - np.repeat(first[:-1], np.diff(first))[start] if n else start
    deepest = depth.max() if n else 0
    # numpy sorts 16-bit numbers in linear time
    order = np.argsort(depth.astype(np.uint16) if deepest < 1 << 16 else depth, kind="stable")
    start, end, piece, score = start[order], end[order], piece[order], score[order]
    turns = np.searchsorted(depth[order], np.arange(deepest + 2 if n else 1))
    # the end of a word is apart from the start of the next
    word = np.repeat(np.arange(len(first) - 1), np.diff(first))
    source, target = start + word[start], end + word[start]
    best, came = np.full(n + len(first), -np.inf), np.full(n + len(first), -1)
    best[first[:-1] + np.arange(len(first) - 1)] = 0
    for begin, stop in zip(turns[:-1], turns[1:]):
        reach = best[source[begin:stop]] + score[begin:stop]
        better = np.flatnonzero(reach > best[target[begin:stop]])
        best[target[begin + better]] = reach[better]
        came[target[begin + better]] = begin + better
    # walk all words back from their ends together
    owner, at = np.arange(len(first) - 1), first[1:] + np.arange(len(first) - 1)
    owners, used = [], []
    while len(owner):
        back = came[at]
        owner, back = owner[back >= 0], back[back >= 0]
        owners.append(owner)
        used.append(back)
        at = source[back]
    owner, used = np.concatenate(owners or [at]), np.concatenate(used or [at])
    order = np.lexsort((start[used], owner))
    owner, used = owner[order], used[order]
    # spelled characters become one piece per byte
    sizes = np.where(piece[used] >= 0, 1, end[used] - start[used])
    result = np.repeat(piece[used], sizes)
    inner = np.arange(len(result)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    spelled = result < 0
    result[spelled] = pieces.first_byte + data[np.repeat(start[used], sizes)[spelled] + inner[spelled]].astype(np.int64)
    return result, np.searchsorted(np.repeat(owner, sizes), np.arange(len(first)))


def encode(texts: Texts, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, and where each text's begin.

    Every text that isn't empty gets a space in front. No piece has a space
    after another character, so words can be solved apart, each distinct word
    once.
    """
    filled = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][filled], SPACE)
    offsets = texts.offsets + np.concatenate([[0], np.cumsum(filled)])
    begins = data == SPACE
    begins[1:] &= data[:-1] != SPACE
    begins[offsets[:-1][filled]] = True
    begins = np.flatnonzero(begins)
    bounds = np.append(begins, len(data))
    _, chosen, same = np.unique(hash_ranges(data, begins, bounds[1:]), return_index=True, return_inverse=True)
    sizes = np.diff(bounds)[chosen]
    first = np.concatenate([[0], np.cumsum(sizes)])
    inner = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    ids, at = best_pieces(data[np.repeat(begins[chosen], sizes) + inner], first, pieces)
    counts = np.diff(at)[same]
    total = np.concatenate([[0], np.cumsum(counts)])
    inner = np.arange(total[-1]) - np.repeat(total[:-1], counts)
    return ids[np.repeat(at[:-1][same], counts) + inner], total[np.searchsorted(begins, offsets)]


def encode_documents(docs: DataFrame, model_path: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key and `ids`, the pieces of its text; none for a null or empty text.

    `model_path` defaults to a vocabulary in the folder TOKENIZER_DIR names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_load(model_path))  # one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, past, texts in chunks(texts_of(batch.column(1))):
                ids, first = encode(texts, shared.value)
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_pydict({key: batch.column(0)[row:past], "ids": lists})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str | None = None, ids: str = "ids") -> DataFrame:
    """The rows with `decoded`, the text that the piece ids stand for; a null list gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(_load(model_path).bodies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bodies = np.array(shared.value, object)
        for batch in batches:
            texts = [
                b"".join(bodies[row.values.to_numpy(zero_copy_only=False)])[1:].decode(errors="replace") if row.is_valid else ""
                for row in batch.column(ids)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    schema = encoded.drop("decoded").schema.add("decoded", "string")
    return encoded.drop("decoded").mapInArrow(run, schema)


def _load(model_path: str | None) -> Pieces:
    return load_pieces(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
