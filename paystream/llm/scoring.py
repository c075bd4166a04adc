"""Language-model scores: context-tree weighting over bytes, beside a word-frequency baseline.

Every byte is eight binary decisions. Each decision, after each context of 0
to 6 bytes, has a Krichevsky-Trofimov estimate, and the tree weights the
estimates of all depths by how well they predicted the training texts.

The tree grows with the corpus and is never in one place. Contexts that share
their nearest 2 bytes form a branch, and one task holds some branches. Only the
top of the tree is joined on the driver and broadcast (at most 2^24 decisions).
Texts are counted and scored in blocks: each sends its distinct grams to the
branches, sorted and as differences, and gets their probabilities back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.similarity import BLOCK_BYTES, _joined, _packed
from paystream.llm.utf8 import LOWER, Texts, chunks, hash_ranges, mix, texts_of, words_of
from paystream.session import run_dir

END = 0  # ends every text, and stands before it as context
WORDS_PER_TASK = 2_000_000
DEPTH = 6  # bytes of context; with the byte itself they fit into one number
NEAR = 2  # bytes of context that name a branch
TEXT_BLOCK_BYTES = 16 << 20
TEXT_BYTES_PER_PART = 4 << 20  # how much text one part of the branches answers for
GRAMS_AT_ONCE = 1_000_000
GRAMS_WEIGHED_AT_ONCE = 200_000  # each is eight decisions


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its context as one number, ends included, and where each text's begin.

    The byte takes the low 8 bits, then comes the context, nearest byte first.
    """
    data = np.insert(LOWER[texts.data], texts.offsets[1:], END)
    first = texts.offsets + np.arange(len(texts.offsets))
    place = np.arange(len(data)) - np.repeat(first[:-1], np.diff(first))
    found = data.astype(np.int64)
    for back in range(1, DEPTH + 1):
        found[back:] |= data[:-back].astype(np.int64) << (8 * back)
    return found & ((1 << (8 * np.minimum(place, DEPTH) + 8)) - 1), first


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, where each given key is among them, and the sums of the values."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, at, [np.bincount(at, value, len(distinct)) for value in values]


def _added_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts, in about half the memory of `_summed`."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    del order
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[new], np.add.reduceat(n, new, dtype=n.dtype) if len(new) else n


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = sum(np.log(x + k) for k in range(6))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _decisions(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight decisions that lead to each gram's byte (context and node as one number), and which way they went."""
    bits = np.arange(8)
    byte = found[:, None] & 255
    return (found[:, None] - byte) | (1 << bits) | (byte >> (8 - bits)), (byte >> (7 - bits)) & 1


def weigh(
    nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, evidence: np.ndarray, depths: range
) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Mix the estimates of each node at the given depths, deepest first.

    A node's decision went 0 and 1 so often; `evidence` is the log probability
    that its longer contexts gave to that. The chance of a 1 is the first
    result plus the second times the chance that longer contexts give. The
    third holds nodes, zeros, ones and evidence at the last depth.
    """
    at = np.arange(len(nodes))
    chance, rest = np.zeros(len(nodes)), np.ones(len(nodes))
    for depth in depths:
        nodes, up, (zeros, ones, longer) = _summed(nodes & ((1 << (8 * depth + 8)) - 1), zeros, ones, evidence)
        tried = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
        if depth == DEPTH:
            evidence, own = tried, np.ones(len(nodes))
        else:
            evidence = np.logaddexp(tried, longer) - np.log(2)
            own = np.exp(tried - np.log(2) - evidence)
        at = up[at]
        chance = own[at] * ((ones + 0.5) / (zeros + ones + 1))[at] + (1 - own[at]) * chance
        rest *= 1 - own[at]
    return chance, rest, (nodes, zeros, ones, evidence)


def weigh_branches(found: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """`weigh` for the decisions of grams seen `n` times, down to where their branches begin.

    Gives the chances as one list and the last depth's nodes. Branches share
    no node there, so only some are held as decisions at a time.
    """
    branch = (found >> 8) & ((1 << (8 * NEAR)) - 1)
    order = np.argsort(branch, kind="stable")
    begins = np.flatnonzero(np.diff(branch[order], prepend=-1))
    cuts = begins[np.flatnonzero(np.diff(begins // GRAMS_WEIGHED_AT_ONCE)) + 1]
    chances, tops = np.empty((len(found), 8), np.float32), []
    for some in np.split(order, cuts):
        nodes, went = _decisions(found[some])
        ones = (n[some, None] * went).ravel()
        zeros = np.repeat(n[some], 8) - ones
        chance, _, top = weigh(nodes.ravel(), zeros, ones, np.zeros(len(ones)), range(DEPTH, NEAR - 1, -1))
        chances[some] = chance.reshape(-1, 8)
        tops.append(top)
    return chances.ravel(), tuple(np.concatenate(column) for column in zip(*tops))


def _planes(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, which compress far better than whole numbers."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_rising(values: np.ndarray) -> bytes:
    """Rising numbers as their differences."""
    return _planes(np.diff(values, prepend=values.dtype.type(0)))


def unpack_rising(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(_from_planes(data, kind), dtype=kind)


def _as_path(found: np.ndarray) -> np.ndarray:
    """Grams with their byte as the highest one, then the nearest context, so that those close in the tree are close in size."""
    return found.view(np.uint64).byteswap() >> np.uint64(8)


def _from_path(paths: np.ndarray) -> np.ndarray:
    return (paths << np.uint64(8)).byteswap().view(np.int64)


def gram_lists(block: int, found: np.ndarray, n: np.ndarray, parts: int) -> pa.RecordBatch:
    """The distinct grams of one block and their counts, one row for each part of the branches."""
    paths = _as_path(found)
    part = mix(((found >> 8) & ((1 << (8 * NEAR)) - 1)).astype(np.uint64)) % np.uint64(parts)
    order = np.lexsort((paths, part))
    paths, n = paths[order], n[order].astype(np.uint32)
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    held = np.flatnonzero(np.diff(bounds))
    cuts = [slice(bounds[i], bounds[i + 1]) for i in held]
    return pa.RecordBatch.from_pydict({
        "part": held, "block": np.full(len(held), block),
        "paths": pa.array([pack_rising(paths[cut]) for cut in cuts], pa.binary()),
        "counts": pa.array([_planes(n[cut]) for cut in cuts], pa.binary()),
    })


def gram_scores(lists: DataFrame, parts: int) -> DataFrame:
    """Log10 probability of each gram's byte after its context, per block and part: block, paths, scores.

    `lists` has the rows of `gram_lists` of all blocks; grams that are to be
    scored but don't occur in the training texts have the count 0.
    """
    spark = lists.sparkSession
    tops = ("nodes", "zeros", "ones", "evidence")
    columns = ("paths", "chances", "blocks", "sizes", "places", *tops)

    def grow(table: pa.Table) -> pa.Table:
        of_block = [unpack_rising(paths, np.uint64) for paths in table.column("paths").to_pylist()]
        counts = np.concatenate([_from_planes(n, np.uint32) for n in table.column("counts").to_pylist()])
        paths, at, (n,) = _summed(np.concatenate(of_block), counts)
        chances, top = weigh_branches(_from_path(paths), n)
        sizes = np.array([len(some) for some in of_block])
        places = [pack_rising(some.astype(np.uint32)) for some in np.split(at, np.cumsum(sizes)[:-1])]
        packed = _packed(blocks=table.column("block").to_numpy(), sizes=sizes, **dict(zip(tops, top)))
        packed |= {
            "paths": pa.array([pack_rising(paths)], pa.binary()),
            "chances": pa.array([_planes(chances)], pa.binary()),
            "places": pa.array([b"".join(places)], pa.binary()),
        }
        return pa.table({name: packed[name] for name in columns})

    folder = run_dir(spark, "context-tree")
    lists.repartition(parts, "part").groupBy("part").applyInArrow(
        grow, ", ".join(f"{name} binary" for name in columns)
    ).write.parquet(folder)
    branches = spark.read.parquet(folder)
    top = branches.select(*tops).toArrow()  # at most 2^24 nodes, whatever the corpus
    nodes = _joined(top, "nodes", np.int64)
    order = np.argsort(nodes)
    zeros, ones, evidence = (_joined(top, name, np.float64)[order] for name in tops[1:])
    chance, rest, _ = weigh(nodes[order], zeros, ones, evidence, range(NEAR - 1, -1, -1))
    shared = spark.sparkContext.broadcast((nodes[order], chance, rest))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chance, rest = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                paths = unpack_rising(row["paths"], np.uint64)
                nodes, went = _decisions(_from_path(paths))
                at = np.searchsorted(known, nodes & ((1 << (8 * NEAR + 8)) - 1))
                one = chance[at] + rest[at] * _from_planes(row["chances"], np.float32).reshape(-1, 8)
                scores = np.log10(np.where(went, one, 1 - one)).sum(axis=1).astype(np.float32)
                begin = 0
                for block, size in zip(np.frombuffer(row["blocks"], np.int64), np.frombuffer(row["sizes"], np.int64)):
                    places = unpack_rising(row["places"][begin : begin + 4 * size], np.uint32)
                    begin += 4 * size
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([block], pa.int64()),
                        "scores": pa.array([_planes(scores[places])], pa.binary()),
                        "paths": pa.array([pack_rising(paths[places])], pa.binary()),
                    })

    return branches.select(*columns[:5]).mapInArrow(finish, "block long, scores binary, paths binary")


def number_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each row the block of neighbouring texts that it belongs to."""
    read = 0
    for batch in batches:
        offsets = texts_of(batch.column("text")).offsets
        task = batch.column("number").to_numpy() >> 33 << 33
        yield batch.append_column("block", pa.array(task + (read + offsets[:-1]) // TEXT_BLOCK_BYTES))
        read += int(offsets[-1])


def count_grams(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Distinct grams of each block of texts, with their counts in its training texts, as `gram_lists`."""
    block, found_in = None, []

    def summed() -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(column) for column in zip(*found_in))
        found_in.clear()
        return _added_up(keys, n)

    for batch in number_blocks(batches):
        blocks = batch.column("block").to_numpy()
        training = batch.column("training").to_numpy(zero_copy_only=False)
        bounds = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])[: len(blocks)])
        for begin, end in zip(bounds, np.append(bounds[1:], len(blocks))):
            if found_in and blocks[begin] != block:
                yield gram_lists(block, *summed(), parts)
                found_in = []
            block = blocks[begin]
            for row, past, texts in chunks(texts_of(batch.column("text")[begin:end])):
                found, first = grams(texts)
                learned = np.repeat(training[begin + row : begin + past], np.diff(first))
                for kind, weight in ((found[learned], 1), (found[~learned], 0)):
                    distinct, n = np.unique(kind, return_counts=True)
                    found_in.append((distinct, (n * weight).astype(np.uint32)))
                if sum(len(distinct) for distinct, _ in found_in[1:]) > GRAMS_AT_ONCE:
                    found_in = [summed()]
    if found_in:
        yield gram_lists(block, *summed(), parts)


def _hashed_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and where each text's begin."""
    starts, ends, first = words_of(texts)
    return hash_ranges(LOWER[texts.data], starts, ends), first


def word_counts(rows: DataFrame, size: int) -> DataFrame:
    """How often each word of a block of texts occurs in all training texts: block, scores, paths, distinct.

    `paths` are the words' hashes, `scores` their counts; `distinct` sums to
    the number of words in the training texts. A block sends each of its words once.
    """
    parts = max(1, -(-size // (6 * WORDS_PER_TASK)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in number_blocks(batches):
            blocks = batch.column("block").to_numpy()
            training = batch.column("training").to_numpy(zero_copy_only=False)
            bounds = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])[: len(blocks)])
            for begin, end in zip(bounds, np.append(bounds[1:], len(blocks))):
                for row, past, texts in chunks(texts_of(batch.column("text")[begin:end]), BLOCK_BYTES):
                    words, first = _hashed_words(texts)
                    learned = np.repeat(training[begin + row : begin + past], np.diff(first))
                    words, n = _added_up(words, learned.astype(np.uint32))
                    ends = np.searchsorted((words >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24), np.arange(parts + 1))
                    held = np.flatnonzero(np.diff(ends))
                    yield pa.RecordBatch.from_pydict({
                        "part": held, "block": np.full(len(held), blocks[begin]),
                        "words": pa.array([pack_rising(words[ends[i] : ends[i + 1]]) for i in held], pa.binary()),
                        "times": pa.array([_planes(n[ends[i] : ends[i + 1]]) for i in held], pa.binary()),
                    })

    def look_up(table: pa.Table) -> pa.Table:
        sent = [unpack_rising(words, np.uint64) for words in table.column("words").to_pylist()]
        times = np.concatenate([_from_planes(n, np.uint32) for n in table.column("times").to_pylist()])
        _, at, (sums,) = _summed(np.concatenate(sent), times)
        known = np.split(sums[at].astype(np.int64), np.cumsum([len(words) for words in sent])[:-1])
        distinct = np.zeros(len(sent), np.int64)
        distinct[0] = (sums > 0).sum()
        return pa.table({
            "block": table.column("block"), "scores": pa.array([_planes(n) for n in known], pa.binary()),
            "paths": table.column("words"), "distinct": distinct,
        })

    return (
        rows.select("number", "training", "text")
        .mapInArrow(send, "part long, block long, words binary, times binary")
        .groupBy("part")
        .applyInArrow(look_up, "block long, scores binary, paths binary, distinct long")
    )


def block_scores(rows: DataFrame, size: int) -> DataFrame:
    """Per row: key, training, n_tokens, n_bytes, the context tree's score, and what the baseline needs.

    That is the sum of log10(c + 0.5) over the row's words, c being a word's
    count in the training rows, and how many have c > 0. `distinct` sums to all
    words with c > 0. `size` is the length of all texts.
    """
    parts = max(1, -(-size // TEXT_BYTES_PER_PART))
    lists = rows.select("number", "training", "text").mapInArrow(
        lambda batches: count_grams(batches, parts), "part long, block long, paths binary, counts binary"
    )

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        counted = known.filter(pc.is_valid(known.column("distinct")))
        known = known.filter(pc.is_null(known.column("distinct")))
        words = np.concatenate([np.empty(0, np.uint64), *(unpack_rising(w, np.uint64) for w in counted.column("paths").to_pylist())])
        counts = np.concatenate([np.empty(0, np.int64), *(_from_planes(n, np.int64) for n in counted.column("scores").to_pylist())])
        order = np.argsort(words)
        words, counts = words[order], counts[order]
        lists = zip(known.column("paths").to_pylist(), known.column("scores").to_pylist())
        found, scores = zip(*((_from_path(unpack_rising(p, np.uint64)), _from_planes(s, np.float32)) for p, s in lists))
        found, scores = np.concatenate(found), np.concatenate(scores)
        order = np.argsort(found)
        found, scores = found[order], scores[order]
        texts = texts.combine_chunks()
        sums, lengths, tokens, logs, n_known = [], [], [], [], []
        for _, _, some in chunks(texts_of(texts.column("text").combine_chunks())):
            asked, first = grams(some)
            # looked up once each and in order, which takes a fraction of the time
            distinct, at = np.unique(asked, return_inverse=True)
            total = np.append(0.0, np.cumsum(scores[np.searchsorted(found, distinct)][at], dtype=np.float64))
            sums.append(np.diff(total[first]))
            lengths.append(np.diff(first))
            hashed, first = _hashed_words(some)
            tokens.append(np.diff(first) + 1)
            c = counts[np.searchsorted(words, hashed)]
            owner = np.repeat(np.arange(len(some)), np.diff(first))
            logs.append(np.bincount(owner, np.log10(c + 0.5), len(some)).astype(float))
            n_known.append(np.bincount(owner, c > 0, len(some)).astype(np.int64))
        distinct = np.zeros(len(texts), np.int64)
        distinct[0] = pc.sum(counted.column("distinct")).as_py() or 0
        found = {"n_tokens": tokens, "n_bytes": lengths, "score": sums, "log_counts": logs, "n_known": n_known, "distinct": [distinct]}
        return pa.table(
            {"key": texts.column("key"), "training": texts.column("training")} | {name: np.concatenate(v) for name, v in found.items()}
        )

    kind = rows.schema["key"].dataType.simpleString()
    known = gram_scores(lists, parts).withColumn("distinct", F.lit(None).cast("long")).unionByName(word_counts(rows, size))
    return (
        rows.mapInArrow(number_blocks, f"key {kind}, training boolean, text string, number long, block long")
        .groupBy("block")
        .cogroup(known.groupBy("block"))
        .applyInArrow(
            score,
            f"key {kind}, training boolean, n_tokens long, n_bytes long, score double, log_counts double, n_known long, distinct long",
        )
    )


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    Both models learn from the rows where `training` holds, with A-Z
    lower-cased. Tokens are the words and one end. `base_score` sums each
    token's log10 frequency, smoothed by half a count; `score` is the context
    tree's log10 probability of the bytes and the end. A null text is empty.
    Repeated rows are scored each. `docs` is read several times and must give
    its rows in the same order, as a table does.
    """
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(training, F.lit(False)).alias("training"), F.coalesce(text, F.lit("")).alias("text")
    )
    rows = rows.withColumn("number", F.monotonically_increasing_id())
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    table = block_scores(rows, size).checkpoint()
    tokens, texts, distinct = table.agg(
        F.sum(F.when(F.col("training"), F.col("n_tokens"))), F.count_if("training"), F.sum("distinct")
    ).first()
    tokens, distinct = tokens or 0, (distinct or 0) + (texts > 0)
    scale = float(np.log10(tokens + 0.5 * (distinct + 1)))
    return table.select(
        F.col("key").alias(key), "n_tokens",
        (F.col("n_known") + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + float(np.log10(texts + 0.5)) - F.col("n_tokens") * scale).alias("base_score"),
        "score",
        (-F.col("score") / (F.col("n_bytes") * float(np.log10(2)))).alias("bits_per_byte"),
    )
