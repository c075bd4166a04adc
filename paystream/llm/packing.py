"""Best-fit packing of tokenised documents into fixed-length training sequences.

Pieces are packed best-fit inside groups of bounded size. Sequences that are
nearly full leave; the underfull ones meet others in fewer groups, as whole
items, until one group holds them all or merging saves no more sequences.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.utf8 import slices
from paystream.session import run_dir, shared_dir

CAPACITY = 1024
END_ID = 2
RANK_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
BINS_PER_GROUP = 20_000
SLACK = 2  # a sequence this close to full is finished
MIN_GAIN = 0.0005  # a round that saves a smaller share of its sequences is the last

# how the byte-level vocabulary splits a text before merging
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "piece int, start long, length long, ids_crc32 long"


@cache
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


@cache
def _encoding(rank_lines: bytes, definition: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    added = {token["content"]: token["id"] for token in json.loads(definition)["added_tokens"]}
    ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_ids(text: str, rank_lines: bytes, definition: str) -> np.ndarray:
    """The text's ids as the tokenizer's own library gives them, which is only asked where the faster one gives up."""
    try:
        return _encoding(rank_lines, definition).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # about a million spaces in a row are too many for its splitting
        return np.array(_tokenizer(definition).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Token pieces of at most `capacity`: key, piece, start, length, ids_crc32 and perhaps ids.

    A document is its byte-level BPE tokens and one end token, so a null or
    empty text is the end token alone. Only documents longer than `capacity`
    are cut, into full pieces after a first one that may be shorter.
    `ids_crc32` is the checksum of the ids as little-endian unsigned 32-bit
    numbers. Strings that the vocabulary adds as special tokens are one token.
    `tokenizer_dir` defaults to the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANK_FILE), "rb") as ranks, open(os.path.join(folder, TOKENIZER_FILE)) as definition:
        vocabulary = docs.sparkSession.sparkContext.broadcast((ranks.read(), definition.read()))  # two files, 2 MB

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = vocabulary.value
        for batch in slices(batches):
            rows, pieces = [], []
            for row, body in enumerate(batch.column(1)):
                ids = np.append(token_ids(body.as_py() or "", *files), end_id).astype("<u4")
                start = 0
                while start < len(ids):
                    end = start + ((len(ids) - start) % capacity or capacity)
                    part = ids[start:end]
                    rows.append(row)
                    pieces.append((start, end - start, zlib.crc32(part.tobytes()), part if with_ids else None))
                    start = end
            starts, lengths, sums, parts = zip(*pieces) if pieces else ((), (), (), ())
            rows = np.asarray(rows, np.int64)
            first = np.searchsorted(rows, rows)
            columns = {
                key: batch.column(0).take(pa.array(rows)),
                "piece": pa.array(np.arange(len(rows)) - first, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array(parts, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, {PIECES}" + (", ids array<int>" if with_ids else "")
    return docs.select(F.col(key), F.col(text)).mapInArrow(cut, schema)


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each item: the open bin with the least room that takes it, else a new one.

    Give the sizes in falling order. Bins are kept by their room, and the bits
    of one integer tell which rooms occur, so an item costs constant time.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n_bins, bins = 0, 0, []
    for size in sizes:
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, n_bins = capacity, n_bins, n_bins + 1
        bins.append(chosen)
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins


def merge_group(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack the sequences of one group into each other; their pieces get new places.

    The order is fixed by size and sequence number, so a repeated task gives
    the same result.
    """
    old = pieces.groupby("sequence_id", as_index=False)["length"].sum()
    old = old.sort_values(["length", "sequence_id"], ascending=[False, True], ignore_index=True)
    old["bin"] = best_fit(old["length"].tolist(), capacity)
    bins = old.groupby("bin")
    old["shift"] = bins["length"].cumsum() - old["length"]
    old["merged_id"] = bins["sequence_id"].transform("first")
    old["fill"] = bins["length"].transform("sum")
    pieces = pieces.merge(old[["sequence_id", "shift", "merged_id", "fill"]], on="sequence_id")
    pieces["offset"] += pieces["shift"]
    pieces["sequence_id"] = pieces["merged_id"]
    return pieces[["item", "length", "sequence_id", "offset", "fill"]]


def pack(items: DataFrame, capacity: int = CAPACITY, bins_per_group: int = BINS_PER_GROUP) -> DataFrame:
    """Places for items (item long, unique; length long, 1 to capacity): item, sequence_id, offset.

    Every item gets a place, and the places of a sequence are gapless from 0.
    """
    shared_dir(items.sparkSession)
    full = F.col("length") >= capacity - SLACK
    alone = items.select("item", "length", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done = [alone.filter(full)]
    waiting = alone.filter(~full)
    n_bins, turn = waiting.count(), 0
    while n_bins:
        groups = -(-n_bins // bins_per_group)
        merged = (
            waiting.withColumn("group", F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(groups)))
            .groupBy("group")
            .applyInPandas(
                lambda pieces: merge_group(pieces, capacity),
                "item long, length long, sequence_id long, offset long, fill long",
            )
            .checkpoint()
        )
        open_bins = F.col("fill") < capacity - SLACK
        after, left = merged.filter("offset = 0").agg(F.count("*"), F.count_if(open_bins)).first()
        gain, n_bins, turn = n_bins - after, left, turn + 1
        if groups == 1 or gain < MIN_GAIN * after:
            done.append(merged.drop("fill"))
            break
        done.append(merged.filter(~open_bins).drop("fill"))
        waiting = merged.filter(open_bins).drop("fill")
    return reduce(DataFrame.union, done).select("item", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    with_ids: bool = False,
) -> DataFrame:
    """Token pieces of all documents with their place: sequence_id and offset.

    Repeated rows are packed once each; an empty table gives an empty result.
    Read the pieces of a sequence by rising offset to get its tokens.
    """
    spark = docs.sparkSession
    saved = run_dir(spark, "token-pieces")
    pieces = token_pieces(docs, tokenizer_dir, key, text, capacity, with_ids=with_ids)
    pieces.withColumn("item", F.monotonically_increasing_id()).write.parquet(saved)
    pieces = spark.read.parquet(saved)
    return pieces.join(pack(pieces.select("item", "length"), capacity), "item").drop("item")
