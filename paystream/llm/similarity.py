"""Exact Jaccard similarity join of documents on word shingles, size-aware.

Small sets enumerate the subsets that a similar set must share, and meet on
equal subsets. Large sets are looked up in inverted lists of their shingles: a
set can only have a partner if nearly all its shingles occur elsewhere, which
leaves few sets to compare. The boundary is where enumerating gets dearer than
scanning. Copies of a set are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.components import connected_components
from paystream.llm.utf8 import LOWER, Texts, chunks, hash_ranges, mix, texts_of, words_of
from paystream.session import shared_dir

WORDS = 5
PERCENT = 80
LIST_COST = 2  # a shingle is written to an inverted list and read from it
LISTS_PER_TASK = 3_000_000  # shingles, distinct per block of texts
BLOCK_BYTES = 8 << 20
SETS_PER_BLOCK = 512
COLUMNS_AT_ONCE = 8192


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Fewest shingles that a set must share with any similar set."""
    return -(-percent * size // 100)


def subset_limit(percent: int) -> int:
    """Largest set size for which enumerating subsets is cheaper than scanning lists."""
    size = 1
    while True:
        missing = size - least_overlap(size, percent)
        if missing > 1 or sum(comb(size, k) for k in range(missing + 1)) > LIST_COST * size:
            return size - 1
        size += 1


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and where each text's begin.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    data = LOWER[texts.data]
    found = words_of(texts)
    hashes = hash_ranges(data, found.starts, found.ends)
    counts = np.diff(found.first)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(hashes)) - np.repeat(found.first[:-1], counts)
    left = np.repeat(counts, counts) - place
    shingles = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        # the last windows of a text are dropped, unless it is short and has only one
        reached = np.flatnonzero(left > k)
        shingles[reached] = mix(shingles[reached] + hashes[reached + k] + np.uint64(k + 1))
    whole = (left >= words) | (place == 0)
    owner, shingles = owner[whole], shingles[whole]
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    owner, shingles = owner[new], shingles[new]
    return shingles, np.searchsorted(owner, np.arange(len(texts) + 1))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets whatever their order."""
    return mix(sums(mix(shingles), first) + np.diff(first).astype(np.uint64)).view(np.int64)


def set_profiles(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Per document: key, set_id, n_shingles, and the subsets of a small set (subset, its size)."""
    limit = subset_limit(percent)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, past, texts in chunks(texts_of(batch.column(1))):
                shingles, first = shingle_sets(texts, words)
                sizes = np.diff(first)
                whole = sums(mix(shingles), first)
                subsets = []
                for i, size in enumerate(sizes):
                    if not 0 < size <= limit:
                        subsets.append(None)
                        continue
                    subset = [whole[i]]
                    if least_overlap(size, percent) < size:
                        subset = np.append(subset, whole[i] - mix(shingles[first[i] : first[i + 1]]))
                    subsets.append(np.asarray(subset, np.uint64).view(np.int64))
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column(0)[row:past],
                    "set_id": set_ids(shingles, first),
                    "n_shingles": sizes,
                    "subsets": pa.array(subsets, pa.list_(pa.int64())),
                })

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(
        profile, f"key {kind}, set_id long, n_shingles long, subsets array<long>"
    )


def small_set_links(profiles: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between small sets that share a subset large enough for both.

    Every holder of a subset links to its smallest holder: if two holders are
    similar by that subset, each is similar to the smallest too.
    """
    holders = (
        profiles.filter("subsets IS NOT NULL")
        .select("set_id", "n_shingles", F.posexplode("subsets").alias("at", "subset"))
        .select("set_id", "n_shingles", "subset", (F.col("n_shingles") - F.when(F.col("at") > 0, 1).otherwise(0)).alias("size"))
        .distinct()
    )
    smallest = holders.groupBy("subset", "size").agg(F.min(F.struct("n_shingles", "set_id")).alias("least"))
    union = F.col("n_shingles") + F.col("least.n_shingles") - F.col("size")
    return (
        holders.join(smallest, ["subset", "size"])
        .filter(F.col("size") * 100 >= union * percent)
        .select(F.col("set_id").alias("a"), F.col("least.set_id").alias("b"))
        .filter("a <> b")
        .distinct()
    )


def _packed(**columns: np.ndarray) -> dict[str, pa.Array]:
    return {name: pa.array([column.tobytes()], pa.binary()) for name, column in columns.items()}


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def shared_sets(docs: DataFrame, text: str, words: int, percent: int, n_shingles: int) -> DataFrame:
    """Sets that may have a partner: set_id, n_shingles, their shared shingles, and the rarest of these.

    Blocks of texts send each distinct shingle once to its inverted list. The
    lists tell which shingles occur in several sets, and how often. A set
    stays if it has as many of them as a partner must share. `rarest` holds
    so many of the least frequent ones that two similar sets have one in
    common.
    """
    least = least_overlap(subset_limit(percent) + 1, percent)
    n_lists = max(1, -(-n_shingles // LISTS_PER_TASK))
    packed = "sets binary, sizes binary, counts binary, shingles binary, often binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in chunks(texts_of(batch.column(0)), BLOCK_BYTES):
                shingles, first = shingle_sets(texts, words)
                ids, sizes = set_ids(shingles, first), np.diff(first)
                chosen = np.zeros(len(ids), bool)
                chosen[np.unique(ids, return_index=True)[1]] = True
                chosen &= sizes >= least
                owner = np.repeat(np.arange(len(ids)), sizes)
                kept = chosen[owner]
                owner, shingles = owner[kept], shingles[kept]
                target = (shingles >> np.uint64(40)) % np.uint64(n_lists)
                order = np.argsort(target, kind="stable")
                bounds = np.searchsorted(target[order], np.arange(n_lists + 1))
                for part in range(n_lists):
                    mine = order[bounds[part] : bounds[part + 1]]
                    if len(mine):
                        rows, counts = np.unique(owner[mine], return_counts=True)
                        columns = _packed(
                            sets=ids[rows], sizes=sizes[rows], counts=counts, shingles=shingles[mine], often=np.empty(0)
                        )
                        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), **columns})

    def look_up(table: pa.Table) -> pa.Table:
        ids, sizes = _joined(table, "sets", np.int64), _joined(table, "sizes", np.int64)
        counts, shingles = _joined(table, "counts", np.int64), _joined(table, "shingles", np.uint64)
        order = np.argsort(shingles)
        ordered = shingles[order]
        new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        often = np.empty(len(shingles), np.int32)
        lengths = np.diff(np.append(new, len(ordered))).astype(np.int32)
        often[order] = np.repeat(lengths, lengths)
        del order, ordered, new, lengths
        shared = often > 1
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), counts)[shared]
        shingles, often = shingles[shared], often[shared]
        target = ids[owner] % n_lists
        rows = []
        for part in np.unique(target):
            mine = target == part
            holders, counts = np.unique(owner[mine], return_counts=True)
            rows.append(pa.table({"part": pa.array([part], pa.int64()), **_packed(
                sets=ids[holders], sizes=sizes[holders], counts=counts, shingles=shingles[mine], often=often[mine]
            )}))
        return pa.concat_tables(rows) if rows else table.slice(0, 0)

    def choose(table: pa.Table) -> pa.Table:
        counts = _joined(table, "counts", np.int64)
        ids, sizes = (np.repeat(_joined(table, name, np.int64), counts) for name in ("sets", "sizes"))
        shingles, often = _joined(table, "shingles", np.uint64), _joined(table, "often", np.int32)
        # copies from other blocks repeat a set's shingles
        order = np.lexsort((shingles, often, ids))
        ids, sizes, shingles = ids[order], sizes[order], shingles[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (shingles[1:] != shingles[:-1]))[: len(ids)]
        ids, sizes, shingles = ids[new], sizes[new], shingles[new]
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[: len(ids)])
        found = {"set_id": [], "n_shingles": [], "shingles": [], "rarest": []}
        for begin, end in zip(first, np.append(first[1:], len(ids))):
            size, mine = int(sizes[begin]), shingles[begin:end]
            spare = len(mine) - int(least_overlap(size, percent))
            if spare >= 0:
                found["set_id"].append(ids[begin])
                found["n_shingles"].append(size)
                found["shingles"].append(mine.tobytes())
                found["rarest"].append(mine[: spare + 1].view(np.int64))
        return pa.table(found, pa.schema([
            ("set_id", pa.int64()), ("n_shingles", pa.int64()),
            ("shingles", pa.binary()), ("rarest", pa.list_(pa.int64())),
        ]))

    return (
        docs.select(text)
        .mapInArrow(send, f"part long, {packed}")
        .groupBy("part")
        .applyInArrow(look_up, f"part long, {packed}")
        .groupBy("part")
        .applyInArrow(choose, "set_id long, n_shingles long, shingles binary, rarest array<long>")
    )


def link_block(sets: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the similar sets of one block: every set to the first it reaches."""
    sets = sets.drop_duplicates("set_id").sort_values("set_id", ignore_index=True)
    members = [np.frombuffer(shingles, np.uint64) for shingles in sets["shingles"]]
    _, columns = np.unique(np.concatenate(members), return_inverse=True)
    rows = np.repeat(np.arange(len(members)), [len(m) for m in members])
    overlap = np.zeros((len(members), len(members)), np.float32)
    for start in range(0, int(columns.max()) + 1, COLUMNS_AT_ONCE):
        here = (columns >= start) & (columns < start + COLUMNS_AT_ONCE)
        holds = np.zeros((len(members), COLUMNS_AT_ONCE), np.float32)
        holds[rows[here], columns[here] - start] = 1
        overlap += holds @ holds.T
    sizes = sets["n_shingles"].to_numpy()
    similar = 100 * overlap >= percent * (sizes[:, None] + sizes[None] - overlap)
    np.fill_diagonal(similar, True)
    reached = np.arange(len(members))
    while True:
        further = np.where(similar, reached[None], len(members)).min(axis=1)
        if (further == reached).all():
            break
        reached = further
    ids = sets["set_id"].to_numpy()
    linked = reached != np.arange(len(members))
    return pd.DataFrame({"a": ids[linked], "b": ids[reached[linked]]})


def large_set_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect similar large sets.

    Sets that share a rare shingle, directly or through others, form a
    family. Families are compared in pairs of blocks of bounded size, and a
    block returns only the links that connect it, never its pairs.
    """
    holders = sets.select("set_id", F.explode("rarest").alias("shingle"))
    lists = holders.groupBy("shingle").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    meetings = holders.join(lists, "shingle").select(F.col("set_id").alias("a"), "b").filter("a <> b").distinct()
    families = connected_components(meetings)
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / SETS_PER_BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = (
        sets.drop("rarest")
        .join(families.withColumnRenamed("node", "set_id"), "set_id")
        .join(blocks, "component")
        .select("set_id", "n_shingles", "shingles", "component", block.alias("block"), other.alias("other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    return paired.groupBy("component", "low", "high").applyInPandas(
        lambda group: link_block(group[["set_id", "n_shingles", "shingles"]], percent), "a long, b long"
    )


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Per document: key, n_shingles, and component_id, the smallest key it reaches by links.

    Two documents link when their sets of `words`-word shingles (A-Z lower-cased)
    have a Jaccard similarity of at least `percent` / 100. A document with
    fewer words has one shingle; one without words, or a null text, has none
    and links with nothing. Repeated rows are copies of each other. A null key
    never names a component unless all keys in it are null.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    profiles = set_profiles(docs, key, text, words, percent).checkpoint()
    n_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    sets = shared_sets(docs, text, words, percent, n_shingles).checkpoint()
    links = small_set_links(profiles, percent).union(large_set_links(sets, percent))
    reached = connected_components(links).withColumnRenamed("node", "set_id")
    members = (
        profiles.drop("subsets")
        .join(reached, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    names = members.filter("n_shingles > 0").groupBy("component").agg(F.min("key").alias("name"))
    return members.join(names, "component", "left").select(
        F.col("key").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("name")).otherwise(F.col("key")).alias("component_id"),
    )


def keep_one_per_group(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """The document with the smallest key of every group of similar ones, with its own columns unchanged.

    Rows that repeat both key and text count once.
    """
    groups = similar_documents(docs, key, text, words, percent)
    kept = groups.filter(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("kept")).distinct()
    return docs.join(kept, docs[key].eqNullSafe(kept["kept"]), "left_semi").dropDuplicates([key, text])
