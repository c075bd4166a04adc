"""Short codes for vectors: each part of a vector becomes the index of the nearest codebook entry.

Everything is computed in whole numbers, so a result depends neither on how the
rows are spread over tasks nor on the order of a sum. Dot products still run as
matrix products of doubles: the numbers are split into limbs small enough that
no product reaches 2^53, and the limbs' products are put together in 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.utf8 import slices
from paystream.session import run_dir

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
ROWS_AT_ONCE = 10_000


def largest_component(length: int) -> int:
    """The largest whole number for which squared distances between vectors of a length fit in 64 bits."""
    return min(isqrt((1 << 61) // max(length, 1)), (1 << 31) - 1)


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Parts below 2^bits in size, lowest first, that sum to the values when part i counts 2^(i * bits) times."""
    parts = []
    while np.abs(values).max(initial=0) >= 1 << bits:
        parts.append(values & ((1 << bits) - 1))
        values = values >> bits
    return [*parts, values]


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of all rows of two int64 matrices, by products of doubles."""
    bits = (53 - max(a.shape[1] - 1, 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    others = [limb.T.astype(np.float64) for limb in limbs(b, bits)]
    for i, limb in enumerate(limbs(a, bits)):
        limb = limb.astype(np.float64)
        for j, other in enumerate(others):
            total += (limb @ other).astype(np.int64) << (bits * (i + j))
    return total


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the first of its nearest entries and the squared distance to it."""
    squares = np.einsum("ij,ij->i", points, points)[:, None] + np.einsum("ij,ij->i", entries, entries)
    distances = squares - 2 * dot_products(points, entries)
    chosen = distances.argmin(axis=1)
    return chosen, distances[np.arange(len(points)), chosen]


def whole_numbers(vectors: pa.Array) -> list[bytes | None]:
    """floor(SCALE * x) of each vector as int32 bytes; null if a component is missing, not finite or too large."""
    found = []
    for vector in vectors:
        if not vector.is_valid:
            found.append(None)
            continue
        values = vector.values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        with np.errstate(over="ignore"):
            scaled = np.floor(values * SCALE)
        within = (np.abs(scaled) <= largest_component(len(scaled))).all()
        found.append(scaled.astype(np.int32).tobytes() if within else None)
    return found


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, length).astype(np.int64)


def quantised(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """key, label, and `numbers`, the bytes of each usable vector's whole numbers."""

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS_AT_ONCE):
            numbers = pa.array(whole_numbers(batch.column(2)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), numbers], ["key", "label", "numbers"])

    kinds = [vectors.schema[name].dataType.simpleString() for name in (key, label)]
    rows = vectors.select(F.col(key), F.col(label), F.col(vector))
    return rows.mapInArrow(quantise, f"key {kinds[0]}, label {kinds[1]}, numbers binary").filter("length(numbers) > 0")


def part_sums(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's number and sum of the points nearest to each entry of each codebook (parts x entries x width)."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in slices(batches, ROWS_AT_ONCE):
            rows = _matrix(batch.column(0), parts * width).reshape(-1, parts, width)
            for part in range(parts):
                chosen, _ = nearest(rows[:, part], books[part])
                np.add.at(totals[part], chosen, rows[:, part])
                counts[part] += np.bincount(chosen, minlength=entries)
        part, entry, place = (axis.ravel() for axis in np.indices(books.shape))
        yield pa.RecordBatch.from_pydict({
            "part": part, "entry": entry, "place": place, "n": np.repeat(counts.ravel(), width), "total": totals.ravel(),
        })

    return add


def trained_codebooks(numbers: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts x entries x width) after some rounds of moving every entry to its points' floored mean.

    An entry without points stays. Each round returns one sum per task and
    component of the codebooks, whatever the number of vectors.
    """
    books = first.copy()
    for _ in range(rounds):
        sums = numbers.mapInArrow(part_sums(books), "part long, entry long, place long, n long, total long")
        exact = [F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in ("n", "total")]
        for row in sums.groupBy("part", "entry", "place").agg(*exact).filter("n > 0").collect():
            books[row["part"], row["entry"], row["place"]] = int(row["total"]) // int(row["n"])
    return books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components, by part, entry and place, as comma-joined decimal text."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded(numbers: DataFrame, books: np.ndarray) -> DataFrame:
    """key, label, code (two hexadecimal digits per part) and error (squared distance to the entries)."""
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS_AT_ONCE):
            rows = _matrix(batch.column(2), parts * width).reshape(-1, parts, width)
            found = [nearest(rows[:, part], books[part]) for part in range(parts)]
            codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                pa.array(sum(distance for _, distance in found), pa.int64()),
            ], ["key", "label", "code", "error"])

    kinds = [numbers.schema[name].dataType.simpleString() for name in ("key", "label")]
    return numbers.mapInArrow(encode, f"key {kinds[0]}, label {kinds[1]}, code string, error long")


def compressed_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> DataFrame:
    """Per usable vector: key, code, error, label_error (summed over equal labels) and codebooks_sha256.

    Codebooks start from the vectors with the smallest keys, nulls last, and
    are trained on all vectors; with fewer vectors than `entries` they are
    smaller. Vectors are left out if they are null, hold a null, a component
    that is not finite or one too large for 64-bit distances, or differ in
    length from the most frequent length that `parts` divides (the longest of
    several). Null labels count as equal. Repeated rows give repeated results.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hexadecimal digits, so a codebook has 1 to 256 entries")
    spark = vectors.sparkSession
    folder = run_dir(spark, "vector-codes")
    quantised(vectors, key, vector, label).write.parquet(f"{folder}/numbers")
    numbers = spark.read.parquet(f"{folder}/numbers")
    size = F.length("numbers")
    usual = numbers.groupBy(size.alias("size")).count().filter(F.col("size") % (4 * parts) == 0)
    usual = usual.orderBy(F.desc("count"), F.desc("size")).first()
    numbers = numbers.filter(size == (usual["size"] if usual else -1))
    seeds = numbers.orderBy(F.asc_nulls_last("key"), "numbers").select("numbers").limit(entries).collect()
    books = np.array([np.frombuffer(row["numbers"], np.int32) for row in seeds], np.int64)
    books = books.reshape(len(seeds), parts, -1 if len(seeds) else 1).transpose(1, 0, 2)
    if len(seeds):
        books = trained_codebooks(numbers.select("numbers"), books, rounds)
    coded(numbers, books).write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    # written, so that Spark knows the size of this table when it chooses the join
    codes.groupBy("label").agg(F.sum("error").alias("label_error")).write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels").withColumnRenamed("label", "of_label")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("key").alias(key), "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
