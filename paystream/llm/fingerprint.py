"""Document fingerprints: one-permutation MinHash with densification, in built-in functions only.

Each shingle is hashed once. The hash's top bits choose a bin, and a bin keeps
its smallest hash. Empty bins borrow from a filled one, chosen alike in every
document. Only the low bits of each bin are stored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.quality import GAP

BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8
WORDS = 5
PROBES = 6


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def bin_codes(docs: DataFrame, text: str, name: str, words: int = WORDS) -> DataFrame:
    """Add `name`: the stored bits of every bin as an array; null for a text without words.

    A text with fewer than `words` words has one shingle, all its words. An
    empty bin tries a fixed list of other bins, then takes the filled bin that
    comes first in an order of its own, so equal texts get equal codes and
    every filled bin is equally likely.
    """
    found = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), GAP), "")
    docs = docs.withColumn(f"{name}_words", found)
    found = F.col(f"{name}_words")
    last = F.greatest(F.size(found) - (words - 1), F.least(F.size(found), F.lit(1)))
    shingles = F.transform(
        F.slice(found, 1, last), lambda word, i: F.xxhash64(word, *(F.get(found, i + k) for k in range(1, words)))
    )
    docs = docs.withColumn(f"{name}_sorted", F.sort_array(shingles)).drop(f"{name}_words")
    ordered = F.col(f"{name}_sorted")
    least = F.filter(ordered, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(ordered, i - 1))))
    docs = docs.withColumn(f"{name}_least", least).drop(f"{name}_sorted")
    least = F.col(f"{name}_least")
    docs = docs.withColumn(f"{name}_filled", F.transform(least, _bin))
    filled = F.col(f"{name}_filled")
    probes = np.random.default_rng(BINS).integers(0, BINS, (BINS, PROBES)).tolist()

    def held(place: Column) -> Column:
        return F.get(least, F.array_position(filled, place).cast("int") - 1)

    def value(own: Column, tries: Column) -> Column:
        borrowed = F.array_min(F.transform(least, lambda h: F.struct(F.xxhash64(own, _bin(h)).alias("turn"), h.alias("h"))))
        return F.coalesce(held(own), *(held(F.get(tries, i)) for i in range(PROBES)), borrowed["h"])

    own = F.array(*(F.lit(i).cast("long") for i in range(BINS)))
    tries = F.array(*(F.array(*(F.lit(p).cast("long") for p in row)) for row in probes))
    codes = F.zip_with(own, tries, lambda i, t: value(i, t).bitwiseAND((1 << STORED_BITS) - 1).cast("short"))
    # a filter moves below projections and repeats their expressions there, but not below a generator
    codes = F.explode(F.array(F.when(F.size(least) > 0, codes))).alias(name)
    return docs.select("*", codes).drop(f"{name}_least", f"{name}_filled")


def packed(codes: Column) -> Column:
    """The codes as lowercase hexadecimal text; empty for a text without words."""
    return F.coalesce(F.lower(F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c), 2, "0")), "")), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity from two arrays of codes, 0 to 1.

    Different hashes agree in their stored bits by chance once in 2^bits,
    which is taken off. Two texts without words are alike, one is not.
    """
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal)) / F.lit(BINS)
    chance = 2.0**-STORED_BITS
    return (
        F.when(a.isNull() & b.isNull(), 1.0)
        .when(a.isNull() | b.isNull(), 0.0)
        .otherwise(F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))
    )


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, `codes` for comparing and `fingerprint` as text.

    A null or empty text has null codes and an empty fingerprint; repeated
    rows give repeated results.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("body"))
    return bin_codes(rows, "body", "codes").select(F.col("key").alias(key), "codes", packed(F.col("codes")).alias("fingerprint"))
