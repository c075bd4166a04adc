"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in very few bits.

The bits form a ring of segments. If two fingerprints differ in at most k bits,
then from some segment on, every chain of l consecutive segments holds at most
l * k / segments of these differences. The longest chain whose budget is below
one must therefore be equal, which makes it a key to meet on; the longer chains
prune the pairs that met, before all bits are compared.

Where more fingerprints share a key than is worth comparing in pairs, they
meet on the fingerprints one step closer to each other instead, so no group's
work grows with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paystream.llm.components import connected_components
from paystream.llm.utf8 import IS_SPACE, LOWER, Texts, chunks, texts_of, words_of
from paystream.session import shared_dir

BITS = 64
WORDS = 3
SEED = 42
# meeting on neighbours, below, holds for this number only
DIFFERENCES = 2
SEGMENTS = 7  # at least 3, so that some chain must be equal
# comparing a fingerprint with more others costs more than meeting on its neighbours, of which there are as many
MOST_COMPARED = BITS
SHINGLES_AT_ONCE = 100_000


def _joined_words(texts: Texts) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased texts with one space after a word at most; each word's start and end in them; texts' first words."""
    found = words_of(texts)
    data = LOWER[texts.data]
    space = IS_SPACE[data]
    data[space] = 0x20
    kept = ~space
    kept[found.ends[found.ends < len(data)]] = True
    dropped = np.flatnonzero(~kept)
    starts, ends = (at - np.searchsorted(dropped, at) for at in (found.starts, found.ends))
    return data[kept].tobytes(), starts, ends, found.first


def fingerprints_of(texts: Texts, words: int = WORDS) -> np.ndarray:
    """One fingerprint per text: a bit is set if more than half of the text's shingle hashes have it set."""
    joined, starts, ends, first = _joined_words(texts)
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), shingles)
    begin = first[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    last = np.minimum(begin + words, first[1:][owner]) - 1
    ones = np.zeros((len(texts), BITS), np.int64)
    for at in range(0, len(owner), SHINGLES_AT_ONCE):
        here = slice(at, at + SHINGLES_AT_ONCE)
        spans = zip(starts[begin[here]].tolist(), ends[last[here]].tolist())
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8", len(owner[here]))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        new = np.flatnonzero(np.diff(owner[here], prepend=-1))
        ones[owner[here][new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view("<u8").ravel()


def simhashes(docs: DataFrame, key: str, text: str, words: int = WORDS) -> DataFrame:
    """Per document: key, and `bits`, its fingerprint as a signed 64-bit number."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, past, texts in chunks(texts_of(batch.column(1))):
                bits = pa.array(fingerprints_of(texts, words).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:past], bits], ["key", "bits"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(sketch, f"key {docs.schema[key].dataType.simpleString()}, bits long")


def chain_masks(segments: int) -> list[tuple[list[int], list[tuple[int, int]]]]:
    """For each starting segment: the chains that must be equal as one mask, and (mask, budget) of the longer ones."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    widths = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = []
    for start in range(segments):
        chains, mask = [], 0
        for length in range(1, segments + 1):
            mask |= widths[(start + length - 1) % segments]
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            chains.append((signed, length * DIFFERENCES // segments))
        equal = [m for m, budget in chains if budget == 0]
        masks.append((equal[-1], chains[len(equal) :]))
    return masks


def _differing(a: Column, b: Column, mask: int = -1) -> Column:
    return F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit(mask)))


def _links_in_chains(keyed: DataFrame, masks: list) -> DataFrame:
    """Pairs that share a key and stay within the budget of every chain from its segment on."""
    within = F.lit(False)
    for start, (_, longer) in enumerate(masks):
        kept = F.col("start") == start
        for mask, budget in longer:
            kept &= _differing(F.col("a"), F.col("b"), mask) <= budget
        within |= kept
    others = keyed.withColumnRenamed("bits", "b")
    return keyed.withColumnRenamed("bits", "a").join(others, ["start", "chain"]).filter("a < b").filter(within).select("a", "b")


def _links_by_neighbours(prints: DataFrame) -> DataFrame:
    """Links between fingerprints that differ in one or two bits, through those within one bit of both.

    At most BITS + 1 fingerprints lie within one bit of another, and all of
    them differ in two bits at most, so each links to the smallest.
    """
    flips = [0, *(1 << i for i in range(BITS - 1)), -(1 << (BITS - 1))]
    near = F.explode(F.transform(F.array(*map(F.lit, flips)), lambda flip: flip.bitwiseXOR(F.col("bits"))))
    met = prints.select("bits", near.alias("near")).groupBy("near").agg(F.collect_set("bits").alias("met")).filter("size(met) > 1")
    return met.select(F.explode("met").alias("a"), F.array_min("met").alias("b")).filter("a <> b")


def fingerprint_links(prints: DataFrame, segments: int = SEGMENTS, most_compared: int = MOST_COMPARED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `bits` differing in one or two bits."""
    masks = chain_masks(segments)
    chains = [F.struct(F.lit(i).alias("start"), F.col("bits").bitwiseAND(F.lit(equal)).alias("chain")) for i, (equal, _) in enumerate(masks)]
    keyed = prints.select("bits", F.inline(F.array(*chains)))
    met = keyed.groupBy("start", "chain").agg(F.count("*").alias("n")).filter("n > 1")
    keyed = keyed.join(met, ["start", "chain"]).checkpoint()
    links = _links_in_chains(keyed.filter(F.col("n") <= most_compared).drop("n"), masks)
    crowded = keyed.filter(F.col("n") > most_compared).select("bits").distinct()
    return links.union(_links_by_neighbours(crowded)).distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, segments: int = SEGMENTS
) -> DataFrame:
    """Per document: key, fingerprint (16 hexadecimal digits) and component_id, the smallest key it reaches by links.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text
    with fewer than `words` words has one shingle; one without words, or a null
    text, has fingerprint zero and links like any other. Repeated rows are
    copies of each other. A null key never names a component unless all its
    keys are null.
    """
    shared_dir(docs.sparkSession)
    prints = simhashes(docs, key, text, words).checkpoint()
    copies = prints.groupBy("bits").agg(F.min("key").alias("least"))
    reached = connected_components(fingerprint_links(copies.select("bits"), segments))
    members = copies.join(reached.withColumnRenamed("node", "bits"), "bits", "left")
    members = members.withColumn("component", F.coalesce("component", "bits"))
    names = members.groupBy("component").agg(F.min("least").alias("component_id"))
    named = members.join(names, "component").select("bits", "component_id")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return prints.join(named, "bits").select(F.col("key").alias(key), digits, "component_id")
