import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paystream.llm.components import connected_components
from paystream.llm.simhash import fingerprint_links, near_duplicates

DOCS = "doc_id long, text string, bits string, component_id string"


def plain_fingerprint(text, words=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Compare all pairs of small rows."""
    component = {key: key for key in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    return component


def made_up_texts():
    """Texts and copies with few words changed, made up for the test."""
    rng = random.Random(3)
    texts = [None, "", "\t\n", "One", "oNE ", "a  b", "A b c", "a b \x0b c", "é È\x0cü", "long " * 4000]
    for _ in range(12):
        base = [rng.choice("abcdefgh") + str(rng.randrange(50)) for _ in range(400)]
        for _ in range(8):
            copy = list(base)
            copy[rng.randrange(400)] = "changed"
            texts.append(rng.choice([" ", "  ", "\r\n"]).join(copy))
    return dict(enumerate(texts))


def test_groups_equal_comparing_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash", "clash") for i, t in texts.items()] + [(5, texts[5], "", ""), (None, "one", "", "")]
    found = near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    component = plain_components(prints)
    assert len(set(component.values())) < len(set(prints.values())) < len(texts)
    expected = [(i, f"{prints[i]:016x}", component[i]) for i in [*texts, 5]] + [(None, f"{prints[3]:016x}", component[3])]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_empty_table(spark):
    found = near_duplicates(spark.createDataFrame([], DOCS))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert found.collect() == []


@pytest.mark.parametrize("most_compared", [2, 64, 10_000])
@pytest.mark.parametrize("segments", [3, 7, 10])
def test_links_connect_all_close_fingerprints(spark, segments, most_compared):
    rng = random.Random(segments)
    prints = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(6):
        center = rng.getrandbits(64)
        prints |= {center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5))) for _ in range(30)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "bits long"), segments, most_compared)
    assert links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 2).isEmpty()
    found = {p: p for p in signed} | {r.node: r.component for r in connected_components(links).collect()}
    assert found == plain_components(signed)
