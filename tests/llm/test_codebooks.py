import hashlib
import math
import random

import numpy as np

from paystream.llm.codebooks import compressed_vectors, dot_products, largest_component

VECTORS = "vec_id long, embedding array<float>, label int, code string, key string"


def test_dot_products_are_exact_for_large_numbers():
    rng = np.random.default_rng(1)
    for width in (1, 8, 96):
        most = largest_component(width)
        a, b = (rng.integers(-most, most, (n, width), endpoint=True) for n in (30, 7))
        a[0], b[0] = most, -most
        assert dot_products(a, b).tolist() == [[sum(x * y for x, y in zip(r, s)) for s in b.tolist()] for r in a.tolist()]


def plain_codes(vectors, parts, entries, rounds):
    """The same codebooks and codes in Python's own whole numbers."""
    width = len(vectors[0][1]) // parts
    cut = [[tuple(math.floor(4096 * x) for x in v[p * width : (p + 1) * width]) for p in range(parts)] for _, v, _ in vectors]
    first = sorted(range(len(vectors)), key=lambda i: vectors[i][0])[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]

    def distances(point, book):
        return [sum((x - y) ** 2 for x, y in zip(point, entry)) for entry in book]

    def assigned():
        return [[min(range(len(books[p])), key=distances(v[p], books[p]).__getitem__) for p in range(parts)] for v in cut]

    for _ in range(rounds):
        codes = assigned()
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [v[p] for v, code in zip(cut, codes) if code[p] == e]
                if mine:
                    books[p][e] = tuple(sum(column) // len(mine) for column in zip(*mine))
    codes = assigned()
    errors = [sum(min(distances(v[p], books[p])) for p in range(parts)) for v in cut]
    by_label = {}
    for (_, _, label), error in zip(vectors, errors):
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted(
        (key, "".join(f"{c:02x}" for c in code), error, by_label[label], digest)
        for (key, _, label), code, error in zip(vectors, codes, errors)
    )


def test_codes_equal_those_of_plain_whole_numbers(spark):
    rng = random.Random(2)
    vectors = [(i, [float(np.float32(rng.gauss(0, 0.3))) for _ in range(16)], rng.choice([None, 1, 1, 2])) for i in range(300)]
    vectors += [(300, vectors[7][1], 2), (301, [0.0] * 16, 3), (302, [-0.0] * 16, 3), (-5, [900.5, -900.25] * 8, None)]
    # made up for the test: vectors that can't be used
    unusable = [(400, None, 1), (401, [None] + [0.1] * 15, 1), (402, [float("nan")] * 16, 1), (403, [float("inf")] * 16, 2),
                (404, [], 1), (405, [0.5] * 8, 1), (406, [3e38] * 16, 1)]
    rows = [(*v, "clash", "clash") for v in vectors + unusable]
    found = compressed_vectors(spark.createDataFrame(rows, VECTORS).repartition(5), parts=4, entries=9, rounds=3)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_codes(vectors, 4, 9, 3)


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(None, [0.25] * 8, None, "", ""), (None, [0.25] * 8, None, "", "")], VECTORS)
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in compressed_vectors(one).collect()] == [(None, "00" * 8, 0, 0)] * 2
    assert compressed_vectors(one.limit(0)).collect() == []
