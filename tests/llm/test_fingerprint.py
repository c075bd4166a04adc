from pyspark.sql import functions as F

from paystream.llm.fingerprint import BINS, fingerprints, likeness

DOCS = "doc_id long, text string, codes string"


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_estimates_jaccard(spark):
    rows, truth = [], {}
    for n in (3, 12, 60, 400, 3000):
        base = [f"w{n}x{i}" for i in range(n)]
        for share in (0, 10, 30, 60):
            pair = " ".join(base), " ".join(base[: n - n * share // 100] + [f"new{i}" for i in range(n * share // 100)])
            number = len(truth)
            truth[number] = len(shingles(pair[0]) & shingles(pair[1])) / len(shingles(pair[0]) | shingles(pair[1]))
            rows += [(2 * number, pair[0], "x"), (2 * number + 1, pair[1], "x")]
    found = fingerprints(spark.createDataFrame(rows, DOCS))
    left = found.filter("doc_id % 2 = 0").select((F.col("doc_id") / 2).cast("int").alias("n"), F.col("codes").alias("a"))
    right = found.filter("doc_id % 2 = 1").select(F.floor(F.col("doc_id") / 2).cast("int").alias("n"), F.col("codes").alias("b"))
    estimates = {r.n: r.near for r in left.join(right, "n").select("n", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    errors = [abs(estimates[n] - truth[n]) for n in truth]
    assert max(errors) < 0.25 and sum(errors) / len(errors) < 0.05
    assert all(estimates[n] == 1 for n in truth if truth[n] == 1)


def test_odd_rows(spark):
    rows = fingerprints(spark.createDataFrame([(1, None, "x"), (1, " \n", "x"), (2, "a", "x"), (2, "a", "x")], DOCS)).collect()
    assert [r.fingerprint for r in rows[:2]] == ["", ""] and rows[0].codes is None
    assert rows[2].fingerprint == rows[3].fingerprint and len(rows[2].fingerprint) == 2 * BINS
    assert fingerprints(spark.createDataFrame([], DOCS)).count() == 0
