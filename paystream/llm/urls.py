"""URL filter: explicit host and path rules, and a character language-model ratio for the rest.

Two smoothed variable-order Markov models learn the URLs that the rules accept
and reject. A URL that no rule fits is judged by the difference of its
log-likelihoods per character against a calibrated threshold.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.utf8 import LOWER, Texts, chunks, texts_of

ALLOW, BLOCK = "allow", "block"
ORDERS = 5  # contexts of 0 to 4 characters
BUCKET_BITS = 15
BACKOFF = 2.0  # weight of the shorter context's estimate, in characters
CALIBRATION_FOLDS = 5
STEP = 0.01  # width of the bins in which the threshold is searched

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and its subdomains where the URL's path starts with the rule's."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.endswith("host", F.lit("." + self.host))
        return host & F.startswith("path", F.lit(self.path))


RULES = (
    UrlRule("org", "/", ALLOW),
    UrlRule("example.org", "/es/", BLOCK),
    UrlRule("example.org", "/en/1", BLOCK),
    UrlRule("com", "/fr/", ALLOW),
    UrlRule("com", "/de/", BLOCK),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty for a null or one without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def apply_rules(rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits `host` and `path`; null where none does."""
    ranked = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    name = verdict = F.lit(None).cast("string")
    for rule in reversed(ranked):
        name = F.when(rule.fits(), F.lit(rule.name)).otherwise(name)
        verdict = F.when(rule.fits(), F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def context_buckets(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per order: bucket of each character with its context, and of the context alone.

    Contexts reach back to the beginning of their own text.
    """
    data = LOWER[texts.data].astype(np.uint64) + np.uint64(1)
    reach = np.arange(len(data)) - np.repeat(texts.offsets[:-1], np.diff(texts.offsets))
    context = np.zeros(len(data), np.uint64)
    shift = np.uint64(64 - BUCKET_BITS)
    for order in range(ORDERS):
        if order:
            earlier = np.zeros(len(data), np.uint64)
            earlier[order:] = data[:-order] if order < len(data) else earlier[order:]
            context = context * np.uint64(257) + np.where(reach >= order, earlier, np.uint64(0))
        salted = (context + np.uint64(order + 1)) * _SPREAD
        yield ((salted ^ data) * _SPREAD) >> shift, (salted * _SPREAD) >> shift


def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Per verdict of a task: how often each bucket occurs, for characters and contexts of every order."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        verdicts = np.array(batch.column(0).to_pylist(), object)
        for verdict in set(verdicts):
            total = totals.setdefault(verdict, np.zeros((2 * ORDERS, 1 << BUCKET_BITS), np.int64))
            for _, _, texts in chunks(texts_of(batch.column(1).filter(pa.array(verdicts == verdict)))):
                for order, pair in enumerate(context_buckets(texts)):
                    for kind, buckets in enumerate(pair):
                        total[2 * order + kind] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
    for verdict, total in totals.items():
        table, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_pydict(
            {"verdict": pa.array([verdict] * len(table)), "slot": table * (1 << BUCKET_BITS) + bucket, "n": total[table, bucket]}
        )


def log_ratio(texts: Texts, models: dict[str, np.ndarray]) -> np.ndarray:
    """Mean over a text's characters of log P(accepted) - log P(rejected); 0 for an empty text."""
    estimates = {verdict: np.full(len(texts.data), 1 / 256) for verdict in models}
    for order, (characters, contexts) in enumerate(context_buckets(texts)):
        for verdict, counts in models.items():
            seen = counts[2 * order][characters]
            total = np.maximum(counts[2 * order + 1][contexts], seen)
            estimates[verdict] = (seen + BACKOFF * estimates[verdict]) / (total + BACKOFF)
    sums = np.concatenate([[0.0], np.cumsum(np.log(estimates[ALLOW]) - np.log(estimates[BLOCK]))])
    return np.diff(sums[texts.offsets]) / np.maximum(np.diff(texts.offsets), 1)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """Per page: key, host, path, rule, verdict, and the models' `log_ratio`.

    The models count every URL that a rule judges, but for a fifth that sets
    the threshold. A null or unreadable URL has an empty host and is scored
    like any other text (a null: 0). Without URLs on both sides of the rules
    the threshold is 0 and nothing more is rejected. Repeated rows give
    repeated results.
    """
    host, path = split_url(F.col(url))
    named = pages.select(F.col(key), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = apply_rules(rules)
    named = named.withColumns({"rule": rule, "ruled": verdict})
    part = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS))
    judged = named.filter(F.col("ruled").isNotNull())

    models = {side: np.zeros((2 * ORDERS) << BUCKET_BITS) for side in (ALLOW, BLOCK)}
    counted = judged.filter(part > 0).select("ruled", "url").mapInArrow(count_contexts, "verdict string, slot long, n long")
    for row in counted.groupBy("verdict", "slot").agg(F.sum("n").alias("n")).toLocalIterator():
        models[row["verdict"]][row["slot"]] = row["n"]
    shared = pages.sparkSession.sparkContext.broadcast(
        {side: counts.reshape(2 * ORDERS, 1 << BUCKET_BITS) for side, counts in models.items()}
    )

    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        texts = texts_of(pa.array(urls, pa.string()))
        parts = [log_ratio(part, shared.value) for _, _, part in chunks(texts)]
        return pd.Series(np.concatenate(parts or [np.empty(0)]))

    bins = F.floor(score("url") / STEP).alias("bin")
    held_out = judged.filter(part == 0).select("ruled", bins).groupBy("ruled", "bin").count().toPandas()
    threshold = best_threshold(held_out)
    ratio = F.col("log_ratio")
    return named.withColumn("log_ratio", score("url")).select(
        key, "host", "path", "rule",
        F.coalesce("ruled", F.when(ratio < threshold, BLOCK).otherwise(ALLOW)).alias("verdict"),
        "log_ratio",
    )


def best_threshold(counts: pd.DataFrame) -> float:
    """The value with the highest mean share of right verdicts on both sides, nearest to 0 among equals."""
    table = counts.pivot_table(index="bin", columns="ruled", values="count", aggfunc="sum", fill_value=0)
    if not {ALLOW, BLOCK} <= set(table.columns):
        return 0.0 if ALLOW in table.columns else -np.inf
    shares = table / table.sum()
    right = shares[BLOCK].cumsum() + 1 - shares[ALLOW].cumsum()
    bins = np.append(table.index, max(table.index[-1] + 1, 0))
    best = np.flatnonzero(right >= right.max() - 1e-12)
    # any value from above this bin to below the next one judges the same
    return float(min(np.clip(0, bins[best] + 1, bins[best + 1]), key=abs)) * STEP
