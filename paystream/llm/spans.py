"""Spans found in texts: an array of (kind, start, end, by_rule), in code points with the end exclusive."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.utf8 import slices

SPANS = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
SPAN_TYPE = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_()),
]))

Span = tuple[int, int, str]


def covered(spans: Sequence[Span]) -> tuple[list[int], list[int]]:
    """The stretches that the spans cover, as rising starts and ends."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end, _ in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def with_added(by_rule: Sequence[Span], added: Sequence[Span], kinds: Sequence[str]) -> list[dict]:
    """All rule spans and those added ones that touch none, by start and then kind as listed."""
    starts, ends = covered(by_rule)
    free = [s for s in added if bisect_right(ends, s[0]) == bisect_left(starts, s[1])]
    spans = [(*span, True) for span in by_rule] + [(*span, False) for span in free]
    spans.sort(key=lambda s: (s[0], kinds.index(s[2]), not s[3]))
    return [{"kind": kind, "start": start, "end": end, "by_rule": rule} for start, end, kind, rule in spans]


def find_spans(docs: DataFrame, key: str, text: str, find: Callable[[list[str]], list[list[dict]]]) -> DataFrame:
    """Per document: key and `spans`, as `find` gives them for the texts of a batch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = find([body or "" for body in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_pydict({key: batch.column(0), "spans": pa.array(found, SPAN_TYPE)})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, spans {SPANS}")


def sample_texts(docs: DataFrame, text: str, rows: int, length: int) -> list[str]:
    """Middle parts, at most `length` long, of about `rows` random texts; copies of a text count once."""
    bodies = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("hash")).filter("length(text) > 0")
    share = min(1.0, rows / max(bodies.select("hash").distinct().count(), 1))
    part = F.substring("text", F.greatest(F.lit(1), ((F.length("text") - length) / 2).cast("int")), F.lit(length))
    chosen = bodies.filter(F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000)
    return sorted(row["part"] for row in chosen.select("hash", part.alias("part")).dropDuplicates(["hash"]).collect())


def count_of(kind: str) -> Column:
    """Number of spans of a kind that the rules found."""
    return F.size(F.filter("spans", lambda s: s["by_rule"] & (s["kind"] == kind))).cast("long")


def listed(by_rule_only: bool = False) -> Column:
    """The spans as text: kind:start:end, comma-joined."""
    spans = F.filter("spans", lambda s: s["by_rule"]) if by_rule_only else F.col("spans")
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
