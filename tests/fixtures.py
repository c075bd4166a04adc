"""Small envelope tables built inside the tests. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

BASE = dt.datetime(2026, 1, 5, 8, 0, 0, tzinfo=dt.timezone.utc)


def envelopes(spark: SparkSession, topic: str, values: list[str], partitions: int = 1) -> DataFrame:
    """One envelope per value: offsets 0.. per partition, round-robin, a second apart."""
    rows = []
    for i, v in enumerate(values):
        p = i % partitions
        rows.append((v, topic, p, i // partitions, BASE + dt.timedelta(seconds=i)))
    return spark.createDataFrame(
        rows, "value string, topic string, partition bigint, offset bigint, timestamp timestamp"
    )


def lines(spark: SparkSession, texts: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_no bigint, line string")


class FileHashClient:
    """A made-up stand-in for a hash store client: appends each HSET to a file."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def hset(self, key, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps({"key": key, "mapping": mapping}) + "\n")
