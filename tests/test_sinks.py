"""Key-value, landing and snapshot sinks on small made-up rows."""

import json
import os

import pytest
from paystream.sinks.landing import merge_into, read_landing
from paystream.sinks.tables import latest_values


def test_landing_merge_replaces_and_inserts(spark, tmp_path):
    schema = "topic string, partition bigint, offset bigint, v string"
    path, staging = str(tmp_path / "landing"), str(tmp_path / "staging")
    merge_into(spark.createDataFrame([("t", 0, 1, "a"), ("t", 0, 2, "b"), ("t", 1, 5, "c")], schema), path, f"{staging}/0")
    merge_into(spark.createDataFrame([("t", 0, 2, "B"), ("t", 0, 3, "d"), ("t", 0, 3, "d")], schema), path, f"{staging}/1")
    got = sorted(tuple(r) for r in read_landing(spark, path, ["topic", "partition", "offset", "v"]).collect())
    assert got == [("t", 0, 1, "a"), ("t", 0, 2, "B"), ("t", 0, 3, "d"), ("t", 1, 5, "c")]


def test_first_landing_is_written_once(spark, tmp_path):
    rows = spark.createDataFrame([("t", 0, 1, "a"), ("t", 0, 1, "a")], "topic string, partition bigint, offset bigint, v string")
    merge_into(rows, str(tmp_path / "landing"), str(tmp_path / "staging"))
    assert not (tmp_path / "staging").exists()
    assert read_landing(spark, str(tmp_path / "landing"), ["offset", "v"]).collect() == [(1, "a")]


def test_merge_into_an_unreadable_table_raises_and_leaves_it(spark, tmp_path):
    schema = "topic string, partition bigint, offset bigint, v string"
    broken = tmp_path / "landing" / "topic=t" / "partition=0" / "segment=0" / "part-0.parquet"
    broken.parent.mkdir(parents=True)
    broken.write_bytes(b"not a Parquet file")  # corrupted on purpose
    with pytest.raises(Exception):
        merge_into(spark.createDataFrame([("t", 0, 1, "a")], schema), str(tmp_path / "landing"), str(tmp_path / "staging"))
    assert broken.read_bytes() == b"not a Parquet file"


def test_latest_values_take_the_newest_batch(spark):
    changes = spark.createDataFrame(
        [("k", "f", 1.0, 0), ("k", "f", 3.0, 2), ("k", "g", 5.0, 1)], "key string, field string, value double, batch_id int"
    )
    got = sorted(tuple(r) for r in latest_values(changes, ["key", "field"]).collect())
    assert got == [("k", "f", 3.0), ("k", "g", 5.0)]
