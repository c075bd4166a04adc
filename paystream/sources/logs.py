"""Envelope tables: one raw topic record per row.

An envelope carries ``value`` (the raw record text), ``topic``,
``partition``, ``offset`` and the broker ``timestamp``. A record is
identified by (topic, partition, offset); rows equal in that key are copies
of one record (an export replayed twice) and count once. Equal values at
different offsets are different records (a producer retry) and all count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.session import read_table
from paystream.settings import RECORD_KEY

LOG_TABLES = ("recharge_log", "order_log", "payment_log")


def envelope(df: DataFrame) -> DataFrame:
    """Normalise an envelope to ``topic, partition bigint, offset bigint, value, timestamp``."""
    return df.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("bigint").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed topic table as envelopes."""
    return envelope(read_table(spark, data_dir, name))


def read_all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three landed topics as one envelope table."""
    return reduce(DataFrame.unionByName, [read_log(spark, data_dir, n) for n in LOG_TABLES])


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset).

    Rows equal in the record key are copies, equal in every column, and all
    derived columns are functions of the row, so a plain ``distinct`` over
    the projected columns keeps exactly one row per key. It plans as a hash
    aggregate with map-side combine (``dropDuplicates`` would aggregate
    ``first()`` of string columns, which forces a sort). Callers project the
    columns they need first, so the shuffle carries compact typed columns
    rather than whole raw values.
    """
    missing = [c for c in RECORD_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"records need the key columns {missing}")
    return df.distinct()


def partition_extents(logs: DataFrame) -> DataFrame:
    """Lowest and highest offset per (topic, partition) that has records.

    A plain aggregate with map-side combine: copies of an offset do not
    change a min or max, so no de-duplication is needed.
    """
    return logs.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
