"""Typed landing tables merged on the record key.

A landing table is partitioned by topic, partition and offset segment. A
load merges its rows into the segments it touches: existing keys are
replaced, new keys inserted, other segments are left alone. A reload or a
replay therefore never adds duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.settings import RECORD_KEY
from paystream.sinks.tables import merge_into_partitions, read_batches

# offsets per landing segment; a segment is the unit a merge rewrites
SEGMENT_OFFSETS = 1_000_000
PARTITION_COLUMNS = ("topic", "partition", "segment")


def merge_into(rows: DataFrame, path: str, staging: str) -> None:
    """Merge typed rows keyed by (topic, partition, offset) into the landing table at ``path``.

    ``staging`` is a new folder for this load's merged segments.
    """
    keyed = rows.dropDuplicates(list(RECORD_KEY)).withColumn(
        "segment", F.floor(F.col("offset") / SEGMENT_OFFSETS).cast("bigint")
    )
    merge_into_partitions(keyed, path, staging, PARTITION_COLUMNS, RECORD_KEY)


def read_landing(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    df = read_batches(spark, path)
    if df is None:
        return None
    return df.withColumn("partition", F.col("partition").cast("bigint")).select(*columns)
