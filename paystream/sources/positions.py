"""Read positions: the saved-position store and where consumers resume.

The store is a key-value hash dump: ``hash_key`` is ``offsets:<group>``,
``field`` is ``<topic>-<partition>`` (the topic may itself contain ``-``)
and ``value`` the next offset to read.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.columns import INTEGER_PATTERN
from paystream.settings import SAVED_POSITION_PREFIX
from paystream.sources.logs import partition_extents


def saved_positions(store: DataFrame, prefix: str = SAVED_POSITION_PREFIX) -> DataFrame:
    """``group_id, topic, partition, next_offset`` from the store.

    The field splits at its last ``-``. Entries with another key prefix, no
    ``-``, a non-integer partition or a non-integer value are dropped.
    """
    field_pattern = r"^(.*)-([0-9]+)\z"
    parsed = store.select(
        F.col("hash_key").startswith(prefix).alias("ours"),
        F.substring(F.col("hash_key"), len(prefix) + 1, 1 << 30).alias("group_id"),
        F.col("field").rlike(field_pattern).alias("field_ok"),
        F.regexp_extract("field", field_pattern, 1).alias("topic"),
        F.regexp_extract("field", field_pattern, 2).try_cast("bigint").alias("partition"),
        F.when(F.col("value").rlike(INTEGER_PATTERN), F.col("value").try_cast("bigint")).alias(
            "next_offset"
        ),
    )
    return parsed.where(
        F.col("ours")
        & F.col("field_ok")
        & F.col("partition").isNotNull()
        & F.col("next_offset").isNotNull()
    ).select("group_id", "topic", "partition", "next_offset")


def consumption_progress(logs: DataFrame) -> DataFrame:
    """Next offset to read per (topic, partition) that has records: highest + 1."""
    return partition_extents(logs).select(
        "topic", "partition", (F.col("last_offset") + 1).alias("next_offset")
    )


def resume_positions(saved: DataFrame, logs: DataFrame) -> DataFrame:
    """Start offset per group, topic and partition on restart.

    A group reads every topic that appears among its saved entries, on every
    partition of that topic that has records, including partitions added
    after the last save. The start is the saved position when there is one
    (origin ``saved``), else the lowest offset present (origin ``earliest``).
    """
    extents = partition_extents(logs)
    group_topics = saved.select("group_id", "topic").distinct()
    return (
        group_topics.join(extents, "topic")
        .join(saved, ["group_id", "topic", "partition"], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            F.coalesce("next_offset", "first_offset").alias("start_offset"),
            F.when(F.col("next_offset").isNotNull(), F.lit("saved"))
            .otherwise(F.lit("earliest"))
            .alias("origin"),
            (F.col("last_offset") + 1).alias("end_offset"),
        )
    )


def start_offsets(saved: DataFrame, log: DataFrame, group: str) -> DataFrame:
    """``topic, partition, start_offset`` of every partition of one log for ``group``.

    The saved position, or the earliest offset of a partition never saved.
    """
    ours = saved.where(F.col("group_id") == group).select("topic", "partition", "next_offset")
    return partition_extents(log).join(ours, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce("next_offset", "first_offset").alias("start_offset")
    )


def consumer_lag(saved: DataFrame, logs: DataFrame) -> DataFrame:
    """Records still unread per group and partition: end offset minus start, at least 0."""
    return resume_positions(saved, logs).select(
        "group_id",
        "topic",
        "partition",
        "start_offset",
        "end_offset",
        F.greatest(F.col("end_offset") - F.col("start_offset"), F.lit(0)).alias("lag"),
    )


def starting_offsets_json(resume: DataFrame, group: str, max_partitions: int = 100_000) -> str:
    """Kafka ``startingOffsets`` JSON for ``group`` from ``resume_positions`` rows.

    ``{"topic": {"0": 123, ...}}``, one entry per partition the group
    resumes, so a new query starts where the saved positions say and reads
    never-saved partitions from their earliest offset. The map has one entry
    per topic partition, a bounded set; more than ``max_partitions`` raises.
    """
    rows = (
        resume.where(F.col("group_id") == group)
        .select("topic", "partition", "start_offset")
        .limit(max_partitions + 1)
        .collect()
    )
    if len(rows) > max_partitions:
        raise ValueError(f"more than {max_partitions} partitions to resume for {group}")
    offsets: dict[str, dict[str, int]] = {}
    for r in rows:
        offsets.setdefault(r.topic, {})[str(r.partition)] = int(r.start_offset)
    return json.dumps(offsets, sort_keys=True)
