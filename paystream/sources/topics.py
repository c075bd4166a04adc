"""Topics as streaming sources, and publishing records to a topic.

In production a topic is read with Spark's Kafka source
(``kafka_topic_stream``). Without a broker, a topic is a folder of Parquet
envelope files (``land_topic``): each file holds one *round*, at most
``records_per_partition`` consecutive offsets of every partition, so a file
stream with ``maxFilesPerTrigger=1`` reads exactly one round per trigger —
the per-partition rate cap the jobs need. A topic holds each offset once,
so landing keeps one row per (topic, partition, offset).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystream.operators.sizing import broadcast_if_small
from paystream.sources.logs import distinct_records, envelope, partition_extents

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# topic partitions whose first offsets are shipped to every task at most
MAX_BROADCAST_PARTITIONS = 1_000_000


def with_rounds(log: DataFrame, records_per_partition: int) -> DataFrame:
    """Every row with its ``round`` = (offset - first offset of its partition) div cap."""
    records = envelope(log)
    firsts = broadcast_if_small(
        partition_extents(records).select("topic", "partition", "first_offset"), MAX_BROADCAST_PARTITIONS
    )
    return (
        records.join(firsts, ["topic", "partition"])
        .withColumn("round", F.floor((F.col("offset") - F.col("first_offset")) / records_per_partition).cast("int"))
        .drop("first_offset")
    )


def land_topic(
    log: DataFrame,
    path: str,
    records_per_partition: int,
    rounds: tuple[int | None, int | None] = (None, None),
) -> None:
    """Write envelope records as round files under ``path``, to be read in offset order.

    ``rounds`` = (first, stop) lands only rounds first <= r < stop, so a
    topic can be landed in parts, as it grows, while a stream reads it. Land
    later rounds after earlier ones, and start the stream after the landing.
    """
    staged = with_rounds(log, records_per_partition)
    first, stop = rounds
    if first is not None:
        staged = staged.where(F.col("round") >= first)
    if stop is not None:
        staged = staged.where(F.col("round") < stop)
    # with a number of its own the shuffle isn't merged into a few large tasks, which would leave cores idle
    tasks = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        # copies of a record share its round, so they meet without another shuffle
        distinct_records(staged.repartition(tasks, "round"))
        .sortWithinPartitions("round", "partition", "offset")
        .write.mode("append")
        # hardly two records are equal, so a dictionary of them costs time for nothing
        .option("parquet.enable.dictionary#value", "false")
        .option("parquet.enable.dictionary#offset", "false")
        .partitionBy("round")
        .parquet(path)
    )
    _date_by_round(log.sparkSession, path, first or 0)


def _date_by_round(spark: SparkSession, path: str, first: int) -> None:
    """Give the files of rounds from ``first`` on modification times that rise with the round.

    A file stream reads the oldest files first, but rounds are written side
    by side. The file system has to keep the times it is given, as HDFS and
    local ones do.
    """
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.Path(f"{path}/round=*/*.parquet")
    system = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    now = time.time_ns() // 1_000_000
    for status in system.globStatus(files) or []:
        number = int(status.getPath().getParent().getName().removeprefix("round="))
        if number >= first:
            system.setTimes(status.getPath(), now + number, -1)


def longest_partition(log: DataFrame) -> int:
    """Offsets from the first to the last record of the topic partition that spans most; 0 without records."""
    span = F.max(F.col("last_offset") - F.col("first_offset") + 1)
    return partition_extents(envelope(log)).agg(F.coalesce(span, F.lit(0))).first()[0]


def topic_stream(spark: SparkSession, path: str, rounds_per_trigger: int = 1) -> DataFrame:
    """Stream a landed topic, ``rounds_per_trigger`` rounds per micro-batch, as envelopes."""
    return (
        spark.readStream.schema(T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField("round", T.IntegerType())]))
        .option("maxFilesPerTrigger", rounds_per_trigger)
        .parquet(path)
        .drop("round")
    )


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Stream topics from Kafka as envelopes (needs the Kafka connector on the classpath).

    ``max_offsets_per_trigger`` is a total over all partitions; for a cap of
    c records per partition per trigger pass c times the partition count.
    ``starting_offsets`` is ``earliest`` or the JSON position map that
    ``positions.resume_positions`` describes.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return envelope(reader.load().withColumn("value", F.col("value").cast("string")))


def publish_records(values: DataFrame, root: str, topic: str | None = None) -> None:
    """Append each row's ``value`` as one keyless record under ``root``.

    The record goes to ``topic`` when given, else to the row's ``target``
    column, so one write can feed several topics.
    """
    name = F.lit(topic) if topic is not None else F.col("target")
    values.select(
        F.lit(None).cast("string").alias("key"), F.col("value"), name.alias("topic")
    ).write.mode("append").partitionBy("topic").parquet(root)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Records published with ``publish_records``: ``topic, value``."""
    return spark.read.parquet(root).select(F.col("topic").cast("string").alias("topic"), "value")
