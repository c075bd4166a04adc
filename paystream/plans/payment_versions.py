"""Monthly payment figures in a versioned table, one version per day of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators.payment_metrics import monthly_phone_average
from paystream.operators.payments import payment_records, payment_rejects
from paystream.plans.batch import Tables
from paystream.session import run_dir
from paystream.sinks.versions import VersionedTable

ENTRIES_PER_BUCKET = 1_000_000
VERSIONS_KEPT = 7


def payment_figures(path: str, buckets: int = 1) -> VersionedTable:
    """The table of payments and total per (phone, month); each month has so many buckets.

    Payments arrive soon after they are made, so a load rewrites the buckets of
    a month or two and leaves earlier months alone.
    """
    bucket = F.concat_ws("-", "month", F.pmod(F.xxhash64("phone"), F.lit(buckets)))
    return VersionedTable(path, "phone string, month string", "payments bigint, total decimal(38,2)", bucket)


def load_by_day(log: DataFrame, work: str) -> VersionedTable:
    """Load a payment log day by day of its broker timestamp; rejected records go to ``<work>/rejects``."""
    spark = log.sparkSession
    payment_rejects(log).write.parquet(f"{work}/rejects")
    payments = payment_records(log, columns=["phone", "month", "amount", "timestamp"])
    arrived = payments.withColumn("arrived", F.date_format("timestamp", "yyyy-MM-dd"))
    figures = monthly_phone_average(arrived, "arrived").drop("mean")
    figures.write.parquet(f"{work}/figures")
    figures = spark.read.schema(figures.schema).parquet(f"{work}/figures")
    buckets = 1 + figures.count() // ENTRIES_PER_BUCKET
    spread = figures.repartition("arrived", F.pmod(F.xxhash64("phone"), F.lit(buckets)))
    spread.write.partitionBy("arrived").parquet(f"{work}/days")
    table = payment_figures(f"{work}/table", buckets)
    for day in sorted(row.arrived for row in figures.select("arrived").distinct().collect()):
        table.load(spark.read.schema(figures.drop("arrived").schema).parquet(f"{work}/days/arrived={day}"), day)
    return table


def payment_store_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which monthly figures each day's payments changed, and to what; the last week's versions stay readable."""
    table = load_by_day(Tables(spark, data_dir).payments, run_dir(spark, "payment_versions"))
    kept = table.kept(spark)[-VERSIONS_KEPT:]
    if kept:
        table.remove_before(spark, kept[0])
    return table.changes(spark).select(
        F.col("version").cast("date").alias("version"), "phone", "month", "payments", "total",
        (F.col("total").cast("double") / F.col("payments")).alias("mean"),
    )
