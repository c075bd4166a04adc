"""Rebuild all metric tables from the retained logs and publish them together.

The tables are written beside the published ones, checked against each other,
and only then named as the current version, by a file of one row. So readers
see either all old tables or all new ones, and a failed check publishes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions.columns import sum_amount
from paystream.operators import order_metrics as om
from paystream.operators import payment_metrics as pm
from paystream.operators import recharge_metrics as rm
from paystream.operators.orders import checked_orders, geolocate, with_ip_number
from paystream.operators.payments import checked_payments
from paystream.operators.recharge import checked_recharge, facts_from_checked
from paystream.plans.batch import Tables
from paystream.session import run_dir
from paystream.settings import RECORD_KEY
from paystream.sinks.tables import read_batches, write_batch
from paystream.sources.logs import distinct_records

# the column of a metric table that counts records, and the one that sums money: the first it has
RECORD_COUNTS = ("orders", "record_count", "failed_orders", "successes", "payments")
AMOUNTS = ("amount", "revenue", "total")


class BrokenLaw(ValueError):
    """Raised when rebuilt tables contradict each other."""


def _typed(checked: DataFrame, folder: str, name: str) -> DataFrame:
    """Accepted records of a log, parsed and written once; rejected ones go to ``rejects`` with their value."""
    raw = F.when(F.col("reason").isNotNull(), F.col("value"))
    distinct_records(checked.withColumn("value", raw)).write.parquet(f"{folder}/records/{name}")
    records = checked.sparkSession.read.parquet(f"{folder}/records/{name}")
    records.where("reason IS NOT NULL").select(*RECORD_KEY, "value", "reason").write.parquet(f"{folder}/rejects/{name}")
    return records.where("reason IS NULL")


def metric_tables(t: Tables, folder: str) -> dict[str, DataFrame]:
    """The ten metrics over the whole logs, by name. Conflicting IP ranges raise."""
    facts = facts_from_checked(_typed(checked_recharge(t.recharge), folder, "recharge"), dedupe=False)
    located = _typed(geolocate(with_ip_number(checked_orders(t.orders)), t.ranges), folder, "orders")
    payments = _typed(checked_payments(t.payments), folder, "payments")
    dictionary = rm.prepare_dictionary(t.dictionary)
    return {
        "recharge_totals": rm.recharge_totals(facts),
        "volume_per_minute": rm.volume_per_minute(facts),
        "province_hourly_failures": rm.province_hourly_failures(facts, dictionary),
        "province_order_stats": rm.with_failed_ratio(rm.province_order_counts(facts, dictionary)),
        "hourly_flow": rm.hourly_flow(facts),
        "revenue_total": om.revenue_total(located),
        "revenue_by_category": om.revenue_by_category(located),
        "revenue_by_province": om.revenue_by_province(located),
        "daily_payments": pm.daily_payments(payments),
        "monthly_phone_average": pm.monthly_phone_average(payments),
    }


def manifest(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: its rows, the records they count and the money they sum."""

    def described(name: str, table: DataFrame) -> DataFrame:
        counted = next(c for c in RECORD_COUNTS if c in table.columns)
        money = next((c for c in AMOUNTS if c in table.columns), None)
        return table.agg(
            F.lit(name).alias("metric"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(counted), F.lit(0)).cast("bigint").alias("records"),
            (sum_amount(money) if money else F.lit(None).cast("decimal(38,2)")).alias("amount"),
        )

    return reduce(DataFrame.unionByName, (described(name, table) for name, table in tables.items()))


def broken_laws(tables: dict[str, DataFrame]) -> list[str]:
    """What the tables contradict each other in; nothing if they belong together."""
    found = {row["metric"]: (row["records"], row["amount"]) for row in manifest(tables).collect()}
    per_minute = tables["volume_per_minute"].agg(F.coalesce(F.sum("order_count"), F.lit(0))).first()[0]
    totals = tables["recharge_totals"].select("orders", "successes", "amount").first()
    laws = {
        "orders per minute add up to all orders": per_minute == totals["orders"],
        "the hourly flow adds up to all successful orders": found["hourly_flow"] == (totals["successes"], totals["amount"]),
        "revenue by category adds up to all revenue": found["revenue_by_category"] == found["revenue_total"],
        "revenue by province adds up to all revenue": found["revenue_by_province"] == found["revenue_total"],
        "payments per day and per phone have equal sums": found["daily_payments"] == found["monthly_phone_average"],
    }
    return [law for law, holds in laws.items() if not holds]


def published_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of the current version under ``path``, by name; none before the first."""
    versions = read_batches(spark, f"{path}/published")
    if versions is None:
        return {}
    current = versions.orderBy(F.desc("batch_id")).first()
    return {name: spark.read.parquet(f"{path}/{current['version']}/{name}") for name in current["tables"]}


def rebuild_metrics(t: Tables, path: str) -> None:
    """Write a new version of all metric tables under ``path`` and make it the current one.

    Raises ``BrokenLaw``, and leaves the current version as it is, if the new
    tables contradict each other. Older versions stay for their owner to remove.
    """
    spark, version = t.spark, uuid.uuid4().hex
    folder = f"{path}/{version}"
    tables = {}
    for name, table in metric_tables(t, folder).items():
        table.write.parquet(f"{folder}/{name}")
        tables[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
    broken = broken_laws(tables)
    if broken:
        raise BrokenLaw(f"nothing is published, as this doesn't hold: {'; '.join(broken)}")
    versions = read_batches(spark, f"{path}/published")
    number = 0 if versions is None else versions.agg(F.max("batch_id")).first()[0] + 1
    row = spark.createDataFrame([(version, list(tables))], "version string, tables array<string>")
    write_batch(row.coalesce(1), f"{path}/published", number)


def metrics_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the ten metric tables; what was published, one row per table."""
    path = run_dir(spark, "metrics_rebuild")
    rebuild_metrics(Tables(spark, data_dir), path)
    return manifest(published_tables(spark, path))
