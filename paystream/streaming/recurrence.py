"""The legacy per-phone monthly figure over a stream, in whatever order its records arrive.

The figure v1 = x1, vk = (v(k-1) + xk) / k depends on the order of payments. A
payment that m others follow counts for at most 1 / m! of its amount, so a
number of payments and the latest 64 say all that a double can hold. A payment
that arrives late takes its place among those, and no earlier record is read
again.

``RecurrenceTable`` keeps the figures in a table, month by month, and merges
whole batches with joins. ``running_recurrence`` keeps them in the stream's
group state instead, at a Python call per (phone, month) of a batch, which
suits a trickle of payments.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paystream.operators.payment_metrics import FOLDED_ONE_BY_ONE
from paystream.sinks.tables import read_batches, write_batch

PLACE = ("at", "partition", "offset")
STATE = "payments long, at array<long>, partition array<long>, offset array<long>, x array<double>"


def add_payments(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new payments of a (phone, month) to its state and give its figures."""
    count, *held = state.get if state.exists else (0, [], [], [], [])
    latest = list(zip(*held))
    for batch in batches:
        count += len(batch)
        latest = heapq.nlargest(FOLDED_ONE_BY_ONE, [*latest, *zip(*(batch[c].tolist() for c in (*PLACE, "x")))])
    latest.sort()
    state.update((count, *(list(column) for column in zip(*latest))))
    value = 0.0
    for k, (*_, x) in enumerate(latest, count - len(latest) + 1):
        value = (value + x) / k
    yield pd.DataFrame({"phone": [key[0]], "month": [key[1]], "payments": [count], "recurrence": [value]})


def running_recurrence(payments: DataFrame) -> DataFrame:
    """Phone, month, payments and recurrence of every (phone, month) that a batch of the stream adds to."""
    return _places(payments).groupBy("phone", "month").applyInPandasWithState(
        add_payments, "phone string, month string, payments long, recurrence double", STATE, "update", GroupStateTimeout.NoTimeout
    )


class RecurrenceTable:
    """Payments and recurrence of every (phone, month), with the latest payments that the next batch needs.

    A batch writes a new version of the months it has payments in, made from
    their newest versions of earlier batches, so a replayed batch writes the
    same again. Older versions are left in place for the owner of the folder.
    """

    SCHEMA = (
        "phone string, payments long, latest array<struct<at: long, partition: long, offset: long, x: double>>, "
        "recurrence double, batch_id long, month string"
    )

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._versions: set[tuple[str, int]] | None = None  # once known, spares a look at the files per batch

    def read(self, spark: SparkSession, before: int | None = None, months: set[str] | None = None) -> DataFrame:
        """The newest version of every month (of ``months``, and older than batch ``before``, when given)."""
        if self._versions is None:
            written = read_batches(spark, self.path, self.SCHEMA)
            self._versions = set() if written is None else {tuple(v) for v in written.select("month", "batch_id").distinct().collect()}
        newest = {
            month: version
            for month, version in sorted(self._versions)
            if (before is None or version < before) and (months is None or month in months)
        }
        if not newest:
            return spark.range(0).select(F.from_json(F.lit("{}"), self.SCHEMA).alias("r")).select("r.*")
        folders = [f"{self.path}/batch_id={version}/month={month}" for month, version in newest.items()]
        return spark.read.schema(self.SCHEMA).option("basePath", self.path).parquet(*folders)

    def add(self, payments: DataFrame, batch_id: int) -> None:
        """Add a batch's accepted payments (phone, month, amount, timestamp and record key)."""
        spark, key = payments.sparkSession, ["phone", "month"]
        months = {r.month for r in payments.select("month").distinct().collect()}
        if not months:
            return
        latest_first = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in PLACE])
        whole = latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        added = (
            _places(payments)
            .select("*", F.row_number().over(latest_first).alias("n"), F.count(F.lit(1)).over(whole).alias("added"))
            .where(F.col("n") <= FOLDED_ONE_BY_ONE)
            .groupBy(*key)
            .agg(F.max("added").alias("added"), F.collect_list(F.struct(*PLACE, "x")).alias("new"))
        )
        both = F.coalesce(F.concat("latest", "new"), F.col("latest"), F.col("new"))
        merged = self.read(spark, batch_id, months).join(added, key, "full").select(
            *key,
            (F.coalesce("payments", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("payments"),
            F.sort_array(both).alias("latest"),
        )
        first = F.greatest(F.size("latest") - FOLDED_ONE_BY_ONE + 1, F.lit(1))
        merged = merged.withColumn("latest", F.slice("latest", first, FOLDED_ONE_BY_ONE))
        write_batch(merged.withColumn("recurrence", _folded()), self.path, batch_id, ["month"])
        self._versions |= {(month, batch_id) for month in months}


def _places(payments: DataFrame) -> DataFrame:
    """Payments with their place in the order and their amount ``x``."""
    return payments.select(
        "phone", "month", F.unix_micros("timestamp").alias("at"), "partition", "offset", F.col("amount").cast("double").alias("x")
    )


def _folded() -> Column:
    """The figure from the number of ``payments`` and the ``latest`` ones, in order."""
    start = F.struct(F.lit(0.0).alias("value"), (F.col("payments") - F.size("latest")).alias("k"))

    def fold(before: Column, payment: Column) -> Column:
        k = before["k"] + 1
        return F.struct(((before["value"] + payment["x"]) / k).alias("value"), k.alias("k"))

    return F.aggregate("latest", start, fold, lambda last: last["value"])
