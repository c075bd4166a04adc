"""Data-quality reports over the raw envelopes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.functions.columns import half_up_tenths, parse_wall_clock, sum_amount
from paystream.settings import RECORD_KEY
from paystream.sources.logs import distinct_records


def _fingerprint(value: Column) -> list[Column]:
    # two independent hashes and the length: 96 bits that equal values share
    return [F.xxhash64(value).alias("_h1"), F.hash(value).alias("_h2"), F.length(value).alias("_len")]


def repeated_records(logs: DataFrame) -> DataFrame:
    """Values delivered at two or more distinct (partition, offset) of a topic, with copies.

    Raw values can be large, so the first two shuffles carry a 96-bit
    fingerprint instead of the text: de-duplicate offsets, then count
    distinct offsets per fingerprint. Only records whose fingerprint occurs
    twice or more (retries are rare) are read again with their text and
    counted exactly per value, so a fingerprint collision can never merge two
    different values. A hot value is summed map-side at every step.
    """
    prints = distinct_records(logs.select(*RECORD_KEY, *_fingerprint(F.col("value"))))
    keys = ["topic", "_h1", "_h2", "_len"]
    candidates = prints.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).drop("_n")
    matched = logs.select(*RECORD_KEY, "value", *_fingerprint(F.col("value"))).join(candidates, keys, "left_semi")
    return (
        distinct_records(matched.select(*RECORD_KEY, "value"))
        .groupBy("topic", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


LAG_BANDS = (
    ("under_1m", 60),
    ("1m_1h", 3_600),
    ("1h_1d", 86_400),
)


def _band(lag_micros: Column) -> Column:
    expr = None
    for name, upper_seconds in LAG_BANDS:
        cond = lag_micros < F.lit(upper_seconds * 1_000_000)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("over_1d"))


def lateness_profile(timed: DataFrame) -> DataFrame:
    """Records and largest lag per (topic, lag band).

    ``timed`` holds one row per record with ``topic``, broker ``timestamp``
    and parsed ``event_time``. Lag is broker time minus event time; bands are
    under 1 minute (negative included), up to an hour, up to a day, and more.
    """
    lag = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))
    return (
        timed.where(F.col("event_time").isNotNull())
        .select("topic", lag.alias("lag"))
        .groupBy("topic", _band(F.col("lag")).alias("band"))
        .agg(F.count(F.lit(1)).alias("records"), F.max("lag").alias("_max"))
        .select(
            "topic",
            "band",
            "records",
            F.floor(F.col("_max") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
        )
    )


def recharge_event_time(facts: DataFrame) -> DataFrame:
    """Recharge records with event time from the first 14 characters of the request id."""
    return facts.select(
        "topic", "timestamp", parse_wall_clock(F.col("request_id"), "yyyyMMddHHmmss", 14).alias("event_time")
    )


def payment_event_time(payments: DataFrame) -> DataFrame:
    """Payments with event time from the first 19 characters of the date text."""
    return payments.select(
        "topic", "timestamp", parse_wall_clock(F.col("date_text"), "yyyy-MM-dd HH:mm:ss", 19).alias("event_time")
    )


def ingest_reconciliation(checked: list[DataFrame]) -> DataFrame:
    """Per topic: distinct records, accepted, rejected and repeated offset rows.

    Each input is a checked envelope table (every raw row with ``reason``).
    One shuffle on the record key counts copies; the per-topic totals are
    then summed map-side.
    """
    rows = reduce(
        DataFrame.unionByName,
        [c.select(*RECORD_KEY, F.col("reason").isNull().alias("ok")) for c in checked],
    )
    per_record = rows.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("rows"), F.bool_and("ok").alias("ok"))
    return per_record.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("ok").cast("bigint").alias("accepted"),
        F.count_if(~F.col("ok")).cast("bigint").alias("rejected"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("repeated_offsets"),
    )


def retry_share(orders: DataFrame, repeated: DataFrame) -> DataFrame:
    """Orders and retried orders per (province, hour), with the retried percentage.

    ``orders`` holds one row per recharge order with ``topic, value,
    province, hour``; ``repeated`` is ``repeated_records`` output. An order
    is retried when its exact value was delivered at two or more offsets of
    its topic. Raw values can be large, so the join is left to adaptive
    execution, which knows their real size.
    """
    flagged = repeated.select("topic", "value", F.lit(True).alias("_retried"))
    joined = orders.join(flagged, ["topic", "value"], "left")
    counts = joined.groupBy("province", "hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.coalesce(F.col("_retried"), F.lit(False))).cast("bigint").alias("retried_orders"),
    )
    return counts.withColumn("retry_pct", half_up_tenths(F.col("retried_orders"), F.col("orders"), 100))


def daily_close_restatement(records: DataFrame) -> DataFrame:
    """Per topic and day, what was known when the day closed and what arrived late.

    Rows need ``topic, day, amount`` and the broker ``timestamp``. A record is
    late when the broker got it at or after the midnight that ends its day.
    """
    late = F.col("timestamp") >= F.date_add("day", 1).cast("timestamp")
    return records.groupBy("topic", "day").agg(
        F.count_if(~late).cast("bigint").alias("closed_records"),
        sum_amount(F.when(~late, F.col("amount"))).alias("closed_amount"),
        F.count_if(late).cast("bigint").alias("late_records"),
        sum_amount(F.when(late, F.col("amount"))).alias("late_amount"),
        F.max("timestamp").alias("settled_at"),
    )
