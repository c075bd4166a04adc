"""Recharge notifications: parse, quarantine, classify and bucket by time.

A recharge notification is one JSON object. It is accepted when it has a
``serviceName``, a ``requestId`` whose first twelve characters are a valid
``yyyyMMddHHmm`` minute and, for a recharge order (``serviceName`` exactly
``reChargeNotifyReq``), a result code, a province code and, on success, a
numeric fee. Everything else goes to the rejects table with the first
failing check as reason.

``checked_recharge`` parses once; the accepted table, the rejects and the
classified facts all derive from it, so one scan feeds every metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.functions.columns import (
    AMOUNT,
    is_json_object,
    json_text_fields,
    parse_wall_clock,
    parsed_once,
)
from paystream.operators.sizing import require_no_rejects
from paystream.settings import RECHARGE_SERVICE, RECORD_KEY, SUCCESS_CODE
from paystream.sources.logs import distinct_records

FIELDS = (
    "serviceName",
    "bussinessRst",
    "provinceCode",
    "requestId",
    "receiveNotifyTime",
)

RECORD_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "service",
    "result_code",
    "fee",
    "province_code",
    "request_id",
    "notify_time",
)


def _is(col: Column, text: str) -> Column:
    return F.coalesce(col == F.lit(text), F.lit(False))


def checked_recharge(
    log: DataFrame, service: str = RECHARGE_SERVICE, success_code: str = SUCCESS_CODE
) -> DataFrame:
    """Every envelope row with its typed fields, ``minute`` and ``reason`` (null if accepted).

    Copies of a record are not removed here; callers project and then call
    ``distinct_records``.
    """
    parsed = log.select(
        "topic", "partition", "offset", "value", "timestamp",
        parsed_once(json_text_fields(F.col("value"), FIELDS, amounts=["chargefee"])).alias("j"),
    )
    j = F.col("j")
    typed = parsed.select(
        "topic", "partition", "offset", "value", "timestamp",
        is_json_object(j).alias("is_object"),
        j["serviceName"].alias("service"),
        j["bussinessRst"].alias("result_code"),
        j["chargefee"].alias("fee"),
        j["provinceCode"].alias("province_code"),
        j["requestId"].alias("request_id"),
        j["receiveNotifyTime"].alias("notify_time"),
        parse_wall_clock(j["requestId"], "yyyyMMddHHmm", 12).alias("minute"),
    )
    is_order = _is(F.col("service"), service)
    reason = (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("service").isNull(), F.lit("no_service"))
        .when(F.col("minute").isNull(), F.lit("bad_request_id"))
        .when(is_order & F.col("result_code").isNull(), F.lit("no_result"))
        .when(is_order & F.col("province_code").isNull(), F.lit("no_province"))
        .when(is_order & _is(F.col("result_code"), success_code) & F.col("fee").isNull(), F.lit("bad_fee"))
    )
    return typed.withColumn("reason", reason).drop("is_object")


def recharge_records(log: DataFrame, strict: bool = False, **codes: str) -> DataFrame:
    """Accepted records, one row per (topic, partition, offset).

    With ``strict`` any unreadable record raises instead of being quarantined.
    """
    checked = checked_recharge(log, **codes)
    if strict:
        require_no_rejects(checked, "recharge")
    return distinct_records(checked.where(F.col("reason").isNull()).select(*RECORD_COLUMNS))


def recharge_rejects(log: DataFrame, **codes: str) -> DataFrame:
    """Rejected records with the raw value and the first failing check."""
    checked = checked_recharge(log, **codes)
    return distinct_records(
        checked.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "value", "reason")
    )


def classify(
    accepted: DataFrame, service: str = RECHARGE_SERVICE, success_code: str = SUCCESS_CODE
) -> DataFrame:
    """Add ``is_order, is_success, is_failed, paid`` and keep the province only on orders.

    Comparisons are exact: case and spaces matter. ``paid`` is the fee of a
    successful order and 0.00 otherwise.
    """
    is_order = _is(F.col("service"), service)
    is_success = is_order & _is(F.col("result_code"), success_code)
    return accepted.withColumns(
        {
            "is_order": is_order,
            "is_success": is_success,
            "is_failed": is_order & ~is_success,
            "paid": F.when(is_success, F.col("fee")).otherwise(F.lit(0)).cast(AMOUNT),
            "province_code": F.when(is_order, F.col("province_code")),
        }
    )


def with_time_buckets(df: DataFrame) -> DataFrame:
    """Add ``hour`` and ``day`` to rows that carry ``minute`` (UTC wall clock)."""
    return df.withColumns(
        {"hour": F.date_trunc("hour", F.col("minute")), "day": F.to_date(F.col("minute"))}
    )


def recharge_facts(
    log: DataFrame, columns: Sequence[str] | None = None, dedupe: bool = True, **codes: str
) -> DataFrame:
    """Classified, time-bucketed accepted records, one row per record.

    Columns: the record key, ``service, result_code, fee, province_code,
    request_id, notify_time, is_order, is_success, is_failed, paid, minute,
    hour, day`` and the broker ``timestamp``; with ``columns``, the key and
    those alone. Name the columns a metric needs, since every column given
    here travels through the de-duplicating shuffle. A topic stream already
    delivers each offset once, so streams pass ``dedupe=False`` and keep no
    de-duplication state.
    """
    return facts_from_checked(checked_recharge(log, **codes), columns, dedupe, **codes)


def facts_from_checked(
    checked: DataFrame, columns: Sequence[str] | None = None, dedupe: bool = True, **codes: str
) -> DataFrame:
    """``recharge_facts`` from rows already parsed by ``checked_recharge``."""
    accepted = checked.where(F.col("reason").isNull())
    facts = with_time_buckets(classify(accepted, **codes)).drop("value", "reason")
    if columns is not None:
        facts = facts.select(*RECORD_KEY, *columns)
    return distinct_records(facts) if dedupe else facts


def time_buckets(facts: DataFrame) -> DataFrame:
    """Minute, hour and day of each accepted record."""
    return facts.select(*RECORD_KEY, "minute", "hour", "day")


def province_present(facts: DataFrame) -> DataFrame:
    """Recharge orders with a non-empty province code (codes are not trimmed; other records have none)."""
    return facts.where(F.col("province_code") != F.lit(""))
