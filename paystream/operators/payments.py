"""Payment records: parse and quarantine JSON ``{date, phoneNum, money}``.

A payment is accepted when the value is a JSON object whose ``date`` starts
with a valid ``yyyy-MM-dd`` day, whose ``phoneNum`` is present and not null,
and whose ``money`` is a decimal number (a JSON number or a string holding
one). The phone is kept as exact text: a leading space makes another phone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.columns import is_json_object, json_text_fields, parse_day, parsed_once
from paystream.operators.sizing import require_no_rejects
from paystream.settings import RECORD_KEY
from paystream.sources.logs import distinct_records

FIELDS = ("date", "phoneNum")
RECORD_COLUMNS = ("topic", "partition", "offset", "phone", "date_text", "day", "month", "amount")


def checked_payments(log: DataFrame, day_pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Every envelope row with the typed payment fields and ``reason`` (null if accepted).

    ``day_pattern`` reads the day from the start of ``date`` (ten characters).
    """
    parsed = log.select(
        "topic", "partition", "offset", "value", "timestamp",
        parsed_once(json_text_fields(F.col("value"), FIELDS, amounts=["money"])).alias("j"),
    )
    j = F.col("j")
    typed = parsed.select(
        "topic", "partition", "offset", "value", "timestamp",
        is_json_object(j).alias("is_object"),
        j["phoneNum"].alias("phone"),
        j["date"].alias("date_text"),
        parse_day(j["date"], day_pattern).alias("day"),
        F.substring(j["date"], 1, 7).alias("month"),
        j["money"].alias("amount"),
    )
    reason = (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("day").isNull(), F.lit("bad_date"))
        .when(F.col("phone").isNull(), F.lit("no_phone"))
        .when(F.col("amount").isNull(), F.lit("bad_money"))
    )
    return typed.withColumn("reason", reason).drop("is_object")


def payment_records(
    log: DataFrame,
    with_timestamp: bool = False,
    dedupe: bool = True,
    strict: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Accepted payments, one row per (topic, partition, offset).

    ``with_timestamp`` keeps the broker timestamp for arrival-order work;
    with ``strict`` any unreadable record raises instead of being quarantined.
    With ``columns`` the rows hold the record key and those alone, which spares
    the de-duplicating shuffle the others.
    """
    extra = ("timestamp",) if with_timestamp else ()
    kept = RECORD_COLUMNS if columns is None else (*RECORD_KEY, *columns)
    checked = checked_payments(log)
    if strict:
        require_no_rejects(checked, "payment")
    checked = checked.where(F.col("reason").isNull())
    accepted = checked.select(*kept, *extra)
    return distinct_records(accepted) if dedupe else accepted


def payment_rejects(log: DataFrame) -> DataFrame:
    """Rejected payments with the raw value and the first failing check."""
    checked = checked_payments(log).where(F.col("reason").isNotNull())
    return distinct_records(checked.select(*RECORD_KEY, "value", "reason"))
