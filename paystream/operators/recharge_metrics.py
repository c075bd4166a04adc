"""Recharge metrics over classified facts (see ``recharge.recharge_facts``).

Every metric is a split into mergeable sums and counts plus a final step
(ratio, percentage, rank), so the same definition serves the whole table,
one micro-batch, and a merge of per-batch deltas. Sums and counts are
aggregated map-side before any shuffle, which keeps hot keys (one province
with a tenth of all orders) cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.columns import epoch_millis, half_up_tenths, parse_wall_clock, sum_amount
from paystream.operators.ranking import top_k
from paystream.operators.recharge import classify, province_present
from paystream.settings import RECORD_KEY
from paystream.sources.logs import distinct_records
from paystream.operators.sizing import broadcast_if_small

# largest province dictionary shipped to every task
MAX_BROADCAST_DICTIONARY_ROWS = 1_000_000


def prepare_dictionary(dictionary: DataFrame) -> DataFrame:
    """The dictionary as a join side, size-checked once; reuse it across micro-batches."""
    if "_code" in dictionary.columns:
        return dictionary
    return broadcast_if_small(
        dictionary.select(F.col("code").alias("_code"), F.col("name").alias("_name")),
        MAX_BROADCAST_DICTIONARY_ROWS,
    )


_dictionary = prepare_dictionary


def name_provinces(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``province``: the dictionary name of ``province_code``, '' when unknown."""
    joined = df.join(_dictionary(dictionary), F.col("province_code") == F.col("_code"), "left")
    return joined.withColumn("province", F.coalesce(F.col("_name"), F.lit(""))).drop("_code", "_name")


def province_lookup(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Recharge orders with a non-empty code, each with its province name."""
    return name_provinces(province_present(facts), dictionary)


def recharge_totals(facts: DataFrame) -> DataFrame:
    """One row: orders, successes and amount paid over all accepted records."""
    return facts.agg(
        F.count_if("is_order").cast("bigint").alias("orders"),
        F.count_if("is_success").cast("bigint").alias("successes"),
        sum_amount("paid").alias("amount"),
    )


def volume_per_minute(facts: DataFrame) -> DataFrame:
    """Accepted records and recharge orders per minute of request time."""
    return facts.groupBy("minute").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if("is_order").cast("bigint").alias("order_count"),
    )


def hourly_failure_counts(facts: DataFrame) -> DataFrame:
    """Failures per (province_code, hour) before naming: the mergeable part."""
    return (
        province_present(facts)
        .groupBy("province_code", "hour")
        .agg(F.count_if("is_failed").cast("bigint").alias("failed_orders"))
    )


def province_hourly_failures(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Failed orders per province code and hour, named after aggregation."""
    counts = hourly_failure_counts(facts)
    return name_provinces(counts, dictionary).select("province_code", "hour", "province", "failed_orders")


def code_order_counts(facts: DataFrame) -> DataFrame:
    """Orders and failures per province code, before naming."""
    return (
        province_present(facts)
        .groupBy("province_code")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_failed").cast("bigint").alias("failed_orders"))
    )


def province_order_counts(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Orders and failures per province name: the mergeable part of the ratio.

    Codes are counted first and named afterwards, so the dictionary join sees
    one row per code rather than one per order; unknown codes merge under ''.
    """
    return named_order_counts(code_order_counts(facts), dictionary)


def named_order_counts(per_code: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``code_order_counts`` added up per province name."""
    return (
        name_provinces(per_code, dictionary)
        .groupBy("province")
        .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum("failed_orders").cast("bigint").alias("failed_orders"))
    )


def with_failed_ratio(counts: DataFrame) -> DataFrame:
    """Add ``failed_ratio`` = failed / orders, 0–1, half up to one decimal."""
    return counts.withColumn("failed_ratio", half_up_tenths(F.col("failed_orders"), F.col("orders"), 1))


def province_order_stats(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Orders, failures and failure ratio per province name."""
    return with_failed_ratio(province_order_counts(facts, dictionary)).select(
        "province", "orders", "failed_orders", "failed_ratio"
    )


def hourly_flow(facts: DataFrame) -> DataFrame:
    """Successful orders and amount per hour having any accepted record."""
    return facts.groupBy("hour").agg(
        F.count_if("is_success").cast("bigint").alias("successes"), sum_amount("paid").alias("amount")
    )


def top_provinces(stats: DataFrame, k: int = 10) -> DataFrame:
    """The k named provinces with most orders, ties by name, with success percentage."""
    named = stats.where(F.col("province") != F.lit(""))
    ranked = top_k(named, k, [F.col("orders").desc(), F.col("province").asc()])
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "province",
        "orders",
        half_up_tenths(F.col("orders") - F.col("failed_orders"), F.col("orders"), 100).alias("success_pct"),
    )


def hourly_success_rate(facts: DataFrame) -> DataFrame:
    """Orders, successes and success percentage per hour having a recharge order."""
    counts = (
        facts.where("is_order")
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_success").cast("bigint").alias("successes"))
    )
    return counts.withColumn("success_pct", half_up_tenths(F.col("successes"), F.col("orders"), 100))


def unknown_province_codes(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Province codes absent from the dictionary, with their order and failure counts."""
    per_code = (
        province_present(facts)
        .groupBy("province_code")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_failed").cast("bigint").alias("failed_orders"))
    )
    return per_code.join(_dictionary(dictionary), F.col("province_code") == F.col("_code"), "left_anti")


def daily_province_summary(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Orders, successes, failures and amount per day and province name."""
    per_code = (
        province_present(facts)
        .groupBy("day", "province_code")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if("is_success").cast("bigint").alias("successes"),
            F.count_if("is_failed").cast("bigint").alias("failed_orders"),
            F.sum("paid").alias("amount"),
        )
    )
    return (
        name_provinces(per_code, dictionary)
        .groupBy("day", "province")
        .agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("successes").cast("bigint").alias("successes"),
            F.sum("failed_orders").cast("bigint").alias("failed_orders"),
            sum_amount("amount").alias("amount"),
        )
    )


def result_code_breakdown(records: DataFrame) -> DataFrame:
    """Accepted records per (service, result_code) as exact text; null is one group."""
    return records.groupBy("service", "result_code").agg(F.count(F.lit(1)).alias("records"))


def peak_minutes(per_minute: DataFrame, k: int = 10) -> DataFrame:
    """The k minutes with most records, ties by earlier minute."""
    ranked = top_k(per_minute, k, [F.col("record_count").desc(), F.col("minute").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "minute", "record_count", "order_count")


def approx_fee_quantiles(facts: DataFrame, dictionary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of successful amounts per province.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    hot province is summarised map-side; with the default accuracy the rank
    error is at most n / 10,000 and returned values occur in the data.
    """
    paid = name_provinces(province_present(facts).where("is_success"), dictionary)
    q = F.percentile_approx("paid", [0.5, 0.95], accuracy)
    return (
        paid.groupBy("province")
        .agg(F.count(F.lit(1)).alias("successes"), q.alias("q"))
        .select(
            "province",
            "successes",
            F.col("q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("q")[1].cast("decimal(18,2)").alias("p95"),
        )
    )


def recharge_read_totals(checked: DataFrame) -> DataFrame:
    """Distinct records read (accepted or not) and recharge totals of the accepted ones.

    ``checked`` is ``recharge.checked_recharge`` output over the records read.
    """
    flagged = classify(checked)
    ok = F.col("reason").isNull()
    rows = distinct_records(
        flagged.select(
            *RECORD_KEY,
            (ok & F.col("is_order")).alias("is_order"),
            (ok & F.col("is_success")).alias("is_success"),
            F.when(ok, F.col("paid")).alias("paid"),
        )
    )
    return rows.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("is_order").cast("bigint").alias("orders"),
        F.count_if("is_success").cast("bigint").alias("successes"),
        sum_amount("paid").alias("amount"),
    )


def notify_latency(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Notification latency of recharge orders per province name.

    Latency is ``receiveNotifyTime`` minus the request time, both read to the
    millisecond (the first 17 characters, ``yyyyMMddHHmmssSSS``); orders where
    either does not parse are left out. Per province: orders measured, and
    the smallest, mean and largest latency in milliseconds.
    """
    latency = (epoch_millis(F.col("notify_time")) - epoch_millis(F.col("request_id"))).alias("latency_ms")
    timed = province_lookup(facts, dictionary).select("province", latency).where(F.col("latency_ms").isNotNull())
    return timed.groupBy("province").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def province_hourly_success(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Orders, successes and success percentage per province name and hour."""
    per_code = (
        province_present(facts)
        .groupBy("province_code", "hour")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_success").cast("bigint").alias("successes"))
    )
    counts = (
        name_provinces(per_code, dictionary)
        .groupBy("province", "hour")
        .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum("successes").cast("bigint").alias("successes"))
    )
    return counts.withColumn("success_pct", half_up_tenths(F.col("successes"), F.col("orders"), 100))


def province_daily_failure_trend(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Daily failure ratio per province and its change from the province's previous day.

    Per (province, day) with orders: orders, failed orders, the failure ratio
    (0–1, half up to one decimal) and ``ratio_change``, this day's exact ratio
    minus the ratio of the province's previous day with orders (three decimals,
    null on its first day), to spot provinces whose failures climb. The window runs per
    province over its days only, a group bounded by the calendar.
    """
    daily = (
        daily_province_summary(facts, dictionary)
        .select("province", "day", "orders", "failed_orders")
        .withColumn("failed_ratio", half_up_tenths(F.col("failed_orders"), F.col("orders"), 1))
    )
    exact = F.col("failed_orders") / F.col("orders")
    previous = F.lag(exact).over(Window.partitionBy("province").orderBy("day"))
    return daily.withColumn("ratio_change", F.round(exact - previous, 3))


def failure_episodes(facts: DataFrame, dictionary: DataFrame, shortest: int = 3) -> DataFrame:
    """Runs of at least ``shortest`` failed orders of a province code with no successful one between them.

    Records with the same request id are one order, which failed if all of
    them did. Orders follow each other by request id. The failures of a run are
    those with equally many successes before them, so a run needs no sequence
    in one task: successes are counted per hour, summed over the hours before,
    and ranked within the hour only. A province with very many orders is spread
    over its hours, and a long run is combined map-side.
    """
    code, of_hour = "province_code", ["province_code", "request_hour"]
    orders = (
        province_present(facts)
        .groupBy(code, "request_id")
        .agg(F.min("is_failed").alias("is_failed"))
        .withColumn("request_hour", F.substring("request_id", 1, 10))
    )
    succeeded = F.sum(F.when(F.col("is_failed"), 0).otherwise(1))
    hours = orders.groupBy(*of_hour).agg(succeeded.alias("in_hour"))
    earlier = Window.partitionBy(code).orderBy("request_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*of_hour, F.coalesce(F.sum("in_hour").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*of_hour).orderBy("request_id").rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        orders.withColumn("in_hour", succeeded.over(within))
        .where("is_failed")
        .join(hours, of_hour)
        .groupBy(code, (F.col("before") + F.col("in_hour")).alias("successes_before"))
        .agg(
            F.min("request_id").alias("first_request_id"),
            F.max("request_id").alias("last_request_id"),
            F.count(F.lit(1)).alias("failed_orders"),
        )
        .where(F.col("failed_orders") >= shortest)
    )
    return name_provinces(runs, dictionary).select(
        code, "province", "first_request_id", "last_request_id",
        parse_wall_clock(F.col("first_request_id"), "yyyyMMddHHmm", 12).alias("started"),
        parse_wall_clock(F.col("last_request_id"), "yyyyMMddHHmm", 12).alias("ended"),
        "failed_orders",
    )


def hourly_volume_baseline(facts: DataFrame, days: int = 7) -> DataFrame:
    """Orders per hour against their mean in the same hour of the ``days`` days before.

    Baseline hours before the first order don't count, those without orders
    count as 0. An hour without orders has a row if orders were expected in it.
    Each hour hands its count on to the days after it, so silent hours appear
    without a calendar to join with, and only hourly counts are shuffled.
    """
    counts = facts.where("is_order").groupBy("hour").agg(F.count(F.lit(1)).alias("orders"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")
    handed_on = counts.select("hour", "orders", ahead).select(
        (F.col("hour") + F.make_dt_interval(F.col("ahead"))).alias("hour"), F.lit(0).alias("orders"), F.col("orders").alias("earlier")
    )
    hours = (
        counts.withColumn("earlier", F.lit(0))
        .unionByName(handed_on)
        .groupBy("hour")
        .agg(F.sum("orders").alias("orders"), F.sum("earlier").alias("earlier"))
    )
    # one row per hour, so a window over all of them is small
    busy, everywhere = F.when(F.col("orders") > 0, F.col("hour")), Window.partitionBy()
    hours = hours.withColumns({"first": F.min(busy).over(everywhere), "last": F.max(busy).over(everywhere)})
    elapsed = F.floor((F.unix_seconds("hour") - F.unix_seconds("first")) / 86_400)
    expected = F.try_divide(F.col("earlier"), F.least(F.lit(days), elapsed))
    compared = hours.where("hour <= last").select("hour", "orders", expected.alias("expected"))
    return compared.where("orders > 0 OR expected > 0").withColumn("deviation", F.col("orders") - F.col("expected"))
