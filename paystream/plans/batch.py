"""Batch queries over a folder of landed tables.

Each function takes a session and the folder holding the Parquet tables
(``recharge_log``, ``order_log``, ``payment_log``, ``offset_store``,
``province_lines``, ``ip_range_lines``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators import order_metrics as om
from paystream.operators import payment_metrics as pm
from paystream.operators import quality
from paystream.operators import recharge_metrics as rm
from paystream.operators.orders import (
    checked_orders,
    located_orders,
    order_records,
    order_rejects,
    unlocated_orders,
    with_ip_number,
)
from paystream.operators.payments import checked_payments, payment_records, payment_rejects
from paystream.operators.recharge import (
    checked_recharge,
    facts_from_checked,
    province_present,
    recharge_facts,
    recharge_records,
    recharge_rejects,
    time_buckets,
)
from paystream.operators.sizing import broadcast_if_small
from paystream.session import read_table, use_utc
from paystream.settings import RECHARGE_GROUP, RECORD_KEY
from paystream.sources.dictionary import province_dictionary as read_dictionary
from paystream.sources.ip_ranges import ip_range_rejects as range_rejects
from paystream.sources.ip_ranges import load_ip_ranges
from paystream.sources import positions
from paystream.sources.logs import read_all_logs, read_log

# topic partitions of one consumer group shipped to every task at most
MAX_BROADCAST_PARTITIONS = 1_000_000


class Tables:
    """The landed tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def log(self, name: str) -> DataFrame:
        return read_log(self.spark, self.data_dir, name)

    @property
    def recharge(self) -> DataFrame:
        return self.log("recharge_log")

    @property
    def orders(self) -> DataFrame:
        return self.log("order_log")

    @property
    def payments(self) -> DataFrame:
        return self.log("payment_log")

    @property
    def all_logs(self) -> DataFrame:
        return read_all_logs(self.spark, self.data_dir)

    @property
    def dictionary(self) -> DataFrame:
        return read_dictionary(read_table(self.spark, self.data_dir, "province_lines"))

    @property
    def range_lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "ip_range_lines")

    @property
    def ranges(self) -> DataFrame:
        return load_ip_ranges(self.range_lines)

    @property
    def saved(self) -> DataFrame:
        return positions.saved_positions(read_table(self.spark, self.data_dir, "offset_store"))


# ---- recharge -------------------------------------------------------------


def recharge_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted recharge notifications as a typed table."""
    return recharge_records(Tables(spark, data_dir).recharge)


def recharge_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recharge records that cannot be read, with the reason."""
    return recharge_rejects(Tables(spark, data_dir).recharge)


def recharge_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order, success and failure flags with the amount paid."""
    facts = recharge_facts(Tables(spark, data_dir).recharge, ["is_order", "is_success", "is_failed", "paid", "province_code"])
    return facts.select(*RECORD_KEY, "is_order", "is_success", "is_failed", "paid", "province_code")


def time_buckets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute, hour and day of each accepted recharge record."""
    return time_buckets(recharge_facts(Tables(spark, data_dir).recharge, ["minute", "hour", "day"]))


def province_present_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recharge orders with a non-empty province code, with failure flag and hour."""
    facts = recharge_facts(Tables(spark, data_dir).recharge, ["province_code", "is_failed", "hour"])
    return province_present(facts).select(*RECORD_KEY, "province_code", "is_failed", "hour")


def province_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per province code, the last line winning."""
    return Tables(spark, data_dir).dictionary


def province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province name of each recharge order with a code; '' when unknown."""
    t = Tables(spark, data_dir)
    return rm.province_lookup(recharge_facts(t.recharge, ["province_code"]), t.dictionary).select(
        *RECORD_KEY, "province_code", "province"
    )


def recharge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide orders, successes and amount paid."""
    return rm.recharge_totals(recharge_facts(Tables(spark, data_dir).recharge, ["is_order", "is_success", "paid"]))


def volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and recharge orders per minute."""
    return rm.volume_per_minute(recharge_facts(Tables(spark, data_dir).recharge, ["minute", "is_order"]))


def province_hourly_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed orders per province code and hour, with the name."""
    t = Tables(spark, data_dir)
    return rm.province_hourly_failures(recharge_facts(t.recharge, ["province_code", "hour", "is_failed"]), t.dictionary)


def province_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, failures and failure ratio per province name."""
    t = Tables(spark, data_dir)
    return rm.province_order_stats(recharge_facts(t.recharge, ["province_code", "is_failed"]), t.dictionary)


def hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful orders and amount per hour."""
    return rm.hourly_flow(recharge_facts(Tables(spark, data_dir).recharge, ["hour", "is_success", "paid"]))


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten provinces with most orders, with success percentage."""
    return rm.top_provinces(province_order_stats(spark, data_dir))


def hourly_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, successes and success percentage per hour."""
    return rm.hourly_success_rate(recharge_facts(Tables(spark, data_dir).recharge, ["hour", "is_order", "is_success"]))


def unknown_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province codes the dictionary does not know, with counts."""
    t = Tables(spark, data_dir)
    return rm.unknown_province_codes(recharge_facts(t.recharge, ["province_code", "is_failed"]), t.dictionary)


def daily_province_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, successes, failures and amount per province name."""
    t = Tables(spark, data_dir)
    return rm.daily_province_summary(recharge_facts(t.recharge, ["day", "province_code", "is_success", "is_failed", "paid"]), t.dictionary)


def result_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records per service and result code."""
    return rm.result_code_breakdown(recharge_records(Tables(spark, data_dir).recharge))


def peak_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest minutes."""
    return rm.peak_minutes(volume_per_minute(spark, data_dir))


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of successful amounts per province."""
    t = Tables(spark, data_dir)
    return rm.approx_fee_quantiles(recharge_facts(t.recharge, ["province_code", "is_success", "paid"]), t.dictionary)


def notify_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification latency of recharge orders per province."""
    t = Tables(spark, data_dir)
    return rm.notify_latency(recharge_facts(t.recharge, ["province_code", "request_id", "notify_time"]), t.dictionary)


def province_hourly_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, successes and success percentage per province and hour."""
    t = Tables(spark, data_dir)
    return rm.province_hourly_success(recharge_facts(t.recharge, ["province_code", "hour", "is_success"]), t.dictionary)


def province_daily_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily failure ratio per province and its change from the previous day."""
    t = Tables(spark, data_dir)
    return rm.province_daily_failure_trend(recharge_facts(t.recharge, ["day", "province_code", "is_success", "is_failed", "paid"]), t.dictionary)


# ---- shop orders ----------------------------------------------------------


def order_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted order lines as ``ip, category, amount``."""
    return order_records(Tables(spark, data_dir).orders)


def order_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that cannot be read, with the reason."""
    return order_rejects(Tables(spark, data_dir).orders)


def ip_range_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated numeric IP ranges; fails on inverted or overlapping ranges."""
    return Tables(spark, data_dir).ranges


def ip_range_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable range lines and conflicting ranges with the reason."""
    return range_rejects(Tables(spark, data_dir).range_lines)


def ip_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric IPv4 address of each accepted order."""
    return with_ip_number(order_records(Tables(spark, data_dir).orders)).select(*RECORD_KEY, "ip", "ip_num")


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return located_orders(t.orders, t.ranges)


def ip_geolocate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province of each accepted order from the range holding its address."""
    return _located(spark, data_dir).select(*RECORD_KEY, "ip_num", "province")


def unlocated_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders with an invalid or unlocated address."""
    return unlocated_orders(_located(spark, data_dir))


def revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue and order count."""
    return om.revenue_total(order_records(Tables(spark, data_dir).orders))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per category."""
    return om.revenue_by_category(order_records(Tables(spark, data_dir).orders))


def revenue_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per located province."""
    return om.revenue_by_province(_located(spark, data_dir))


def revenue_by_province_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per located province and category."""
    return om.revenue_by_province_category(_located(spark, data_dir))


def category_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per category and broker-time hour."""
    return om.category_hourly_revenue(order_records(Tables(spark, data_dir).orders, with_timestamp=True))


# ---- payments -------------------------------------------------------------


def payment_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted payments as ``phone, date_text, day, month, amount``."""
    return payment_records(Tables(spark, data_dir).payments)


def payment_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that cannot be read, with the reason."""
    return payment_rejects(Tables(spark, data_dir).payments)


def daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment total and count per day."""
    return pm.daily_payments(payment_records(Tables(spark, data_dir).payments, columns=["day", "amount"]))


def monthly_phone_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, total and mean per phone and month."""
    return pm.monthly_phone_average(payment_records(Tables(spark, data_dir).payments, columns=["phone", "month", "amount"]))


def monthly_phone_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy folded per-phone monthly figure."""
    return pm.monthly_phone_recurrence(payment_records(Tables(spark, data_dir).payments, columns=["phone", "month", "amount", "timestamp"]))


def monthly_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment total, count and distinct phones per month."""
    return pm.monthly_payments(payment_records(Tables(spark, data_dir).payments, columns=["phone", "month", "amount"]))


def top_phones_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the ten phones that paid the most."""
    return pm.top_phones_by_month(monthly_phone_average(spark, data_dir))


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paying phones per month."""
    return pm.approx_distinct_payers(payment_records(Tables(spark, data_dir).payments, columns=["phone", "month"]))


def phone_monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying phones per month and how many do not pay the next month."""
    return pm.phone_monthly_churn(payment_records(Tables(spark, data_dir).payments, columns=["phone", "month"]))


# ---- positions and data quality -------------------------------------------


def consumption_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset to read per topic and partition."""
    return positions.consumption_progress(Tables(spark, data_dir).all_logs)


def saved_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved-position store as group, topic, partition and next offset."""
    return Tables(spark, data_dir).saved


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start offset and origin per group, topic and partition on restart."""
    t = Tables(spark, data_dir)
    return positions.resume_positions(t.saved, t.all_logs).drop("end_offset")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records still unread per group and partition."""
    t = Tables(spark, data_dir)
    return positions.consumer_lag(t.saved, t.all_logs)


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values delivered at more than one offset, with their copies."""
    return quality.repeated_records(Tables(spark, data_dir).all_logs)


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and largest lag per topic and lag band."""
    t = Tables(spark, data_dir)
    recharge = quality.recharge_event_time(recharge_facts(t.recharge, ["timestamp", "request_id"]))
    payments = quality.payment_event_time(payment_records(t.payments, with_timestamp=True))
    return quality.lateness_profile(recharge.unionByName(payments))


def recharge_retry_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of recharge orders per province and hour whose value was delivered again."""
    t = Tables(spark, data_dir)
    checked = checked_recharge(t.recharge)
    facts = facts_from_checked(checked.withColumn("raw_value", F.col("value")), ["raw_value", "province_code", "hour"])
    orders = rm.province_lookup(facts, t.dictionary).select(
        "topic", F.col("raw_value").alias("value"), "province", "hour"
    )
    return quality.retry_share(orders, quality.repeated_records(t.recharge))


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of at least three failed orders of a province in a row."""
    t = Tables(spark, data_dir)
    return rm.failure_episodes(recharge_facts(t.recharge, ["province_code", "request_id", "is_failed"]), t.dictionary)


def hourly_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per hour against the same hour of the seven days before."""
    return rm.hourly_volume_baseline(recharge_facts(Tables(spark, data_dir).recharge, ["is_order", "hour"]))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories bought by the same users."""
    return om.category_affinity(order_records(Tables(spark, data_dir).orders, columns=["user", "category"]))


def daily_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recharge and payment totals per day at its close and after it."""
    t = Tables(spark, data_dir)
    recharge = recharge_facts(t.recharge, ["is_success", "day", "paid", "timestamp"]).where("is_success")
    payments = payment_records(t.payments, columns=["day", "amount", "timestamp"])
    columns = ["topic", "day", "amount", "timestamp"]
    return quality.daily_close_restatement(
        recharge.withColumnRenamed("paid", "amount").select(*columns).unionByName(payments.select(*columns))
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records read, accepted and rejected per topic."""
    t = Tables(spark, data_dir)
    return quality.ingest_reconciliation(
        [checked_recharge(t.recharge), checked_orders(t.orders), checked_payments(t.payments)]
    )


def resume_from_saved_offsets_batch(spark: SparkSession, data_dir: str, group: str = RECHARGE_GROUP) -> DataFrame:
    """Records read and recharge totals after the group's resume positions.

    The batch form of a restart: every partition of the group's topics is
    read from its resume position (saved, or earliest when never saved).
    """
    t = Tables(spark, data_dir)
    starts = broadcast_if_small(
        positions.resume_positions(t.saved, t.all_logs)
        .where(F.col("group_id") == group)
        .select("topic", "partition", "start_offset"),
        MAX_BROADCAST_PARTITIONS,
    )
    read = (
        t.recharge.join(starts, ["topic", "partition"])
        .where(F.col("offset") >= F.col("start_offset"))
        .drop("start_offset")
    )
    return rm.recharge_read_totals(checked_recharge(read))

