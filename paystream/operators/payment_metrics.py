"""Payment metrics: daily and monthly totals, per-phone monthly figures, rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.columns import sum_amount
from paystream.operators.ranking import top_k

# so many latest payments of a (phone, month) are folded one by one, as the
# legacy jobs did; the value before them is a weighted sum over all older ones
FOLDED_ONE_BY_ONE = 64


def daily_payments(payments: DataFrame) -> DataFrame:
    """Payment total and count per calendar day."""
    return payments.groupBy("day").agg(sum_amount("amount").alias("amount"), F.count(F.lit(1)).alias("payments"))


def monthly_phone_average(payments: DataFrame, *by: str) -> DataFrame:
    """Payments, total and mean per (phone, month), and per further columns; mean = total as double / payments."""
    return (
        payments.groupBy(*by, "phone", "month")
        .agg(F.count(F.lit(1)).alias("payments"), sum_amount("amount").alias("total"))
        .withColumn("mean", F.col("total").cast("double") / F.col("payments"))
    )


def _log_gamma(n: Column) -> Column:
    """Natural logarithm of (n - 1)! for a whole n >= 1: Stirling's series at n + 5, taken back to n."""
    y = n + F.lit(5.0)
    series = (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y)
    for power, scale in ((3, -360), (5, 1260), (7, -1680)):
        series = series + 1 / (scale * F.pow(y, F.lit(power)))
    return series - F.log(n * (n + 1.0) * (n + 2.0) * (n + 3.0) * (n + 4.0))


def monthly_phone_recurrence(payments: DataFrame, one_by_one: int = FOLDED_ONE_BY_ONE) -> DataFrame:
    """The legacy figure v1 = x1, vk = (v(k-1) + xk) / k per (phone, month).

    Payments are ordered by broker timestamp, then partition, then offset.
    After m payments the figure is the sum of xk * (k-1)! / m!, which needs no
    order once each payment knows its number k. Numbers come from counts per
    hour and ranks within the hour, so a busy phone is spread over its hours.
    """
    group, hour = ["phone", "month"], F.date_trunc("hour", "timestamp").alias("hour")
    payments = payments.select(*group, hour, "timestamp", "partition", "offset", F.col("amount").cast("double").alias("x"))
    hours = payments.groupBy(*group, "hour").agg(F.count(F.lit(1)).alias("in_hour"))
    by_hour = Window.partitionBy(*group).orderBy("hour")
    hours = hours.select(
        *group, "hour",
        (F.sum("in_hour").over(by_hour) - F.col("in_hour")).alias("before"),
        F.sum("in_hour").over(Window.partitionBy(*group)).alias("n"),
    )
    within = Window.partitionBy(*group, "hour").orderBy("timestamp", "partition", "offset")
    numbered = payments.join(hours, [*group, "hour"]).withColumn("k", F.col("before") + F.row_number().over(within))
    older = F.greatest(F.col("n") - one_by_one, F.lit(0))
    weight = F.exp(_log_gamma(F.col("k")) - _log_gamma(older + 1))
    gathered = numbered.groupBy(*group).agg(
        F.max("n").alias("payments"),
        F.coalesce(F.sum(F.when(F.col("k") <= older, F.col("x") * weight)), F.lit(0.0)).alias("start"),
        F.array_sort(F.collect_list(F.when(F.col("k") > older, F.struct("k", "x")))).alias("latest"),
    )
    folded = F.aggregate("latest", F.col("start"), lambda v, p: (v + p["x"]) / p["k"])
    return gathered.select(*group, "payments", folded.alias("recurrence"))


def monthly_payments(payments: DataFrame) -> DataFrame:
    """Payment total, count and distinct phones (exact text) per month."""
    return payments.groupBy("month").agg(
        sum_amount("amount").alias("amount"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("phone").alias("phones"),
    )


def top_phones_by_month(per_phone: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k phones with the highest total, ties by phone."""
    ranked = top_k(per_phone, k, [F.col("total").desc(), F.col("phone").asc()], by=["month"])
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "phone", "total", "payments")


def approx_distinct_payers(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct phones per month (relative error ``rsd``)."""
    return payments.groupBy("month").agg(
        F.approx_count_distinct("phone", rsd).cast("double").alias("approx_phones")
    )


def phone_monthly_churn(payments: DataFrame) -> DataFrame:
    """Per month, the paying phones and how many of them do not pay in the next month.

    ``next_month`` is the calendar month after ``month``. A phone churns in a
    month when it paid then and has no payment in the next month. The
    distinct (phone, month) pairs are joined with themselves shifted by one
    month on (phone, month), a shuffle join keyed by phone, so no month is
    ever gathered in one task. The latest month has no next month in the
    data, so its churn is null rather than everyone.
    """
    active = payments.select("phone", "month").distinct()
    following = active.select(
        "phone",
        F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), -1), "yyyy-MM").alias("month"),
        F.lit(True).alias("pays_next"),
    )
    per_month = (
        active.join(following, ["phone", "month"], "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("phones"),
            F.count_if(F.col("pays_next").isNull()).cast("bigint").alias("churned"),
        )
    )
    # one row per calendar month, so a window over all of them is small
    last = F.max("month").over(Window.partitionBy())
    return per_month.select(
        "month",
        "phones",
        F.when(F.col("month") < last, F.col("churned")).alias("churned"),
    )
