"""Shop revenue metrics over accepted, geolocated orders.

Revenue is summed as ``decimal(38,2)``; orders with an invalid or unlocated
address count everywhere, under a null province where provinces appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.columns import sum_amount


def _revenue(df: DataFrame, *keys: str) -> DataFrame:
    agg = (sum_amount("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    return df.groupBy(*keys).agg(*agg) if keys else df.agg(*agg)


def revenue_total(orders: DataFrame) -> DataFrame:
    """One row: total revenue and order count."""
    return _revenue(orders)


def revenue_by_category(orders: DataFrame) -> DataFrame:
    """Revenue and orders per category as exact text."""
    return _revenue(orders, "category")


def revenue_by_province(located: DataFrame) -> DataFrame:
    """Revenue and orders per located province; null for unlocated orders."""
    return _revenue(located, "province")


def revenue_by_province_category(located: DataFrame) -> DataFrame:
    """Revenue and orders per (province, category)."""
    return _revenue(located, "province", "category")


def category_hourly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue and orders per category and hour of broker time.

    Order lines carry no event time, so the hour is the broker's append
    time; rows need the envelope ``timestamp``.
    """
    return _revenue(orders.withColumn("hour", F.date_trunc("hour", F.col("timestamp"))), "category", "hour")


def category_affinity(orders: DataFrame, categories_at_once: int = 1_000) -> DataFrame:
    """Pairs of categories that the same users bought, with their buyers and lift.

    Rows need ``user`` and ``category``; rows with an empty user are left out.
    ``lift`` is the number of common buyers over the number expected if both
    were bought independently. A user's categories are paired in blocks of
    about ``categories_at_once``, so one who bought very many is split over tasks.
    """
    bought = orders.where("user <> ''").select("user", "category").distinct()
    users = bought.groupBy("user").agg(F.ceil(F.count(F.lit(1)) / categories_at_once).alias("blocks"))
    everyone = users.agg(F.count(F.lit(1))).scalar()
    buyers = bought.groupBy("category").agg(F.count(F.lit(1)).alias("buyers"))
    blocked = bought.join(users, "user")
    left = blocked.select("user", F.pmod(F.xxhash64("category"), "blocks").alias("block"), F.col("category").alias("category_a"))
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block")
    right = blocked.select("user", every_block, F.col("category").alias("category_b"))
    both = (
        left.join(right, ["user", "block"])
        .where("category_a < category_b")
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("buyers_both"))
    )
    for side in ("a", "b"):
        both = both.join(buyers.select(F.col("category").alias(f"category_{side}"), F.col("buyers").alias(f"buyers_{side}")), f"category_{side}")
    by_chance = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return both.select(
        "category_a", "category_b", "buyers_a", "buyers_b", "buyers_both",
        (F.col("buyers_both").cast("double") * everyone / by_chance).alias("lift"),
    )
