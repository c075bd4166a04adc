"""Broadcast only what has been measured.

A dimension is shipped to every task only after counting its rows against a
limit; above the limit the join stays a shuffle join, which adaptive query
execution may still turn into a broadcast at run time from real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


class RejectedRecords(ValueError):
    """Raised in strict mode when some records cannot be read."""


def require_no_rejects(checked: DataFrame, what: str, sample: int = 5) -> None:
    """Strict mode: raise ``RejectedRecords`` when ``checked`` has any row with a reason."""
    bad = checked.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason").limit(sample).collect()
    if bad:
        listed = ", ".join(f"{r.topic}/{r.partition}/{r.offset}: {r.reason}" for r in bad)
        raise RejectedRecords(f"{what} records that cannot be read: {listed}")
