"""Exact top-k, overall or per group.

Overall, ``orderBy().limit(k)`` plans as a per-partition top-k followed by a
merge of k rows per partition. Per group, a ``row_number() <= k`` filter lets
Spark insert a group limit before the shuffle, so even a group holding a
third of the rows sends at most k rows per map partition to its reducer.
Ties must be fully broken by the ordering so ranks are unique and gapless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k by ``order`` (per ``by`` group when given), with ``rank_col``."""
    if by:
        ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
        return ranked.where(F.col(rank_col) <= k)
    head = df.orderBy(*order).limit(k)
    # at most k rows remain, so one ordering window over them is cheap
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
