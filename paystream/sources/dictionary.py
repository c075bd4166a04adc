"""The province dictionary file: ``code name`` lines, the last line winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def province_dictionary(lines: DataFrame, separator: str = " ") -> DataFrame:
    """One ``(code, name)`` per province code from ``(line_no, line)`` rows.

    A line splits at single spaces with trailing empty tokens dropped, so a
    trailing space changes nothing. Lines with fewer than two tokens are
    skipped. The name is token 1, so a name with a space keeps its first word.
    For a code on several lines, the highest ``line_no`` wins.
    """
    tokens = F.split(F.regexp_replace(F.col("line"), f"({separator})+\\z", ""), separator, -1)
    entries = lines.select(F.col("line_no").cast("bigint").alias("line_no"), tokens.alias("t")).where(
        F.size("t") >= 2
    )
    return entries.groupBy(F.col("t")[0].alias("code")).agg(
        F.max_by(F.col("t")[1], F.col("line_no")).alias("name")
    )
