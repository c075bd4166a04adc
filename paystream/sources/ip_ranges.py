"""The IP range file: pipe-separated lines with inclusive numeric bounds.

Fields 2 and 3 (0-based) are the bounds and field 6 the province. A usable
range file has no inverted ranges and no two ranges sharing an address;
loading fails otherwise. Conflicts are found per 16-bit address block, the
same blocks the geolocation join uses, so no step ever sorts the whole file
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.columns import UNSIGNED_PATTERN

# the block key is the address shifted right by this many bits
BLOCK_BITS = 16
# addresses above the IPv4 space all share one extra block
LAST_BLOCK = 1 << (32 - BLOCK_BITS)


def _block(col):
    return F.least(F.shiftright(col, BLOCK_BITS), F.lit(LAST_BLOCK).cast("bigint"))


# field separator of the range file, as a regular expression
RANGE_SEPARATOR = r"\|"


def range_lines(lines: DataFrame, separator: str = RANGE_SEPARATOR) -> DataFrame:
    """Parse every line: ``line_no, line, ip_start, ip_end, province, well_formed``."""
    fields = F.split(F.col("line"), separator, -1)
    start_text, end_text = F.get(fields, 2), F.get(fields, 3)
    well_formed = (
        (F.size(fields) >= 7)
        & F.coalesce(start_text.rlike(UNSIGNED_PATTERN), F.lit(False))
        & F.coalesce(end_text.rlike(UNSIGNED_PATTERN), F.lit(False))
    )
    parsed = lines.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("line"),
        start_text.try_cast("bigint").alias("ip_start"),
        end_text.try_cast("bigint").alias("ip_end"),
        F.get(fields, 6).alias("province"),
        well_formed.alias("well_formed"),
    )
    # digits too long for a bigint are not usable bounds either
    return parsed.withColumn(
        "well_formed", F.col("well_formed") & F.col("ip_start").isNotNull() & F.col("ip_end").isNotNull()
    )


def range_blocks(ranges: DataFrame) -> DataFrame:
    """One row per (range, 16-bit block it touches): the range-join build side.

    With disjoint ranges this adds at most one row per block to the range
    count, so the table stays bounded by ranges + 65,537 rows.
    """
    return ranges.select(
        "*", F.explode(F.sequence(_block(F.col("ip_start")), _block(F.col("ip_end")))).alias("block")
    )


def checked_ranges(lines: DataFrame) -> DataFrame:
    """Every line with its first failing check: malformed, inverted, overlap or null."""
    parsed = range_lines(lines)
    usable = parsed.where(F.col("well_formed") & (F.col("ip_start") <= F.col("ip_end")))
    order = Window.partitionBy("block").orderBy("ip_start", "line_no")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    per_block = range_blocks(usable.select("line_no", "ip_start", "ip_end")).select(
        "line_no",
        (
            F.coalesce(F.max("ip_end").over(earlier) >= F.col("ip_start"), F.lit(False))
            | F.coalesce(F.lead("ip_start").over(order) <= F.col("ip_end"), F.lit(False))
        ).alias("shares"),
    )
    overlapping = per_block.groupBy("line_no").agg(F.bool_or("shares").alias("overlap"))
    reason = (
        F.when(~F.col("well_formed"), F.lit("malformed"))
        .when(F.col("ip_start") > F.col("ip_end"), F.lit("inverted"))
        .when(F.coalesce(F.col("overlap"), F.lit(False)), F.lit("overlap"))
    )
    return parsed.join(overlapping, "line_no", "left").withColumn("reason", reason)


def ip_range_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not usable ranges, and conflicting ranges, with the reason."""
    return (
        checked_ranges(lines)
        .where(F.col("reason").isNotNull())
        .select("line_no", "line", "reason")
    )


class RangeConflictError(ValueError):
    """The range file holds inverted or overlapping ranges."""


def load_ip_ranges(lines: DataFrame, validate: bool = True) -> DataFrame:
    """Usable ranges ``line_no, ip_start, ip_end, province``.

    With ``validate`` (the default) an inverted or overlapping range raises
    ``RangeConflictError`` before any row is returned.
    """
    if validate:
        conflicts = (
            checked_ranges(lines)
            .where(F.col("reason").isin("inverted", "overlap"))
            .select("line_no", "reason")
        )
        found = conflicts.limit(5).collect()
        if found:
            listed = ", ".join(f"line {r.line_no}: {r.reason}" for r in found)
            raise RangeConflictError(f"IP range file has conflicting ranges ({listed})")
    # once validated, every well-formed line is a disjoint, non-inverted range
    return (
        range_lines(lines)
        .where(F.col("well_formed") & (F.col("ip_start") <= F.col("ip_end")))
        .select("line_no", "ip_start", "ip_end", "province")
    )
