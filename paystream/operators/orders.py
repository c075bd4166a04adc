"""Shop order lines: parse, quarantine, number the address and geolocate it.

An order line is single-space separated ``user ip category item amount``.
Splitting at every single space means a doubled space yields an empty token
and shifts later tokens; spaces at the end are ignored. Tokens 0, 1, 2 and 4 are read; a line needs at least
five tokens and a decimal token 4.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.columns import AMOUNT, ipv4_number, is_decimal_text
from paystream.operators.sizing import broadcast_if_small, require_no_rejects
from paystream.settings import RECORD_KEY
from paystream.sources.ip_ranges import BLOCK_BITS, range_blocks
from paystream.sources.logs import distinct_records

# largest range-join build side that is shipped to every task
MAX_BROADCAST_RANGE_ROWS = 2_000_000
# distinct join keys that rows without an address are spread over
NULL_BLOCKS = 4096


# order line token separator, as a regular expression
ORDER_SEPARATOR = " "


def checked_orders(log: DataFrame, separator: str = ORDER_SEPARATOR) -> DataFrame:
    """Every envelope row with ``user, ip, category, amount`` and ``reason`` (null if accepted)."""
    tokens = F.split(F.col("value"), separator, -1)
    amount_text = F.get(tokens, 4)
    # empty tokens at the end don't count, so trailing spaces change nothing
    enough = F.exists(F.slice(tokens, 5, F.size(tokens)), lambda token: token != "")
    reason = F.when(~enough, F.lit("too_few_tokens")).when(
        ~is_decimal_text(amount_text) | amount_text.try_cast(AMOUNT).isNull(), F.lit("bad_amount")
    )
    return log.select(
        "topic", "partition", "offset", "value", "timestamp",
        F.get(tokens, 0).alias("user"),
        F.get(tokens, 1).alias("ip"),
        F.get(tokens, 2).alias("category"),
        amount_text.try_cast(AMOUNT).alias("amount"),
        reason.alias("reason"),
    )


def order_records(
    log: DataFrame,
    dedupe: bool = True,
    with_timestamp: bool = False,
    strict: bool = False,
    columns: Sequence[str] = ("ip", "category", "amount"),
) -> DataFrame:
    """Accepted order lines, one per record: its key and ``columns``, of which there is also ``user``.

    ``with_timestamp`` keeps the broker timestamp; with ``strict`` any
    unreadable line raises instead of being quarantined.
    """
    checked = checked_orders(log)
    if strict:
        require_no_rejects(checked, "order")
    checked = checked.where(F.col("reason").isNull())
    extra = ("timestamp",) if with_timestamp else ()
    accepted = checked.select(*RECORD_KEY, *columns, *extra)
    return distinct_records(accepted) if dedupe else accepted


def order_rejects(log: DataFrame) -> DataFrame:
    """Rejected order lines with the raw value and the reason."""
    checked = checked_orders(log).where(F.col("reason").isNotNull())
    return distinct_records(checked.select(*RECORD_KEY, "value", "reason"))


def with_ip_number(orders: DataFrame) -> DataFrame:
    """Add ``ip_num``: the numeric IPv4 address, null when the text is not one."""
    return orders.withColumn("ip_num", ipv4_number(F.col("ip")))


def prepare_ranges(ranges: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_RANGE_ROWS) -> DataFrame:
    """The range-join build side, size-checked once; reuse it across micro-batches."""
    if "_block" in ranges.columns:
        return ranges
    return broadcast_if_small(
        range_blocks(ranges).select(
            F.col("block").alias("_block"),
            F.col("ip_start").alias("_ip_start"),
            F.col("ip_end").alias("_ip_end"),
            F.col("province"),
        ),
        max_broadcast_rows,
    )


def geolocate(orders: DataFrame, ranges: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_RANGE_ROWS) -> DataFrame:
    """Add ``province`` from the range holding ``ip_num``; null when none does.

    A point-in-interval join written as an equi-join on the 16-bit address
    block plus the ``between`` test, so Spark plans a hash join instead of a
    nested loop. The range side (ranges plus at most one row per block) is
    broadcast when its row count is within ``max_broadcast_rows``; otherwise
    both sides shuffle on the block and adaptive execution splits hot blocks.
    Ranges must be disjoint (``load_ip_ranges`` checks), so at most one matches.
    """
    blocks = prepare_ranges(ranges, max_broadcast_rows)
    # invalid addresses get a negative block that matches no range, spread by
    # record key, so a shuffle join never sends them all to one task
    spread_block = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in RECORD_KEY]), F.lit(NULL_BLOCKS))
    probe = orders.withColumn(
        "_probe_block", F.coalesce(F.shiftright(F.col("ip_num"), BLOCK_BITS), spread_block)
    )
    joined = probe.join(
        blocks,
        (F.col("_probe_block") == F.col("_block"))
        & F.col("ip_num").between(F.col("_ip_start"), F.col("_ip_end")),
        "left",
    )
    return joined.drop("_probe_block", "_block", "_ip_start", "_ip_end")


def located_orders(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Accepted orders with ``ip_num`` and ``province``."""
    return geolocate(with_ip_number(order_records(log)), ranges)


def unlocated_orders(located: DataFrame) -> DataFrame:
    """Accepted orders without a province, with reason invalid_address or no_range."""
    return located.where(F.col("province").isNull()).select(
        *RECORD_KEY,
        "ip",
        "category",
        "amount",
        F.when(F.col("ip_num").isNull(), F.lit("invalid_address"))
        .otherwise(F.lit("no_range"))
        .alias("reason"),
    )
