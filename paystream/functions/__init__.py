"""Column expressions: JSON text fields, decimals, times, IPv4 numbers, rounding."""

from paystream.functions.columns import (
    AMOUNT,
    TOTAL,
    half_up_tenths,
    ipv4_number,
    is_decimal_text,
    is_json_object,
    json_text_fields,
    parse_day,
    parse_wall_clock,
    sum_amount,
    to_amount,
)

__all__ = [
    "AMOUNT",
    "TOTAL",
    "half_up_tenths",
    "ipv4_number",
    "is_decimal_text",
    "is_json_object",
    "json_text_fields",
    "parse_day",
    "parse_wall_clock",
    "sum_amount",
    "to_amount",
]
