"""Column expressions shared by the parsers and metrics.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# a plain decimal number: optional minus, digits, optional point with digits
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# a non-negative integer as written in text files
UNSIGNED_PATTERN = r"^[0-9]+\z"
# an integer, possibly negative
INTEGER_PATTERN = r"^-?[0-9]+\z"

# a character that Unicode sets aside for use inside a program; it marks what was a bare JSON number
NUMBER_MARK = "\ufdd0"
# everything up to a bare JSON number, strings skipped whole, and the number
BARE_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])"
)
# what a bare number with a fraction or exponent, or a negative zero, begins with; plain
# characters keep the search fast, and those before a number spare most other values the marking
CHANGED_NUMBER = r"[\[:, \t\r\n-](?:[0-9]+[.eE]|(?<=-)0)"
CHECKSUM_FIELD = "checksum of the record"

AMOUNT = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)


def _with_marked_numbers(value: Column) -> Column:
    """JSON text with bare numbers turned into strings that begin with ``NUMBER_MARK``.

    Spark reads a bare number with a fraction or exponent through a double,
    which changes its text and its last digits. Other whole numbers than -0 keep their text,
    so values without such a number are left as they are.
    """
    marked = F.regexp_replace(value, BARE_NUMBER, f'$1"{NUMBER_MARK}$2"')
    return F.when(value.rlike(CHANGED_NUMBER), marked).otherwise(value)


def _without_marks(text: Column) -> Column:
    """The text that a field had: marks removed, and numbers inside an object or array bare again."""
    bare = F.regexp_replace(text, f'"{NUMBER_MARK}([^"]*)"', "$1")
    return F.when(text.contains(NUMBER_MARK), F.replace(bare, F.lit(NUMBER_MARK), F.lit(""))).otherwise(text)


def json_text_fields(value: Column | str, fields: Iterable[str], amounts: Iterable[str] = ()) -> Column:
    """Parse a JSON object, reading every listed field as text; null when the value is not one JSON object.

    Strings keep their text and numbers are read as their text, so a quoted
    ``"1.5"`` and a bare ``1.5`` give the same value. Fields in ``amounts`` are
    read as ``decimal(18,2)``: any JSON number, or a string holding a plain
    decimal number; else null. The value is read as the first of two elements
    of an array. The second one holds the value's checksum, so a value that
    closes the array itself, or holds several objects, is not accepted.
    """
    value = F.col(value) if isinstance(value, str) else value
    schema = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in (*fields, *amounts, CHECKSUM_FIELD)]))
    checksum = F.xxhash64(value).cast("string")
    wrapped = F.concat(F.lit("["), _with_marked_numbers(value), F.lit(f',{{"{CHECKSUM_FIELD}":"'), checksum, F.lit('"}]'))
    parsed = F.from_json(wrapped, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

    def read(found: Column) -> Column:
        whole = (F.size(found) == 2) & (F.get(found, 1)[CHECKSUM_FIELD] == checksum)
        record = F.get(found, 0)
        texts = [_without_marks(record[name]).alias(name) for name in fields]
        numbers = [_amount_of(record[name]).alias(name) for name in amounts]
        return F.when(whole & record.isNotNull(), F.struct(*texts, *numbers))

    return F.transform(F.array(parsed), read)[0]


def _amount_of(text: Column) -> Column:
    number = F.substring(text, len(NUMBER_MARK) + 1, 1 << 30).try_cast(AMOUNT)
    return F.when(text.startswith(NUMBER_MARK), number).otherwise(to_amount(text))


def parsed_once(parsed: Column) -> Column:
    """The same value, computed once per row however many columns and filters use it.

    A generator of one row: the optimizer copies neither expressions nor
    filters through it, so the parse isn't repeated in each of them. It has to
    stand at the top level of a ``select``.
    """
    return F.explode(F.array(parsed))


def is_json_object(parsed: Column) -> Column:
    """True when ``json_text_fields`` read a whole JSON object."""
    return parsed.isNotNull()


def is_decimal_text(text: Column) -> Column:
    """True for text like ``12``, ``-3.50``; false for ``12,50``, ``N/A``, null."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def to_amount(text: Column) -> Column:
    """Decimal text as ``decimal(18,2)``; null when not a decimal number."""
    return F.when(is_decimal_text(text), text.try_cast(AMOUNT))


def parse_wall_clock(text: Column, pattern: str, length: int) -> Column:
    """The first ``length`` characters of ``text`` read with ``pattern``, null if invalid."""
    return F.try_to_timestamp(F.substring(text, 1, length), F.lit(pattern))


def epoch_millis(text: Column) -> Column:
    """``yyyyMMddHHmmssSSS`` at the start of ``text`` as epoch milliseconds, null if invalid."""
    second = parse_wall_clock(text, "yyyyMMddHHmmss", 14)
    millis = F.substring(text, 15, 3)
    valid = second.isNotNull() & F.coalesce(millis.rlike(r"^[0-9]{3}\z"), F.lit(False))
    return F.when(valid, F.unix_millis(second) + millis.cast("bigint"))


def parse_day(text: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """The first ten characters of ``text`` as a date in ``pattern``, null if invalid."""
    return F.try_to_date(F.substring(text, 1, 10), pattern)


def ipv4_number(ip: Column) -> Column:
    """Dotted IPv4 text as a number, a*2^24 + b*2^16 + c*2^8 + d.

    The text must be exactly four dot-separated parts of one to three digits,
    each at most 255; anything else gives null. The value is a bigint, so
    addresses above 2^31 stay exact.
    """
    parts = F.split(ip, r"\.", -1)
    well_formed = (F.size(parts) == 4) & F.forall(
        parts, lambda p: p.rlike(r"^[0-9]{1,3}\z") & (p.cast("int") <= 255)
    )
    number = F.aggregate(
        parts, F.lit(0).cast("bigint"), lambda acc, p: acc * 256 + p.cast("bigint")
    )
    return F.when(F.coalesce(well_formed, F.lit(False)), number)


def half_up_tenths(numerator: Column, denominator: Column, scale: int) -> Column:
    """``scale * numerator / denominator`` rounded half up to one decimal, as double.

    Integer arithmetic keeps the halfway cases exact: (1, 4, scale 1) is 0.3
    and (3, 4, scale 100) is 75.0. A zero denominator gives 0.0.
    """
    n = numerator.cast("bigint")
    d = denominator.cast("bigint")
    scaled = n * (20 * scale) + d
    tenths = ((scaled - F.pmod(scaled, d * 2)) / (d * 2)).cast("bigint")
    return F.when(d == 0, F.lit(0.0)).otherwise(tenths.cast("double") / 10.0)


def sum_amount(col: Column | str) -> Column:
    """Sum of money as ``decimal(38,2)``, 0.00 over no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)
