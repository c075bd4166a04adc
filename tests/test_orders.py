"""Order lines, IP numbers, range validation and geolocation on made-up rows."""

from decimal import Decimal

import pytest

from paystream.operators import order_metrics as om
from paystream.operators.orders import geolocate, order_records, order_rejects, with_ip_number
from paystream.sources.ip_ranges import RangeConflictError, ip_range_rejects, load_ip_ranges
from tests.fixtures import envelopes, lines

RANGES = [
    "x|x|16777472|16778239|x|x|Alpha",
    "x|x|16779264|16908287|x|x|Beta",
    "x|x|3758096128|3758096383|x|x|Alpha",
    "x|x|16778240|16778240|x|x|Gamma",
]

ORDERS = [
    "u1 1.0.1.0 books i1 10.50",
    "u2 1.0.3.255 phones i2 200",
    "u3 1.1.0.1 books i3 4.50",
    "u4 223.255.255.255 toys i4 30",
    "u5 1.0.4.1 toys i5 5",
    "u6 1.0.4.0 数码 i6 1 extra tokens here",
    "u7 1.2.3 Books i7 2",
]

# deliberately broken lines, made up for the test
BAD_ORDERS = [
    ("u1 1.0.1.0 books i1", "too_few_tokens"),
    ("u1  1.0.1.0 books i1 10", "bad_amount"),
    ("u1 1.0.1.0 books i1 12,50", "bad_amount"),
    ("u1 1.0.1.0 books i1 NaNx", "bad_amount"),
    ("", "too_few_tokens"),
    ("u1 1.0.1.0 books i1 ", "too_few_tokens"),
    ("u1 1.0.1.0 books   ", "too_few_tokens"),
    ("u1 1.0.1.0 books i1  12 ", "bad_amount"),
]


@pytest.fixture(scope="module")
def ranges(spark):
    return load_ip_ranges(lines(spark, RANGES + ["header|line", ""]))


@pytest.fixture(scope="module")
def located(spark, ranges):
    return geolocate(with_ip_number(order_records(envelopes(spark, "mall_orders", ORDERS))), ranges).cache()


def test_ip_numbers(spark):
    ips = ["1.0.1.0", "1.0.3.255", "1.1.0.1", "223.255.255.255", "0.0.0.0", "1.2.3", "1.2.3.256", "a.b.c.d", "", "01.2.3.4", "1.2.3.4.5", "1..3.4"]
    df = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    got = [r.ip_num for r in with_ip_number(df).collect()]
    assert got == [16777472, 16778239, 16842753, 3758096383, 0, None, None, None, None, 16909060, None, None]


def test_geolocation_bounds_gaps_and_invalid(located):
    got = {r.ip: r.province for r in located.collect()}
    assert got == {
        "1.0.1.0": "Alpha",
        "1.0.3.255": "Alpha",
        "1.1.0.1": "Beta",
        "223.255.255.255": "Alpha",
        "1.0.4.1": None,
        "1.0.4.0": "Gamma",
        "1.2.3": None,
    }


def test_revenue_by_province_adds_up(located):
    by_province = {r.province: r.revenue for r in om.revenue_by_province(located).collect()}
    total = om.revenue_total(located).collect()[0].revenue
    assert sum(by_province.values()) == total == Decimal("253.00")
    assert by_province[None] == Decimal("7.00")


def test_categories_are_exact_text(located):
    got = {r.category: (r.revenue, r.orders) for r in om.revenue_by_category(located).collect()}
    assert got["books"] == (Decimal("15.00"), 2) and got["Books"] == (Decimal("2.00"), 1) and "数码" in got


def test_order_rejects(spark):
    log = envelopes(spark, "mall_orders", [v for v, _ in BAD_ORDERS])
    assert {r.value: r.reason for r in order_rejects(log).collect()} == dict(BAD_ORDERS)


def test_range_conflicts_fail_the_load(spark):
    bad = lines(spark, RANGES + ["x|x|16777500|16777600|x|x|Inside", "x|x|20|10|x|x|Inverted"])
    with pytest.raises(RangeConflictError):
        load_ip_ranges(bad).collect()
    got = {r.line_no: r.reason for r in ip_range_rejects(bad).collect()}
    assert got == {1: "overlap", 5: "overlap", 6: "inverted"}


def test_touching_ranges_are_distinct(spark):
    touching = lines(spark, ["x|x|0|65535|x|x|A", "x|x|65536|70000|x|x|B", "x|x|70001|70001|x|x|C"])
    assert ip_range_rejects(touching).count() == 0
    assert load_ip_ranges(touching).count() == 3
