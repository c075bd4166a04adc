"""Recharge parsing, classification and metrics on hand-made rows (all made up)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paystream.functions import columns
from paystream.operators import recharge_metrics as rm
from paystream.operators.recharge import recharge_facts, recharge_records, recharge_rejects
from paystream.sources.dictionary import province_dictionary
from tests.fixtures import envelopes, lines

RECHARGE = [
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"1000","provinceCode":"100","requestId":"20190829080101"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":3000,"provinceCode":"100","requestId":"20190829080159"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"9999","chargefee":"5000","provinceCode":"100","requestId":"20190829080200"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"2000","provinceCode":"100","requestId":"20190829090000"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"9999","provinceCode":"200","requestId":"20190829080230"}',
    '{"serviceName":"otherReq","bussinessRst":"0000","chargefee":"7000","provinceCode":"200","requestId":"20190829080130"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"100","provinceCode":"998","requestId":"20190829090010"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"9999","chargefee":"100","provinceCode":"999","requestId":"20190829093000"}',
    '{"serviceName":"otherReq","requestId":"20190829100000"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"50","provinceCode":"","requestId":"20190829093030"}',
]

# deliberately broken records, made up for the test
BAD = [
    ('{"serviceName":"reChargeNotifyReq","bussinessRst":"0000"', "bad_json"),
    ("[1, 2]", "bad_json"),
    ("", "bad_json"),
    ('{"bussinessRst":"0000","requestId":"20190829080101"}', "no_service"),
    ('{"serviceName":null,"requestId":"20190829080101"}', "no_service"),
    ('{"serviceName":"otherReq","requestId":"2019082908"}', "bad_request_id"),
    ('{"serviceName":"otherReq","requestId":"201913290801"}', "bad_request_id"),
    ('{"serviceName":"otherReq"}', "bad_request_id"),
    ('{"serviceName":"reChargeNotifyReq","provinceCode":"100","requestId":"20190829080101"}', "no_result"),
    ('{"serviceName":"reChargeNotifyReq","bussinessRst":"9999","requestId":"20190829080101"}', "no_province"),
    ('{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","provinceCode":"1","requestId":"20190829080101"}', "bad_fee"),
    ('{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"N/A","provinceCode":"1","requestId":"20190829080101"}', "bad_fee"),
]

# accepted although odd: other case or a leading space is another service, so no order checks apply
ODD_ACCEPTED = [
    '{"serviceName":"RechargeNotifyReq","requestId":"20190829080101"}',
    '{"serviceName":" reChargeNotifyReq","requestId":"20190829080101"}',
    '{"requestId" : "20190829080101" , "serviceName" : "x"}',
]


@pytest.fixture(scope="module")
def facts(spark):
    return recharge_facts(envelopes(spark, "recharge-notify", RECHARGE, partitions=2)).cache()


@pytest.fixture(scope="module")
def dictionary(spark):
    return province_dictionary(lines(spark, ["100 Alpha", "200 Beta"]))


def test_totals(facts):
    assert [tuple(r) for r in rm.recharge_totals(facts).collect()] == [(8, 5, Decimal("6150.00"))]


def test_volume_per_minute(facts):
    got = {(r.minute.strftime("%H:%M"), r.record_count, r.order_count) for r in rm.volume_per_minute(facts).collect()}
    assert got == {("08:01", 3, 2), ("08:02", 2, 2), ("09:00", 2, 2), ("09:30", 2, 2), ("10:00", 1, 0)}


def test_hourly_failures_keep_zero_groups(facts, dictionary):
    got = {
        (r.province_code, r.province, r.hour.hour, r.failed_orders)
        for r in rm.province_hourly_failures(facts, dictionary).collect()
    }
    assert got == {("100", "Alpha", 8, 1), ("100", "Alpha", 9, 0), ("200", "Beta", 8, 1), ("998", "", 9, 0), ("999", "", 9, 1)}


def test_province_order_stats_merge_unknown_codes(facts, dictionary):
    got = {tuple(r) for r in rm.province_order_stats(facts, dictionary).collect()}
    assert got == {("Alpha", 4, 1, 0.3), ("Beta", 1, 1, 1.0), ("", 2, 1, 0.5)}


def test_hourly_flow(facts):
    got = {(r.hour.hour, r.successes, r.amount) for r in rm.hourly_flow(facts).collect()}
    assert got == {(8, 2, Decimal("4000.00")), (9, 3, Decimal("2150.00")), (10, 0, Decimal("0.00"))}


def test_top_provinces_drop_unknown(facts, dictionary):
    got = [tuple(r) for r in rm.top_provinces(rm.province_order_stats(facts, dictionary)).collect()]
    assert got == [(1, "Alpha", 4, 75.0), (2, "Beta", 1, 0.0)]


def test_rejects_take_first_failing_check(spark):
    log = envelopes(spark, "recharge-notify", [v for v, _ in BAD] + ODD_ACCEPTED)
    got = {r.value: r.reason for r in recharge_rejects(log).collect()}
    assert got == dict(BAD)
    accepted = recharge_records(log).collect()
    assert len(accepted) == len(ODD_ACCEPTED)
    facts = recharge_facts(log)
    assert facts.where("is_order").count() == 0


def test_copies_of_an_offset_count_once_but_retries_count(spark):
    log = envelopes(spark, "recharge-notify", RECHARGE[:2])
    copied = log.unionByName(log.limit(1))
    retried = copied.unionByName(log.limit(1).selectExpr("value", "topic", "partition", "offset + 5 AS offset", "timestamp"))
    got = rm.recharge_totals(recharge_facts(retried)).collect()[0]
    assert (got.orders, got.amount) == (3, Decimal("5000.00"))


def test_empty_input_gives_zero_row(spark):
    log = envelopes(spark, "recharge-notify", ["x"]).where("false")
    assert [tuple(r) for r in rm.recharge_totals(recharge_facts(log)).collect()] == [(0, 0, Decimal("0.00"))]


def test_half_up_rounding_is_exact(spark):
    from pyspark.sql import functions as F

    from paystream.functions.columns import half_up_tenths

    rows = spark.createDataFrame([(1, 4), (1, 8), (3, 8), (1, 3), (2, 3), (0, 5), (5, 5), (1, 0)], "n long, d long")
    got = [r[0] for r in rows.select(half_up_tenths(F.col("n"), F.col("d"), 1)).collect()]
    # 0.25 -> 0.3, 0.125 -> 0.1, 0.375 -> 0.4, 1/3 -> 0.3, 2/3 -> 0.7, 0 -> 0, 1 -> 1, no orders -> 0
    assert got == [0.3, 0.1, 0.4, 0.3, 0.7, 0.0, 1.0, 0.0]


def test_dictionary_last_line_wins_and_odd_lines(spark):
    d = province_dictionary(
        lines(spark, ["101 Arvenna", "112 Lornach", "", "112 Lornachy ", "130 Upper Vellan", "132", "127 Zhélun"])
    )
    assert dict(d.collect()) == {"101": "Arvenna", "112": "Lornachy", "130": "Upper", "127": "Zhélun"}


def test_strict_mode_raises_on_rejects(spark):
    from paystream.operators.sizing import RejectedRecords

    log = envelopes(spark, "recharge-notify", RECHARGE[:2] + ['{"broken'])
    with pytest.raises(RejectedRecords):
        recharge_records(log, strict=True)
    assert recharge_records(envelopes(spark, "recharge-notify", RECHARGE[:2]), strict=True).count() == 2


def test_dictionary_with_another_separator(spark):
    d = province_dictionary(lines(spark, ["101\tArvenna", "102\tBel crosse\t"]), separator="\t")
    assert dict(d.collect()) == {"101": "Arvenna", "102": "Bel crosse"}


def test_only_numbers_that_would_change_are_marked(spark):
    """Marking takes longer than reading a record, and hexadecimal identifiers look like exponents."""
    values = ['{"id":"RC2e4f1.5","n":5}', '{"n":[1, 2e3]}', '{"n":-0}', '{"n": 1.50}', '{"n":-1.5}']  # made up
    marked = columns._with_marked_numbers(F.col("value")) != F.col("value")
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r[0] for r in df.select(marked).collect()] == [False, True, True, True, True]
    texts = df.select(columns.json_text_fields("value", ["n"])["n"]).collect()
    assert [r[0] for r in texts] == ["5", "[1,2e3]", "-0", "1.50", "-1.5"]
