"""Payment parsing and metrics on made-up rows."""

from decimal import Decimal

import pytest

from paystream.operators import payment_metrics as pm
from paystream.operators.payments import payment_records, payment_rejects
from tests.fixtures import envelopes

PAYMENTS = [
    '{"date":"2019-08-01 09:00:00","phoneNum":"10000000001","money":10}',
    '{"date":"2019-08-01 10:00:00","phoneNum":"10000000001","money":"20"}',
    '{"date":"2019-08-31 23:59:59","phoneNum":"10000000001","money":30}',
    '{"date":"2019-09-01 00:00:00","phoneNum":"10000000001","money":40}',
    '{"date":"2019-08-01 11:00:00","phoneNum":"10000000002","money":5.5}',
    '{"date":"2019-08-01 11:00:00","phoneNum":" 10000000002","money":"1.25","channel":"wallet"}',
]

# deliberately broken records, made up for the test
BAD = [
    ('{"date":"2019-08","phoneNum":"1","money":1}', "bad_date"),
    ('{"date":"2019/08/01 10:00:00","phoneNum":"1","money":1}', "bad_date"),
    ('{"phoneNum":"1","money":1}', "bad_date"),
    ('{"date":"2019-08-01 10:00:00","phoneNum":null,"money":1}', "no_phone"),
    ('{"date":"2019-08-01 10:00:00","money":1}', "no_phone"),
    ('{"date":"2019-08-01 10:00:00","phoneNum":"1","money":"abc"}', "bad_money"),
    ('{"date":"2019-08-01 10:00:00","phoneNum":"1"}', "bad_money"),
    ('{"date":"2019-08-01 10:00:00","phoneNum":"1","mon', "bad_json"),
    ('{"date":"2019-08-01 10:00:00","phoneNum":"1","money":"1e3"}', "bad_money"),
    ('{"date":"2019-08-01 10:00:00","phoneNum":"1","money":1}] x', "bad_json"),
    ('{"date":"2019-08-01 10:00:00","phoneNum":"1","money":1}],[{"money":2}', "bad_json"),
    ('{"date":"2019-08-01 10:00:00","phoneNum":"1","money":01.5}', "bad_json"),
]


@pytest.fixture(scope="module")
def payments(spark):
    return payment_records(envelopes(spark, "pay_json", PAYMENTS), with_timestamp=True).cache()


def test_daily(payments):
    got = {(str(r.day), r.amount, r.payments) for r in pm.daily_payments(payments).collect()}
    assert got == {
        ("2019-08-01", Decimal("36.75"), 4),
        ("2019-08-31", Decimal("30.00"), 1),
        ("2019-09-01", Decimal("40.00"), 1),
    }


def test_monthly_mean_and_legacy_recurrence(payments):
    mean = {(r.phone, r.month): (r.payments, r.mean) for r in pm.monthly_phone_average(payments).collect()}
    legacy = {(r.phone, r.month): r.recurrence for r in pm.monthly_phone_recurrence(payments).collect()}
    assert mean[("10000000001", "2019-08")] == (3, 20.0)
    assert legacy[("10000000001", "2019-08")] == 15.0
    assert legacy[("10000000001", "2019-09")] == 40.0
    assert legacy[(" 10000000002", "2019-08")] == 1.25


def _fold(xs):
    v = 0.0
    for k, x in enumerate(xs, start=1):
        v = (v + x) / k
    return v


def test_recurrence_over_long_groups_equals_the_full_fold(spark):
    # 300 payments of one phone in one month, longer than the folded tail
    amounts = [round(1 + (i * 37 % 101) / 7, 2) for i in range(300)]
    values = [f'{{"date":"2019-08-01 10:00:00","phoneNum":"7","money":{a}}}' for a in amounts]
    got = pm.monthly_phone_recurrence(payment_records(envelopes(spark, "pay_json", values), with_timestamp=True))
    row = got.collect()[0]
    assert row.payments == 300
    assert row.recurrence == _fold([float(Decimal(str(a)).quantize(Decimal("0.01"))) for a in amounts])


def test_rejects(spark):
    log = envelopes(spark, "pay_json", [v for v, _ in BAD])
    assert {r.value: r.reason for r in payment_rejects(log).collect()} == dict(BAD)


def test_top_phones_break_ties_by_phone(spark):
    values = [f'{{"date":"2019-08-0{1 + i % 3} 10:00:00","phoneNum":"{p}","money":5}}' for i, p in enumerate("abcdefghijklm")]
    per_phone = pm.monthly_phone_average(payment_records(envelopes(spark, "pay_json", values)))
    got = [(r.rank, r.phone) for r in pm.top_phones_by_month(per_phone).orderBy("rank").collect()]
    assert got == [(i + 1, p) for i, p in enumerate("abcdefghij")]


def test_monthly_distinct_phones_and_estimate(payments):
    exact = {r.month: r.phones for r in pm.monthly_payments(payments).collect()}
    approx = {r.month: r.approx_phones for r in pm.approx_distinct_payers(payments).collect()}
    assert exact == {"2019-08": 3, "2019-09": 1}
    assert approx == {"2019-08": 3.0, "2019-09": 1.0}


def test_recurrence_keeps_an_early_payment_before_many_zeros(spark):
    amounts = ["37.50"] + ["0.00"] * 100
    values = [f'{{"date": "2026-01-05 08:00:00", "phoneNum": "1", "money": "{a}"}}' for a in amounts]
    row = pm.monthly_phone_recurrence(payment_records(envelopes(spark, "pay_json", values), with_timestamp=True)).first()
    assert row.recurrence > 0 and abs(row.recurrence / _fold([float(a) for a in amounts]) - 1) < 1e-9


def test_only_one_whole_json_object_is_accepted(spark):
    good = '{"date": "2026-01-05 08:00:00", "phoneNum": "1", "money": 2}'
    # made-up broken records
    broken = [good + " trailing", good + good, good + "," + good, good.replace('"', "'"), f"[{good}]", "null", "", "5"]
    log = envelopes(spark, "pay_json", [good, *broken])
    assert payment_records(log).count() == 1
    assert [r.reason for r in payment_rejects(log).collect()] == ["bad_json"] * len(broken)


def test_bare_numbers_are_read_exactly(spark):
    numbers = ["100000000.5", "12345678901.25", "1.5E10", "1e3", "0.0001", "-2.50", "7"]
    record = '{"date":"2019-08-01 10:00:00","note":"at 1.5, \\"2.5\\"","phoneNum":13.50,"money":%s}'
    got = payment_records(envelopes(spark, "pay_json", [record % n for n in numbers])).orderBy("offset").collect()
    assert [r.amount for r in got] == [Decimal(n).quantize(Decimal("0.01")) for n in numbers]
    assert {r.phone for r in got} == {"13.50"}
