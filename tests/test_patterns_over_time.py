"""Failure episodes, expected volumes and bought-together categories against plain loops over made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from paystream.operators import order_metrics as om
from paystream.operators import recharge_metrics as rm

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_failure_episodes_of_a_busy_province(spark):
    rng, rows = random.Random(6), []
    for i in range(3_000):
        minute = START + dt.timedelta(minutes=i // 4 + (600 if i > 2_000 else 0))
        request = f"{minute:%Y%m%d%H%M}{rng.randrange(10**6):06d}"
        failed = rng.random() < 0.6 or 900 < i < 1_400
        rows += [("117" if rng.random() < 0.8 else rng.choice(["250", "999"]), request, failed)] * rng.choice([1, 1, 2])
    rows += [("117", rows[40][1], True), ("117", rows[40][1], False), ("", rows[0][1], True), (None, rows[1][1], True)]
    names = spark.createDataFrame([("117", "North"), ("250", "South")], "code string, name string")
    facts = spark.createDataFrame(rng.sample(rows, len(rows)), "province_code string, request_id string, is_failed boolean")
    orders = defaultdict(dict)
    for code, request, failed in rows:
        if code:
            orders[code][request] = orders[code].get(request, True) and failed
    want = set()
    for code, failures in orders.items():
        run = []
        for request in [*sorted(failures), None]:
            if request and failures[request]:
                run.append(request)
                continue
            if len(run) >= 3:
                want.add((code, {"117": "North", "250": "South"}.get(code, ""), run[0], run[-1], len(run)))
            run = []
    got = rm.failure_episodes(facts, names).collect()
    assert {(r.province_code, r.province, r.first_request_id, r.last_request_id, r.failed_orders) for r in got} == want
    assert max(n for *_, n in want) > 300 and len(got) == len(want)


def test_hourly_baseline_over_gaps_and_the_first_week(spark):
    rng = random.Random(7)
    hours = [h for h in range(24 * 30) if rng.random() < 0.3 and not 24 * 10 < h < 24 * 19]
    counts = {START + dt.timedelta(hours=h): rng.randrange(1, 5) for h in hours}
    rows = [(hour, True) for hour, n in counts.items() for _ in range(n)] + [(START - dt.timedelta(days=3), False)]
    want, hour = {}, min(counts)
    while hour <= max(counts):
        before = [hour - dt.timedelta(days=k) for k in range(1, 8) if hour - dt.timedelta(days=k) >= min(counts)]
        expected = sum(counts.get(b, 0) for b in before) / len(before) if before else None
        if counts.get(hour) or expected:
            want[hour.replace(tzinfo=None)] = (counts.get(hour, 0), expected)
        hour += dt.timedelta(hours=1)
    got = rm.hourly_volume_baseline(spark.createDataFrame(rows, "hour timestamp, is_order boolean")).collect()
    assert {r.hour: (r.orders, r.expected) for r in got} == want and len(got) == len(want)
    assert all(r.deviation == (None if r.expected is None else r.orders - r.expected) for r in got)


@pytest.mark.parametrize("at_once", [2, 1_000])
def test_affinity_of_a_user_with_many_categories(spark, at_once):
    rng = random.Random(8)
    bought = {("everything", f"c{i:02d}") for i in range(40)} | {(f"u{rng.randrange(20)}", f"c{rng.randrange(40):02d}") for _ in range(60)}
    orders = spark.createDataFrame([*bought, *bought, ("", "c01"), ("", "c02")], "user string, category string")
    buyers, users = Counter(category for _, category in bought), {user for user, _ in bought}
    want = {}
    for a in buyers:
        for b in buyers:
            both = sum((user, a) in bought and (user, b) in bought for user in users)
            if a < b and both:
                want[a, b] = (buyers[a], buyers[b], both, pytest.approx(both * len(users) / (buyers[a] * buyers[b])))
    got = om.category_affinity(orders, at_once).collect()
    assert {(r.category_a, r.category_b): (r.buyers_a, r.buyers_b, r.buyers_both, r.lift) for r in got} == want
    assert len(got) == len(want)
