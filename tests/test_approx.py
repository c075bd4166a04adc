"""Approximate queries against brute force, within their allowed error."""

import math
import os
from collections import defaultdict

import pytest

from paystream.plans import batch
from paystream.operators import recharge_metrics as rm
from paystream.operators.recharge import recharge_facts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_distinct_payers_within_five_percent(spark, data_dir):
    exact = {r.month: r.phones for r in batch.monthly_payments(spark, data_dir).collect()}
    approx = {r.month: r.approx_phones for r in batch.approx_distinct_payers(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, month


def test_fee_quantiles_are_amounts_within_rank_error(spark, data_dir):
    t = batch.Tables(spark, data_dir)
    paid = rm.province_lookup(recharge_facts(t.recharge), t.dictionary).where("is_success")
    amounts = defaultdict(list)
    for r in paid.select("province", "paid").collect():
        amounts[r.province].append(r.paid)
    got = {r.province: r for r in batch.approx_fee_quantiles(spark, data_dir).collect()}
    assert set(got) == set(amounts)
    for province, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[province]
        assert row.successes == n
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (province, q, value)
            assert min(abs(r - target) for r in ranks) <= slack, (province, q)
