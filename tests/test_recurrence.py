"""The legacy figure from a stream equals a plain fold, in whatever order payments arrive."""

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paystream.plans import batch, streams
from paystream.streaming.recurrence import RecurrenceTable, add_payments


class HeldState:
    """The part of a stream's group state that the figure uses."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def plain_fold(amounts):
    value = 0.0
    for k, x in enumerate(amounts, 1):
        value = (value + x) / k
    return value


@pytest.mark.parametrize("n", [1, 3, 64, 65, 500])
def test_order_of_arrival_does_not_matter(n):
    chosen = random.Random(n)
    # times repeat, so that partition and offset decide as well
    payments = [(i // 4, i % 4 // 2, i, chosen.randrange(1, 10**6) / 100) for i in range(n)]
    expected = plain_fold([x for *_, x in payments])
    arriving = chosen.sample(payments, n)
    state = HeldState()
    while arriving:
        size = chosen.randrange(1, 50)
        batch, arriving = arriving[:size], arriving[size:]
        halves = [pd.DataFrame(half, columns=["at", "partition", "offset", "x"]) for half in (batch[::2], batch[1::2]) if half]
        (result,) = add_payments(("1", "2026-01"), iter(halves), state)
    assert result["payments"][0] == n
    assert result["recurrence"][0] == pytest.approx(expected, rel=1e-12)
    assert len(state.get[1]) == min(n, 64)


def test_three_payments():
    (result,) = add_payments(
        ("1", "2026-01"), iter([pd.DataFrame({"at": [1, 2, 3], "partition": 0, "offset": [0, 1, 2], "x": [10.0, 20.0, 30.0]})]), HeldState()
    )
    assert result["recurrence"][0] == 15.0


def test_table_carries_figures_over_restarts_replays_and_late_payments(spark, tmp_path):
    chosen, start = random.Random(1), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # made-up payments of a busy phone and a quiet one
    payments = [
        (phone, month, start + dt.timedelta(seconds=i // 4), i % 2, i, chosen.randrange(1, 10**6) / 100)
        for phone, month, n in (("1", "2026-01", 150), ("2", "2026-01", 3), ("1", "2026-02", 66))
        for i in range(n)
    ]
    expected = {}
    for phone, month, *_, x in sorted(payments):
        expected.setdefault((phone, month), []).append(x)
    arriving = chosen.sample(payments, len(payments))
    # the last batch is of one month only, and every batch is replayed by a restarted job
    batches = [arriving[:100], arriving[100:180], [p for p in arriving[180:] if p[1] == "2026-02"], [p for p in arriving[180:] if p[1] != "2026-02"]]
    columns = "phone string, month string, timestamp timestamp, partition long, offset long, amount double"
    for batch_id, arrived in enumerate(batches):
        added = spark.createDataFrame(arrived, columns)
        RecurrenceTable(str(tmp_path)).add(added, batch_id)
        RecurrenceTable(str(tmp_path)).add(added, batch_id)
    RecurrenceTable(str(tmp_path)).add(added.where(F.lit(False)), len(batches))
    rows = RecurrenceTable(str(tmp_path)).read(spark).collect()
    assert {(r.phone, r.month): r.payments for r in rows} == {key: len(amounts) for key, amounts in expected.items()}
    assert {(r.phone, r.month): r.recurrence for r in rows} == pytest.approx({key: plain_fold(x) for key, x in expected.items()}, rel=1e-12)
    assert max(len(r.latest) for r in rows) == 64


def test_store_of_legacy_figures_calls_no_python_per_phone(spark, data_root, monkeypatch):
    """A Python call per phone and month of a batch took most of the time."""
    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandasWithState", None)
    folder = os.path.join(data_root, "sf0.001")
    figures = {(r.key, r.field): r.value for r in streams.legacy_payment_store(spark, folder).collect()}
    expected = {}
    for r in batch.monthly_phone_recurrence(spark, folder).collect():
        expected |= {(f"work:{r.phone}:{r.month}", "cnt"): r.payments, (f"work:{r.phone}:{r.month}", "money"): r.recurrence}
    assert figures == pytest.approx(expected, rel=1e-9)
