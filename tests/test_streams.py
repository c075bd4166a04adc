"""Streams and sinks end where the batch queries are, across stops, restarts and replays."""

import json
import math
import os
import time

import pytest
from pyspark.sql import functions as F

from paystream import settings as S
from paystream.operators import order_metrics as om
from paystream.operators import payment_metrics as pm
from paystream.operators import recharge_metrics as rm
from paystream.operators.orders import located_orders
from paystream.operators.payments import payment_records
from paystream.operators.recharge import recharge_facts
from paystream.plans import batch, streams
from paystream.sinks.tables import SnapshotTable, write_batch
from paystream.sources.topics import land_topic, topic_stream
from paystream.streaming.runner import run_until_caught_up, skip_empty
from tests.compare import diff

FOLDERS = ["sf0.001", "odd"]


def rows(df):
    return df.collect()


def same(a, b):
    problems = diff(rows(a), rows(b))
    assert not problems, problems


@pytest.fixture(scope="module", params=FOLDERS)
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_running_totals_equal_batch(spark, data_dir):
    same(streams.stream_running_totals(spark, data_dir), batch.volume_per_minute(spark, data_dir))


def test_late_records_equal_batch(spark, data_dir):
    same(streams.stream_late_records(spark, data_dir), batch.hourly_flow(spark, data_dir))


def test_resumed_category_revenue_equals_batch(spark, data_dir):
    same(streams.stream_resume(spark, data_dir), batch.revenue_by_category(spark, data_dir))


def test_streamed_ranking_equals_batch(spark, data_dir):
    same(streams.stream_top_provinces(spark, data_dir), batch.top_provinces(spark, data_dir))


def test_batch_deltas_sum_to_batch(spark, data_dir):
    same(streams.stream_batch_deltas(spark, data_dir), batch.province_hourly_failures(spark, data_dir))


def test_jdbc_append_sums_to_batch(spark, data_dir):
    got = streams.jdbc_append(spark, data_dir).select("province_code", "hour", "province", "failed_orders")
    same(got, batch.province_hourly_failures(spark, data_dir))


def test_report_database_equals_batch(spark, data_dir):
    got = streams.recharge_report_database(spark, data_dir).cache()
    for report in ("province_hourly_failures", "province_order_stats", "hourly_flow"):
        want = getattr(batch, report)(spark, data_dir)
        same(got.where(F.col("report") == report).select(*want.columns), want)


def test_cumulative_snapshots_equal_batch(spark, data_dir):
    same(streams.cumulative_upsert(spark, data_dir), batch.hourly_flow(spark, data_dir))
    same(streams.cumulative_province_stats(spark, data_dir), batch.province_order_stats(spark, data_dir))


def test_rate_limited_totals_and_batches(spark, data_dir):
    got = streams.stream_rate_limited(spark, data_dir).collect()[0]
    want = batch.recharge_totals(spark, data_dir).collect()[0]
    assert (got.orders, got.successes, got.amount) == tuple(want)
    recharge = batch.Tables(spark, data_dir).recharge
    fullest = recharge.select("partition", "offset").distinct().groupBy("partition").count().agg(F.max("count")).collect()[0][0]
    assert got.batches >= math.ceil(fullest / S.RECHARGE_RECORDS_PER_TRIGGER)


def test_landing_merges_equal_parse(spark, data_dir):
    same(streams.recharge_landing_merge(spark, data_dir), batch.recharge_parse(spark, data_dir))
    same(streams.payment_landing_merge(spark, data_dir), batch.payment_parse(spark, data_dir))


def test_topic_read_delivers_each_offset_once(spark, data_dir):
    got = streams.topic_stream_read(spark, data_dir)
    want = batch.Tables(spark, data_dir).all_logs.dropDuplicates(["topic", "partition", "offset"])
    same(got, want)


def test_topic_is_delivered_in_offset_order(spark, data_dir, tmp_path):
    topic, log = str(tmp_path / "topic"), batch.Tables(spark, data_dir).recharge
    land_topic(log, topic, 20, (None, 7))
    land_topic(log, topic, 20, (7, None))
    seen = []

    def note(delivered, batch_id):
        seen.append(delivered.groupBy("partition").agg(F.min("offset"), F.max("offset"), F.count("*")).collect())

    run_until_caught_up(topic_stream(spark, topic), note, str(tmp_path / "checkpoint"))
    last = {}
    for partition, low, high, n in (row for rows_of_batch in seen for row in rows_of_batch):
        assert n <= 20 and low > last.get(partition, -1)
        last[partition] = high
    assert last == {r.partition: r.top for r in log.groupBy("partition").agg(F.max("offset").alias("top")).collect()}


def test_rounds_of_a_topic_are_landed_side_by_side(spark, data_dir, tmp_path):
    land_topic(batch.Tables(spark, data_dir).recharge, str(tmp_path / "topic"), 20)
    files = list((tmp_path / "topic").glob("round=*/*.parquet"))
    assert len(files) == len({f.parent for f in files}) > 8
    assert len({f.name.split("-")[1] for f in files}) > 2  # numbers of the tasks that wrote them


def test_log_ingest_keeps_every_record(spark, data_dir):
    t = batch.Tables(spark, data_dir)
    want = t.recharge.unionByName(t.orders).dropDuplicates(["topic", "partition", "offset"]).select("topic", "value")
    same(streams.log_ingest(spark, data_dir), want)


def test_resume_from_saved_offsets_equals_batch_restart(spark, data_dir):
    same(streams.resume_from_saved_offsets(spark, data_dir), batch.resume_from_saved_offsets_batch(spark, data_dir))


def _store(df):
    return {(r.key, r.field): r.value for r in df.collect()}


def test_recharge_job_store(spark, data_dir):
    job = streams.recharge_job(spark, data_dir)
    store = _store(job.store())
    totals = batch.recharge_totals(spark, data_dir).collect()[0]
    assert store[(S.FACTS_KEY, "orderCount")] == totals.orders
    assert store[(S.FACTS_KEY, "orderSucCount")] == totals.successes
    assert store[(S.FACTS_KEY, "paymentSum")] == pytest.approx(float(totals.amount))
    minutes = {r.minute.strftime("%Y%m%d%H%M"): r.record_count for r in batch.volume_per_minute(spark, data_dir).collect()}
    assert {f: v for (k, f), v in store.items() if k == S.PER_MINUTE_KEY} == minutes
    # the per-batch delta tables add up to the batch queries
    deltas = spark.read.parquet(job.hourly_failures_path).groupBy("province_code", "hour").agg(
        F.first("province").alias("province"), F.sum("failed_orders").cast("bigint").alias("failed_orders")
    )
    same(deltas, batch.province_hourly_failures(spark, data_dir))
    rejects = job.rejects().drop("batch_id")
    same(rejects, batch.recharge_rejects_query(spark, data_dir))
    progress = job.saved_positions().select("topic", "partition", "next_offset")
    same(progress, batch.Tables(spark, data_dir).recharge.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("n")))


def test_order_job_store(spark, data_dir):
    store = _store(streams.order_job(spark, data_dir).store())
    total = batch.revenue_total(spark, data_dir).collect()[0].revenue
    assert store[(S.ORDER_FEE_KEY, "allFee")] == pytest.approx(float(total))
    by_category = {r.category: float(r.revenue) for r in batch.revenue_by_category(spark, data_dir).collect()}
    assert {f: v for (k, f), v in store.items() if k == S.ORDER_CATEGORY_KEY} == pytest.approx(by_category)
    by_province = {r.province or "": float(r.revenue) for r in batch.revenue_by_province(spark, data_dir).collect()}
    assert {f: v for (k, f), v in store.items() if k == S.ORDER_PROVINCE_KEY} == pytest.approx(by_province)


def test_payment_job_store(spark, data_dir):
    store = _store(streams.payment_job(spark, data_dir).store())
    days = {str(r.day): float(r.amount) for r in batch.daily_payments(spark, data_dir).collect()}
    assert {f: v for (k, f), v in store.items() if k == S.DAY_PAYMENT_KEY} == pytest.approx(days)
    for r in batch.monthly_phone_average(spark, data_dir).collect():
        key = f"{S.PHONE_MONTH_PREFIX}{r.phone}:{r.month}"
        assert store[(key, "cnt")] == r.payments
        assert store[(key, "money")] == pytest.approx(r.mean)


def test_counter_sink_equals_batch(spark, data_dir):
    store = _store(streams.counter_sink(spark, data_dir))
    totals = batch.recharge_totals(spark, data_dir).collect()[0]
    want = {(S.FACTS_KEY, "orderCount"): totals.orders, (S.FACTS_KEY, "orderSucCount"): totals.successes}
    want[S.FACTS_KEY, "paymentSum"] = float(totals.amount)
    for r in batch.volume_per_minute(spark, data_dir).collect():
        want[S.PER_MINUTE_KEY, r.minute.strftime("%Y%m%d%H%M")] = r.record_count
    want[S.ORDER_FEE_KEY, "allFee"] = float(batch.revenue_total(spark, data_dir).collect()[0].revenue)
    for r in batch.revenue_by_category(spark, data_dir).collect():
        want[S.ORDER_CATEGORY_KEY, r.category] = float(r.revenue)
    for r in batch.revenue_by_province(spark, data_dir).collect():
        want[S.ORDER_PROVINCE_KEY, r.province or ""] = float(r.revenue)
    for r in batch.daily_payments(spark, data_dir).collect():
        want[S.DAY_PAYMENT_KEY, str(r.day)] = float(r.amount)
    assert store == pytest.approx(want)


def _read_from_saved(t, log, group):
    """Each record once that a group reads after its saved positions, and the positions it ends at."""
    saved = {(r.topic, r.partition): r.next_offset for r in t.saved.where(F.col("group_id") == group).collect()}
    ends = {(r.topic, r.partition): r.top for r in log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("top")).collect()}
    unread = F.lit(True)
    for (topic, partition), start in saved.items():
        unread &= ~((F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") < start))
    fields = {(f"offsets:{group}", f"{t}-{p}"): max(end, saved.get((t, p), 0)) for (t, p), end in ends.items()}
    return log.where(unread), fields


def test_restarted_consumers_count_only_unread_records(spark, data_dir):
    t = batch.Tables(spark, data_dir)
    jobs = streams.restarted_consumers(spark, data_dir, full_speed=True)
    recharge, want = _read_from_saved(t, t.recharge, S.RECHARGE_GROUP)
    facts = recharge_facts(recharge)
    totals = rm.recharge_totals(facts).first()
    want |= {(S.FACTS_KEY, "orderCount"): totals.orders, (S.FACTS_KEY, "orderSucCount"): totals.successes}
    want[S.FACTS_KEY, "paymentSum"] = float(totals.amount)
    want |= {(S.PER_MINUTE_KEY, r.minute.strftime("%Y%m%d%H%M")): r.record_count for r in rm.volume_per_minute(facts).collect()}
    assert _store(jobs[0].counters.read(spark)) == pytest.approx(want)
    orders, want = _read_from_saved(t, t.orders, S.ORDER_GROUP)
    located = located_orders(orders, t.ranges).cache()
    want[S.ORDER_FEE_KEY, "allFee"] = float(om.revenue_total(located).first().revenue)
    want |= {(S.ORDER_CATEGORY_KEY, r.category): float(r.revenue) for r in om.revenue_by_category(located).collect()}
    want |= {(S.ORDER_PROVINCE_KEY, r.province or ""): float(r.revenue) for r in om.revenue_by_province(located).collect()}
    assert _store(jobs[1].counters.read(spark)) == pytest.approx(want)
    payments, want = _read_from_saved(t, t.payments, S.PAYMENT_GROUP)
    payments = payment_records(payments)
    want |= {(S.DAY_PAYMENT_KEY, str(r.day)): float(r.amount) for r in pm.daily_payments(payments).collect()}
    for r in pm.monthly_phone_average(payments).collect():
        want[f"{S.PHONE_MONTH_PREFIX}{r.phone}:{r.month}", "cnt"] = r.payments
        want[f"{S.PHONE_MONTH_PREFIX}{r.phone}:{r.month}", "money"] = r.mean
    assert _store(jobs[2].counters.read(spark)) == pytest.approx(want)


def test_hash_sinks_read_back(spark, data_dir):
    dictionary = {r.code: r.name for r in batch.province_dictionary(spark, data_dir).collect()}
    assert {r.field: r.value for r in streams.dictionary_publish(spark, data_dir).collect()} == dictionary
    records = _store(streams.keyed_record_sink(spark, data_dir))
    per_phone = batch.monthly_phone_average(spark, data_dir).collect()
    assert len(records) == 2 * len(per_phone)
    for r in per_phone:
        key = f"{S.PHONE_MONTH_PREFIX}{r.phone}:{r.month}"
        assert records[(key, "cnt")] == r.payments
        assert records[(key, "money")] == pytest.approx(r.mean)


def test_snapshot_replay_changes_nothing(spark, tmp_path):
    snap = SnapshotTable(str(tmp_path / "snap"), ["k"], {"n": "sum"})
    delta = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    snap.apply(delta, 0)
    snap.apply(delta, 1)
    snap.apply(delta, 1)  # a replayed batch
    assert dict(snap.final(spark).collect()) == {"a": 2, "b": 4}


def test_batch_rows_replaced_on_replay(spark, tmp_path):
    path = str(tmp_path / "deltas")
    write_batch(spark.createDataFrame([(1,)], "x long"), path, 3)
    write_batch(spark.createDataFrame([(2,)], "x long"), path, 3)
    assert [r.x for r in spark.read.parquet(path).collect()] == [2]


def test_batches_grow_with_a_long_backlog():
    """Each batch has a fixed cost, so a hundredfold backlog must not take a hundred times as many."""

    def count(longest):
        batches = streams.batches_of(longest, 4)
        assert 0 < batches.records * batches.rounds <= S.MOST_RECORDS_PER_TRIGGER
        return -(-longest // (batches.records * batches.rounds))

    assert [count(n) for n in (2, 40, 5_000)] == [2, 2, 2]
    assert count(38_000) == 8
    assert all(count(n) <= 2 * S.BACKLOG_BATCHES for n in (380_000, 3_800_000, 16_000_000))
    assert streams.batches_of(3_800_000, 4, cap=100)[:2] == (100, 1)  # a cap holds whatever the backlog


def test_a_batch_that_is_read_once_is_not_cached(spark):
    cached = []
    handler = skip_empty(lambda batch, batch_id: cached.append(batch.storageLevel.useMemory), reads_once=True)
    handler(spark.range(3), 0)
    handler(spark.range(0), 1)  # empty, so it isn't handled
    assert cached == [False]


def test_a_small_batch_is_aggregated_without_a_shuffle(spark, capsys):
    def explain(batch, batch_id):
        batch.groupBy("id").count().explain()

    skip_empty(explain, one_task=True)(spark.range(0, 8, 1, 4), 0)
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Exchange" not in plan
    assert streams.batches_of(38_000, 4, cap=100).one_task and not streams.batches_of(38_000, 4).one_task


def test_streamed_ranking_names_provinces_after_counting(spark, data_root, tmp_path, monkeypatch):
    """The dictionary meets a row per code in every batch, not a row per order."""
    named = []
    name = rm.name_provinces
    monkeypatch.setattr(rm, "name_provinces", lambda rows, dictionary: named.append(rows.columns) or name(rows, dictionary))
    streams.stream_top_provinces(spark, os.path.join(data_root, "sf0.001"))
    assert named and all(columns == ["province_code", "orders", "failed_orders"] for columns in named)


def _small_batches(monkeypatch, folder):
    """Make a small topic a long backlog, and keep the streams' folders in ``folder``."""
    for name, value in {"RECORDS_PER_TRIGGER": 5, "BACKLOG_BATCHES": 4, "FILES_PER_TRIGGER": 8}.items():
        monkeypatch.setattr(S, name, value)
    monkeypatch.setattr(streams, "run_dir", lambda spark, name: str(folder / name))


def _most_batches(folder):
    return max(sum(p.name.isdigit() for p in commits.iterdir()) for commits in folder.rglob("commits"))


@pytest.mark.parametrize(
    "query, same_as",
    [
        ("stream_running_totals", "volume_per_minute"),
        ("stream_late_records", "hourly_flow"),
        ("stream_top_provinces", "top_provinces"),
        ("cumulative_province_stats", "province_order_stats"),
        ("stream_batch_deltas", "province_hourly_failures"),
        ("cumulative_upsert", "hourly_flow"),
    ],
)
def test_a_long_backlog_takes_few_batches(spark, data_root, tmp_path, monkeypatch, query, same_as):
    _small_batches(monkeypatch, tmp_path)
    folder = os.path.join(data_root, "sf0.001")
    same(getattr(streams, query)(spark, folder), getattr(batch, same_as)(spark, folder))
    assert _most_batches(tmp_path) <= 8


def test_legacy_figures_take_few_batches_for_a_long_backlog(spark, data_root, tmp_path, monkeypatch):
    _small_batches(monkeypatch, tmp_path)
    folder = os.path.join(data_root, "sf0.001")
    store = _store(streams.legacy_payment_store(spark, folder))
    payments = payment_records(batch.Tables(spark, folder).payments).count()
    assert sum(value for (_, field), value in store.items() if field == "cnt") == payments
    assert _most_batches(tmp_path) <= 8


def test_counters_take_few_batches_for_a_long_backlog(spark, data_root, tmp_path, monkeypatch):
    _small_batches(monkeypatch, tmp_path)
    folder = os.path.join(data_root, "sf0.001")
    store = _store(streams.recharge_job(spark, folder, cap=None, counters_only=True).store())
    assert store[S.FACTS_KEY, "orderCount"] == batch.recharge_totals(spark, folder).first().orders
    assert _most_batches(tmp_path) <= 8
