"""Streaming and sink queries over a folder of landed tables.

Each function lands the topic(s) it needs under a new folder in the shared
work area, runs the streaming job or sink until it has caught up, and
returns the sink's content read back. Jobs that must survive a stop are run
in two parts: the topic is landed half at a time and the same queries are
restarted from their checkpoints in between.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream import settings as S
from paystream.functions.columns import sum_amount
from paystream.operators import order_metrics as om
from paystream.operators import payment_metrics as pm
from paystream.operators import recharge_metrics as rm
from paystream.operators.orders import order_records
from paystream.operators.payments import checked_payments, payment_records
from paystream.operators.recharge import RECORD_COLUMNS, checked_recharge, facts_from_checked, recharge_facts
from paystream.operators.sizing import broadcast_if_small
from paystream.plans.batch import MAX_BROADCAST_PARTITIONS, Tables
from paystream.session import run_dir
from paystream.sinks import jdbc, kv
from paystream.sinks.landing import merge_into, read_landing
from paystream.sinks.tables import SnapshotTable, latest_values, read_batches, write_batch
from paystream.sources import positions
from paystream.sources.logs import distinct_records
from paystream.sources.topics import land_topic, longest_partition, publish_records, read_published, topic_stream
from paystream.streaming.jobs import OrderRevenue, PaymentStats, RechargeMonitor, TopicJob
from paystream.streaming.recurrence import RecurrenceTable
from paystream.streaming.runner import run_until_caught_up, skip_empty, start, stateful_session


# records one micro-batch shuffle task is sized for
RECORDS_PER_BATCH_TASK = 200_000
# records of a batch that is quicker handled in one task than spread over several
RECORDS_PER_SMALL_BATCH = 5_000
# input records per partition of the counters' state
RECORDS_PER_STATE_PARTITION = 2_000_000


class Batches(NamedTuple):
    """How a topic is read: records per partition in a landed round, rounds per batch, shuffle tasks of a batch.

    ``one_task`` tells that a batch is small enough for a single task.
    """

    records: int
    rounds: int
    tasks: int
    one_task: bool


def batches_of(longest: int, partitions: int, cap: int | None = None) -> Batches:
    """Batches for a topic whose longest partition spans ``longest`` offsets.

    ``cap`` is records per partition per trigger. Without one a batch grows
    with the backlog, since each has a fixed cost, up to a size that a batch
    can hold; a topic that would fit in one batch is halved, as it would leave
    nothing to resume.
    """
    if cap:
        records, rounds = cap, 1
    else:
        batch = min(max(S.RECORDS_PER_TRIGGER, -(-longest // S.BACKLOG_BATCHES)), S.MOST_RECORDS_PER_TRIGGER)
        records = max(1, min(max(S.RECORDS_PER_TRIGGER, -(-batch // S.FILES_PER_TRIGGER)), -(-longest // 2)))
        rounds = -(-batch // records) if longest > 2 * records else 1
        records = min(records, -(-batch // rounds))
    size = records * rounds * partitions
    return Batches(records, rounds, max(1, size // RECORDS_PER_BATCH_TASK), size <= RECORDS_PER_SMALL_BATCH)


def _in_two_parts(log: DataFrame, topic_dir: str, cap: int | None, run: Callable[[Batches], None]) -> None:
    """Land the topic half at a time; ``run`` after each half resumes from its checkpoints."""
    longest = longest_partition(log)
    batches = batches_of(longest, log.select("topic", "partition").distinct().count(), cap)
    split = max(1, -(-longest // batches.records) // 2)
    land_topic(log, topic_dir, batches.records, (None, split))
    run(batches)
    land_topic(log, topic_dir, batches.records, (split, None))
    run(batches)


def _state_partitions(log: DataFrame) -> int:
    return max(1, log.count() // RECORDS_PER_STATE_PARTITION)


def _run_job(
    job: TopicJob, log: DataFrame, cap: int | None, interval: str | None, counters_only: bool, saved: DataFrame | None = None
) -> TopicJob:
    if saved is not None:
        starts = positions.start_offsets(saved, log, job.group).persist()
        job.begin_at(starts)
        starts = broadcast_if_small(starts, MAX_BROADCAST_PARTITIONS)
        log = log.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset")).drop("start_offset")
    job.interval = interval if cap else None
    job.state_partitions = _state_partitions(log)

    def run(batches: Batches) -> None:
        job.records_per_trigger, job.rounds_per_trigger = batches.records * batches.rounds, batches.rounds
        job.batch_shuffle_partitions, job.one_task = batches.tasks, batches.one_task
        job.count_available() if counters_only else job.process_available()

    _in_two_parts(log, job.topic_dir, cap, run)
    return job


# ---- the three jobs -------------------------------------------------------
# each takes at most `cap` records per partition per interval; without a cap it runs at full speed.
# with `saved` positions it begins there, else at the earliest offsets


def recharge_job(
    spark: SparkSession,
    data_dir: str,
    cap: int | None = S.RECHARGE_RECORDS_PER_TRIGGER,
    counters_only: bool = False,
    saved: DataFrame | None = None,
) -> RechargeMonitor:
    t = Tables(spark, data_dir)
    work = run_dir(spark, "recharge_monitor")
    job = RechargeMonitor(spark, work, f"{work}/topic", t.dictionary)
    return _run_job(job, t.recharge, cap, S.RECHARGE_INTERVAL, counters_only, saved)


def order_job(
    spark: SparkSession,
    data_dir: str,
    cap: int | None = S.ORDER_RECORDS_PER_TRIGGER,
    counters_only: bool = False,
    saved: DataFrame | None = None,
) -> OrderRevenue:
    t = Tables(spark, data_dir)
    work = run_dir(spark, "order_revenue")
    job = OrderRevenue(spark, work, f"{work}/topic", t.ranges)
    return _run_job(job, t.orders, cap, S.ORDER_INTERVAL, counters_only, saved)


def payment_job(
    spark: SparkSession,
    data_dir: str,
    cap: int | None = S.PAYMENT_RECORDS_PER_TRIGGER,
    counters_only: bool = False,
    saved: DataFrame | None = None,
) -> PaymentStats:
    t = Tables(spark, data_dir)
    work = run_dir(spark, "payment_stats")
    job = PaymentStats(spark, work, f"{work}/topic")
    return _run_job(job, t.payments, cap, S.PAYMENT_INTERVAL, counters_only, saved)


def recharge_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final counter store of the recharge monitoring job."""
    return recharge_job(spark, data_dir).store()


def order_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final counter store of the shop order job."""
    return order_job(spark, data_dir).store()


def payment_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final store of the payment job: daily totals and per-phone monthly count and mean."""
    return payment_job(spark, data_dir).store()


def counter_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running counters of all three jobs, read back from their stores."""
    jobs = [job(spark, data_dir, cap=None, counters_only=True) for job in (recharge_job, order_job, payment_job)]
    stores = [job.store() for job in jobs]
    stores[2] = stores[2].where(F.col("key") == S.DAY_PAYMENT_KEY)
    return stores[0].unionByName(stores[1]).unionByName(stores[2])


def restarted_consumers(spark: SparkSession, data_dir: str, full_speed: bool = False) -> list[TopicJob]:
    """All three jobs, begun side by side at their groups' saved positions and run until they have caught up.

    Each keeps to its intake cap and clock, unless at ``full_speed``.
    """
    saved = Tables(spark, data_dir).saved.persist()
    caps = {"cap": None} if full_speed else {}
    with ThreadPoolExecutor(max_workers=3) as pool:
        running = [pool.submit(job, spark, data_dir, saved=saved, **caps) for job in (recharge_job, order_job, payment_job)]
        return [job.result() for job in running]


def restart_all_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters and read positions of all three consumers after restarting them at their saved positions."""
    stores = [job.counters.read(spark) for job in restarted_consumers(spark, data_dir)]
    return reduce(DataFrame.unionByName, stores)


# ---- key-value and relational sinks ---------------------------------------


def keyed_record_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (phone, month) hashes ``work:<phone>:<month>`` with ``cnt`` and ``money``, read back."""
    per_phone = pm.monthly_phone_average(payment_records(Tables(spark, data_dir).payments, columns=["phone", "month", "amount"]))
    rows = per_phone.select(
        F.concat(F.lit(S.PHONE_MONTH_PREFIX), "phone", F.lit(":"), "month").alias("key"),
        F.inline(
            F.array(
                F.struct(F.lit("cnt").alias("field"), F.col("payments").cast("double").alias("value")),
                F.struct(F.lit("money").alias("field"), F.col("mean").alias("value")),
            )
        ),
    )
    work = run_dir(spark, "keyed_record_sink")
    table = kv.HashTable(f"{work}/hashes", f"{work}/staging")
    table.replace_keys(rows)
    return table.read(spark)


def legacy_payment_store(spark: SparkSession, data_dir: str, cap: int | None = None) -> DataFrame:
    """Per (phone, month) hashes with ``cnt`` and the legacy ``money`` figure, kept up to date from the stream."""
    work = run_dir(spark, "legacy_payments")
    topic, figures = f"{work}/topic", RecurrenceTable(f"{work}/figures")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checked_payments(batch).persist()
        try:
            rejects = checked.where(F.col("reason").isNotNull())
            write_batch(rejects.select(*S.RECORD_KEY, "value", "reason"), f"{work}/rejects", batch_id)
            figures.add(checked.where(F.col("reason").isNull()), batch_id)
        finally:
            checked.unpersist()

    def run(batches: Batches) -> None:
        # a batch is merged with the figures so far, which can be many more than its payments
        tasks = max(batches.tasks, spark.sparkContext.defaultParallelism)
        run_until_caught_up(topic_stream(spark, topic, batches.rounds), skip_empty(handle, tasks), f"{work}/checkpoint")

    _in_two_parts(Tables(spark, data_dir).payments, topic, cap, run)
    fields = F.array(
        F.struct(F.lit("cnt").alias("field"), F.col("payments").cast("double").alias("value")),
        F.struct(F.lit("money").alias("field"), F.col("recurrence").alias("value")),
    )
    key = F.concat(F.lit(S.PHONE_MONTH_PREFIX), "phone", F.lit(":"), "month").alias("key")
    return figures.read(spark).select(key, F.inline(fields))


def dictionary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province dictionary written under ``dict:city`` and read back."""
    rows = Tables(spark, data_dir).dictionary.select(
        F.lit(S.DICTIONARY_KEY).alias("key"), F.col("code").alias("field"), F.col("name").alias("value")
    )
    work = run_dir(spark, "dictionary_publish")
    table = kv.HashTable(f"{work}/hashes", f"{work}/staging")
    table.replace_keys(rows)
    return table.read(spark, [S.DICTIONARY_KEY])


def _local_path(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def _embedded_database(work: str) -> tuple[str, dict[str, str]]:
    """A Derby database inside the Spark process, for local mode."""
    return f"jdbc:derby:{_local_path(work)}/derby;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def jdbc_append(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "PROVINCE_HOURLY_FAILURES",
    properties: dict[str, str] | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Per-batch hourly province failures appended to a relational table, summed back.

    Without ``url`` the table lives in an embedded Derby database inside the
    Spark process, under the work folder.
    """
    t = Tables(spark, data_dir)
    work = run_dir(spark, "jdbc_append")
    if url is None:
        url, properties = _embedded_database(work)
    properties = properties or {}
    dictionary = rm.prepare_dictionary(t.dictionary.persist())

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = rm.province_hourly_failures(recharge_facts(batch, dedupe=False), dictionary)
        jdbc.append_batch(rows, url, table, batch_id, properties)

    topic = f"{work}/topic"
    _in_two_parts(
        t.recharge, topic, cap,
        lambda batches: run_until_caught_up(
            topic_stream(spark, topic, batches.rounds), skip_empty(handle, batches.tasks), f"{work}/checkpoint"
        ),
    )
    back = jdbc.read_table(spark, url, table, properties)
    back = back.toDF(*[c.lower() for c in back.columns])
    return back.groupBy("province_code", "hour").agg(
        F.first("province").alias("province"), F.sum("failed_orders").cast("bigint").alias("failed_orders")
    )


# report name -> relational table
REPORT_TABLES = {
    "province_hourly_failures": "PROVINCE_HOURLY_FAILURES",
    "province_order_stats": "PROVINCE_ORDER_COUNTS",
    "hourly_flow": "HOURLY_FLOW",
}


def recharge_report_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    cap: int | None = None,
) -> DataFrame:
    """The three recharge reports kept in relational tables from the stream, read back as one list.

    Every batch replaces its own rows in all three tables in one transaction;
    its rejected records are quarantined in a table of their own. Without
    ``url`` the tables live in an embedded Derby database, as in ``jdbc_append``.
    """
    t = Tables(spark, data_dir)
    work = run_dir(spark, "recharge_reports")
    if url is None:
        url, properties = _embedded_database(work)
    properties = properties or {}
    dictionary = rm.prepare_dictionary(t.dictionary.persist())

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = checked_recharge(batch).persist()
        try:
            rejects = checked.where(F.col("reason").isNotNull()).select(*S.RECORD_KEY, "value", "reason")
            write_batch(rejects, f"{work}/rejects", batch_id)
            facts = facts_from_checked(checked, dedupe=False)
            reports = {
                "province_hourly_failures": rm.province_hourly_failures(facts, dictionary),
                "province_order_stats": rm.province_order_counts(facts, dictionary),
                # not every database has decimals of 38 digits
                "hourly_flow": rm.hourly_flow(facts).withColumn("amount", F.col("amount").cast("decimal(31,2)")),
            }
            jdbc.replace_batch({REPORT_TABLES[name]: rows for name, rows in reports.items()}, url, batch_id, properties)
        finally:
            checked.unpersist()

    topic = f"{work}/topic"
    _in_two_parts(
        t.recharge, topic, cap,
        lambda batches: run_until_caught_up(
            topic_stream(spark, topic, batches.rounds), skip_empty(handle, batches.tasks), f"{work}/checkpoint"
        ),
    )
    return recharge_reports(spark, url, properties)


def recharge_reports(spark: SparkSession, url: str, properties: dict[str, str]) -> DataFrame:
    """The three report tables combined over their batches, in one list; other reports' columns are null."""
    failures, orders, flow = (jdbc.read_table(spark, url, table, properties) for table in REPORT_TABLES.values())
    total = {c: F.sum(c).cast("bigint").alias(c) for c in ("failed_orders", "orders", "successes")}
    reports = {
        "province_hourly_failures": failures.groupBy("province_code", "hour").agg(
            F.first("province").alias("province"), total["failed_orders"]
        ),
        "province_order_stats": rm.with_failed_ratio(orders.groupBy("province").agg(total["orders"], total["failed_orders"])),
        "hourly_flow": flow.groupBy("hour").agg(total["successes"], sum_amount("amount").alias("amount")),
    }
    columns = {
        "province_code": "string", "province": "string", "hour": "timestamp", "orders": "bigint", "failed_orders": "bigint",
        "failed_ratio": "double", "successes": "bigint", "amount": "decimal(38,2)",
    }
    listed = [
        rows.select(
            F.lit(name).alias("report"),
            *[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()],
        )
        for name, rows in reports.items()
    ]
    return reduce(DataFrame.unionByName, listed)


# ---- per-batch deltas and cumulative snapshots ----------------------------


def _recharge_batches(
    spark: SparkSession, data_dir: str, name: str, handle, cap: int | None = None, interval: str | None = None
) -> str:
    t = Tables(spark, data_dir)
    work = run_dir(spark, name)
    topic = f"{work}/topic"
    _in_two_parts(
        t.recharge, topic, cap,
        lambda batches: run_until_caught_up(
            topic_stream(spark, topic, batches.rounds),
            skip_empty(handle(work), batches.tasks, reads_once=not batches.one_task, one_task=batches.one_task),
            f"{work}/checkpoint",
            processing_time=interval,
        ),
    )
    return work


def stream_batch_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch hourly province failures, summed over batches."""
    dictionary = rm.prepare_dictionary(Tables(spark, data_dir).dictionary.persist())

    def handle(work):
        def write(batch: DataFrame, batch_id: int) -> None:
            write_batch(rm.province_hourly_failures(recharge_facts(batch, dedupe=False), dictionary), f"{work}/deltas", batch_id)

        return write

    work = _recharge_batches(spark, data_dir, "stream_batch_deltas", handle)
    return (
        read_batches(spark, f"{work}/deltas")
        .groupBy("province_code", "hour")
        .agg(F.first("province").alias("province"), F.sum("failed_orders").cast("bigint").alias("failed_orders"))
    )


def cumulative_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly flow deltas merged batch by batch into a cumulative snapshot."""
    holder = {}

    def handle(work):
        holder["snap"] = SnapshotTable(f"{work}/snapshots", ["hour"], {"successes": "sum", "amount": "sum"})

        def merge(batch: DataFrame, batch_id: int) -> None:
            holder["snap"].apply(rm.hourly_flow(recharge_facts(batch, dedupe=False)), batch_id)

        return merge

    _recharge_batches(spark, data_dir, "cumulative_upsert", handle)
    return holder["snap"].final(spark).select("hour", "successes", "amount")


def cumulative_province_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province order deltas merged into cumulative counts; the ratio recomputed from the sums."""
    dictionary = rm.prepare_dictionary(Tables(spark, data_dir).dictionary.persist())
    holder = {}

    def handle(work):
        holder["snap"] = SnapshotTable(f"{work}/snapshots", ["province"], {"orders": "sum", "failed_orders": "sum"})

        def merge(batch: DataFrame, batch_id: int) -> None:
            holder["snap"].apply(rm.province_order_counts(recharge_facts(batch, dedupe=False), dictionary), batch_id)

        return merge

    _recharge_batches(spark, data_dir, "cumulative_province_stats", handle)
    return rm.with_failed_ratio(holder["snap"].final(spark)).select("province", "orders", "failed_orders", "failed_ratio")


def stream_rate_limited(spark: SparkSession, data_dir: str, cap: int = S.RECHARGE_RECORDS_PER_TRIGGER) -> DataFrame:
    """Recharge totals reached at ``cap`` records per partition per second, with the batch count."""
    holder = {}

    def handle(work):
        holder["snap"] = SnapshotTable(
            f"{work}/snapshots", ["_one"], {"orders": "sum", "successes": "sum", "amount": "sum", "batches": "sum"}
        )

        def merge(batch: DataFrame, batch_id: int) -> None:
            delta = rm.recharge_totals(recharge_facts(batch, dedupe=False)).select(
                F.lit(1).alias("_one"), "*", F.lit(1).cast("bigint").alias("batches")
            )
            holder["snap"].apply(delta, batch_id)

        return merge

    _recharge_batches(spark, data_dir, "stream_rate_limited", handle, cap=cap, interval=S.RECHARGE_INTERVAL)
    return holder["snap"].final(spark).select("orders", "successes", "amount", "batches")


# ---- native stateful streaming aggregations --------------------------------


def _running(
    spark: SparkSession, log: DataFrame, name: str, aggregate, keys: list[str], cap: int | None = None
) -> DataFrame:
    """Run a stateful aggregation in update mode over a landed topic, stopping and resuming once.

    No watermark: every record updates its own group however late it is,
    and the state store, restored from the checkpoint, keeps every group.
    Each batch writes the groups it changed, with absolute values.
    """
    work = run_dir(spark, name)
    topic = f"{work}/topic"
    session = stateful_session(spark, _state_partitions(log))

    def write(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, f"{work}/changes", batch_id)

    _in_two_parts(
        log, topic, cap,
        lambda batches: run_until_caught_up(
            aggregate(topic_stream(session, topic, batches.rounds)), skip_empty(write), f"{work}/checkpoint", output_mode="update"
        ),
    )
    return latest_values(read_batches(spark, f"{work}/changes"), keys)


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute volume kept as a running streaming aggregate."""

    def per_minute(stream: DataFrame) -> DataFrame:
        return rm.volume_per_minute(recharge_facts(stream, dedupe=False))

    return _running(spark, Tables(spark, data_dir).recharge, "stream_running_totals", per_minute, ["minute"]).select(
        "minute", "record_count", "order_count"
    )


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly flow kept over a stream in offset order, late records updating their own hour."""

    def per_hour(stream: DataFrame) -> DataFrame:
        return rm.hourly_flow(recharge_facts(stream, dedupe=False))

    return _running(spark, Tables(spark, data_dir).recharge, "stream_late_records", per_hour, ["hour"]).select(
        "hour", "successes", "amount"
    )


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category over the order stream, stopped midway and resumed from its checkpoint."""

    def per_category(stream: DataFrame) -> DataFrame:
        return om.revenue_by_category(order_records(stream, dedupe=False))

    return _running(spark, Tables(spark, data_dir).orders, "stream_resume", per_category, ["category"]).select(
        "category", "revenue", "orders"
    )


def stream_top_provinces(spark: SparkSession, data_dir: str, cap: int | None = None) -> DataFrame:
    """Top-10 provinces re-ranked after every batch over all records read so far.

    The stream keeps order and failure counts per province code (complete
    output mode, one row per code); each batch names and ranks that small
    table and writes the whole ranking.
    """
    t = Tables(spark, data_dir)
    dictionary = rm.prepare_dictionary(t.dictionary.persist())
    work = run_dir(spark, "stream_top_provinces")
    topic = f"{work}/topic"

    def counts(stream: DataFrame) -> DataFrame:
        return rm.code_order_counts(recharge_facts(stream, dedupe=False))

    def rank(all_counts: DataFrame, batch_id: int) -> None:
        write_batch(rm.top_provinces(rm.named_order_counts(all_counts, dictionary)), f"{work}/rankings", batch_id)

    session = stateful_session(spark, _state_partitions(t.recharge))
    _in_two_parts(
        t.recharge, topic, cap,
        lambda batches: run_until_caught_up(
            counts(topic_stream(session, topic, batches.rounds)), skip_empty(rank), f"{work}/checkpoint", output_mode="complete"
        ),
    )
    rankings = read_batches(spark, f"{work}/rankings")
    last = rankings.agg(F.max("batch_id")).collect()[0][0]
    return rankings.where(F.col("batch_id") == last).select("rank", "province", "orders", "success_pct")


# ---- topics, landing tables, restarts ---------------------------------------


def topic_stream_read(spark: SparkSession, data_dir: str, cap: int | None = None) -> DataFrame:
    """Every landed topic read as a stream from its earliest offsets, each record once."""
    t = Tables(spark, data_dir)
    work = run_dir(spark, "topic_stream_read")
    topic = f"{work}/topic"
    logs = t.all_logs

    def deliver(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work}/delivered", batch_id)

    _in_two_parts(
        logs, topic, cap,
        lambda batches: run_until_caught_up(
            topic_stream(spark, topic, batches.rounds), skip_empty(deliver, batches.tasks), f"{work}/checkpoint"
        ),
    )
    return read_batches(spark, f"{work}/delivered").select("topic", "partition", "offset", "value", "timestamp")


def log_ingest(spark: SparkSession, data_dir: str, targets: dict[str, str] | None = None) -> DataFrame:
    """Each record value of the recharge and order logs published unchanged to a target topic.

    ``targets`` maps a source topic to its target topic; a source missing
    from it publishes under its own name. All records go out in one write,
    partitioned by target topic.
    """
    t = Tables(spark, data_dir)
    work = run_dir(spark, "log_ingest")
    records = distinct_records(
        t.recharge.select("topic", "partition", "offset", "value").unionByName(
            t.orders.select("topic", "partition", "offset", "value")
        )
    )
    target = F.col("topic")
    for source, name in (targets or {}).items():
        target = F.when(F.col("topic") == source, F.lit(name)).otherwise(target)
    publish_records(records.select(target.alias("target"), "value"), f"{work}/topics")
    return read_published(spark, f"{work}/topics")


def _landing_merge(spark: SparkSession, log: DataFrame, name: str, typed, checked, columns) -> DataFrame:
    """Load ``log`` twice into a landing table: everything, then the later half again."""
    work = run_dir(spark, name)
    extents = log.groupBy("topic", "partition").agg(
        ((F.min("offset") + F.max("offset")) / 2).alias("_middle")
    )
    later_half = log.join(broadcast_if_small(extents, MAX_BROADCAST_PARTITIONS), ["topic", "partition"]).where(F.col("offset") >= F.col("_middle"))
    for load, part in enumerate((log, later_half.drop("_middle"))):
        merge_into(typed(part), f"{work}/landing", f"{work}/staging/{load}")
        write_batch(
            checked(part).where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason"),
            f"{work}/rejects",
            load,
        )
    return read_landing(spark, f"{work}/landing", list(columns))


def recharge_landing_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed recharge records landed by key-merging two overlapping loads."""
    from paystream.operators.recharge import recharge_records

    return _landing_merge(
        spark, Tables(spark, data_dir).recharge, "recharge_landing_merge", recharge_records, checked_recharge, RECORD_COLUMNS
    )


def payment_landing_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payments landed by key-merging two overlapping loads."""
    from paystream.operators.payments import RECORD_COLUMNS as PAYMENT_COLUMNS

    return _landing_merge(
        spark, Tables(spark, data_dir).payments, "payment_landing_merge", payment_records, checked_payments, PAYMENT_COLUMNS
    )


def resume_from_saved_offsets(spark: SparkSession, data_dir: str, group: str = S.RECHARGE_GROUP, cap: int | None = None) -> DataFrame:
    """Restart the recharge job as ``group`` from its saved positions and total what it reads.

    Every partition starts at the group's saved next offset, or at its
    earliest offset when it was never saved. After each batch the next
    offsets per partition are saved again.
    """
    t = Tables(spark, data_dir)
    work = run_dir(spark, "resume_from_saved_offsets")
    topic = f"{work}/topic"
    starts = broadcast_if_small(
        positions.resume_positions(t.saved, t.all_logs)
        .where(F.col("group_id") == group)
        .select("topic", "partition", "start_offset")
        .persist(),
        MAX_BROADCAST_PARTITIONS,
    )
    totals = SnapshotTable(f"{work}/totals", ["_one"], {"records": "sum", "orders": "sum", "successes": "sum", "amount": "sum"})

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = rm.recharge_read_totals(checked_recharge(batch)).select(F.lit(1).alias("_one"), "*")
        totals.apply(delta, batch_id)
        # the next offsets per partition read in this batch: the saved positions
        progress = positions.consumption_progress(batch).withColumn("group_id", F.lit(group))
        write_batch(progress, f"{work}/progress", batch_id)

    unread = (
        t.recharge.join(starts, ["topic", "partition"])
        .where(F.col("offset") >= F.col("start_offset"))
        .drop("start_offset")
    )
    _in_two_parts(
        unread, topic, cap,
        lambda batches: run_until_caught_up(
            topic_stream(spark, topic, batches.rounds), skip_empty(handle, batches.tasks), f"{work}/checkpoint"
        ),
    )
    final = totals.final(spark)
    if final is None:
        return spark.range(1).select(
            *[F.lit(0).cast("bigint").alias(c) for c in ("records", "orders", "successes")],
            F.lit(0).cast("decimal(38,2)").alias("amount"),
        )
    return final.select("records", "orders", "successes", "amount")
