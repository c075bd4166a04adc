"""Running streaming queries until they have caught up with their source.

Jobs use ``trigger(availableNow=True)``: the query reads everything present
when it starts, in as many micro-batches as the source's rate cap allows,
then stops. Starting it again with the same checkpoint resumes after the
last committed batch, which is how a stopped job restarts. With
``processing_time`` a batch starts per interval, so a cap on the records of a
batch is a rate; a continuously running deployment uses that too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _tasks_for_files(spark: SparkSession) -> int:
    """So many tasks that each of a batch's few files gets one of its own."""
    return 4 * spark.sparkContext.defaultParallelism


def stateful_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for a stateful query whose groups never expire.

    State lives in RocksDB on local disk rather than in executor memory, and
    checkpoints write only changed keys. The settings are fixed by the first
    run of a checkpoint; a session of its own keeps them from following, or
    changing, any other query's settings.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    session.conf.set("spark.sql.files.minPartitionNum", _tasks_for_files(spark))
    if state_partitions:
        session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def start(
    stream: DataFrame,
    handle_batch: BatchHandler,
    checkpoint: str,
    output_mode: str = "append",
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def await_all(queries: list[StreamingQuery], on_clock: bool = False) -> None:
    """Wait until every query has read all there is, then stop them; raise the first failure.

    Queries started with a ``processing_time`` (``on_clock``) would otherwise
    go on waiting for more.
    """
    try:
        for query in queries:
            if on_clock:
                query.processAllAvailable()
            else:
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_until_caught_up(
    stream: DataFrame,
    handle_batch: BatchHandler,
    checkpoint: str,
    output_mode: str = "append",
    processing_time: str | None = None,
) -> None:
    """Process everything available now, then stop; with ``processing_time``, a batch per interval."""
    query = start(stream, handle_batch, checkpoint, output_mode, processing_time)
    await_all([query], on_clock=processing_time is not None)


def skip_empty(
    handle_batch: BatchHandler, shuffle_partitions: int | None = None, reads_once: bool = False, one_task: bool = False
) -> BatchHandler:
    """Wrap a handler so that empty micro-batches write nothing.

    The batch is cached first, so the emptiness test and the handler's
    writes compute it (and, for a stateful query, update its state) once. A
    handler of a stateless query that ``reads_once`` needs no cache.
    ``shuffle_partitions`` sizes the handler's shuffles, which adaptive
    execution doesn't do within a stream. A small batch is handled in
    ``one_task``, which spares its aggregations their shuffles.
    """

    def handler(df: DataFrame, batch_id: int) -> None:
        if shuffle_partitions:
            # the stream runs in its own session copy, so this touches no other query
            df.sparkSession.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
            df.sparkSession.conf.set("spark.sql.files.minPartitionNum", _tasks_for_files(df.sparkSession))
        if one_task:
            df = df.coalesce(1)
        if reads_once:
            if not df.isEmpty():
                handle_batch(df, batch_id)
            return
        df.persist()
        try:
            if not df.isEmpty():
                handle_batch(df, batch_id)
        finally:
            df.unpersist()

    return handler
