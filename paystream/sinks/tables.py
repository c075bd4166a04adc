"""Replay-safe tables written by micro-batches.

Every micro-batch writes its own ``batch_id=<n>`` folder and overwrites it
when the batch is replayed, so a batch counts once however often it runs.

* ``write_batch`` / ``read_batches``: per-batch delta rows.
* ``SnapshotTable``: a cumulative table; the snapshot of batch n is the
  latest snapshot before n merged with batch n's delta, written whole, so a
  replay of n recomputes the same snapshot and no batch is merged twice.
* ``latest_values``: for change logs holding absolute values per key, the
  value from the highest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Spark's names for a missing folder and for one without data files
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write (or on replay, replace) one batch's rows under ``path/batch_id=<n>``."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All batch folders under ``path`` with their ``batch_id`` column, or None if none exist.

    Any other reason why the folder can't be read is raised.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return None


def written_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids that have a folder under ``path``."""
    df = read_batches(spark, path)
    if df is None:
        return []
    return sorted(r[0] for r in df.select("batch_id").distinct().collect())


def latest_values(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the highest ``batch_id`` (without the batch id).

    A change log holds absolute values, so the newest row of a key is its
    current value. The group limit keeps one row per key per map partition
    before the shuffle.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "batch_id")


class SnapshotTable:
    """A cumulative table rebuilt per batch from the previous snapshot and a delta.

    ``merge`` maps each value column to how it combines (``"sum"`` or
    ``"max"``). Only the newest snapshot is read per batch; older ones stay
    as history and may be deleted by the owner of the folder.
    """

    def __init__(self, path: str, keys: Sequence[str], merge: dict[str, str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.merge = dict(merge)
        self._known: list[int] | None = None
        # the snapshot schema, once known, spares a schema-inference job per read
        self._schema = None

    def _ids(self, spark: SparkSession) -> list[int]:
        if self._known is None:
            self._known = written_batches(spark, self.path)
        return self._known

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest snapshot (older than ``before`` when given), or None."""
        ids = [i for i in self._ids(spark) if before is None or i < before]
        if not ids:
            return None
        reader = spark.read.schema(self._schema) if self._schema is not None else spark.read
        return reader.parquet(f"{self.path}/batch_id={max(ids)}")

    def _combine(self, col: str) -> Column:
        how = self.merge[col]
        if how == "sum":
            return F.sum(col).alias(col)
        if how == "max":
            return F.max(col).alias(col)
        raise ValueError(f"unknown merge {how!r} for {col}")

    def apply(self, delta: DataFrame, batch_id: int) -> None:
        """Merge one batch's delta into the newest earlier snapshot and write snapshot ``batch_id``."""
        spark = delta.sparkSession
        columns = self.keys + list(self.merge)
        current = delta.select(*columns)
        previous = self.read(spark, before=batch_id)
        if previous is not None:
            current = previous.select(*columns).unionByName(current)
        merged = current.groupBy(*self.keys).agg(*[self._combine(c) for c in self.merge])
        # restore each value column's type; sums of counts stay bigint, money stays decimal
        merged = merged.select(*self.keys, *[F.col(c).cast(delta.schema[c].dataType).alias(c) for c in self.merge])
        self._schema = merged.schema
        write_batch(merged, self.path, batch_id)
        ids = self._ids(spark)
        if batch_id not in ids:
            ids.append(batch_id)

    def final(self, spark: SparkSession) -> DataFrame | None:
        """The newest snapshot."""
        self._known = None
        return self.read(spark)


def merge_into_partitions(
    rows: DataFrame,
    path: str,
    staging: str,
    partition_by: Sequence[str],
    match_on: Sequence[str],
) -> None:
    """Merge ``rows`` into the partitioned table at ``path``, rewriting only touched partitions.

    In every partition that ``rows`` touch, existing rows matching a new row
    on ``match_on`` are dropped and the new rows added; other partitions are
    not read or written. The new rows are computed once, into the new folder
    ``staging``; so are the merged partitions, which are then swapped in with
    a dynamic partition overwrite, so the table is never read and overwritten
    by the same job. A table that doesn't exist yet is written at once.
    """
    spark = rows.sparkSession
    columns = rows.columns
    existing = read_batches(spark, path)
    if existing is None:
        rows.repartition(*partition_by).write.partitionBy(*partition_by).mode("append").parquet(path)
        return
    rows.write.parquet(f"{staging}/new")
    rows = spark.read.schema(rows.schema).parquet(f"{staging}/new")
    touched = rows.select(*partition_by).distinct()
    kept = (
        existing.select(*columns)
        .join(touched, list(partition_by), "left_semi")
        .join(rows.select(*match_on).distinct(), list(match_on), "left_anti")
    )
    merged = kept.unionByName(rows)
    merged.repartition(*partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(f"{staging}/merged")
    staged = spark.read.parquet(f"{staging}/merged")
    staged = staged.select(*[F.col(c).cast(rows.schema[c].dataType).alias(c) for c in columns])
    (
        staged.repartition(*partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
