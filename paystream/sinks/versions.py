"""A table of running figures kept in versions.

Entries lie in buckets. A load adds to some entries and writes their buckets
anew, in a folder of its own; all other buckets stay where they are. Its
manifest then lists where each bucket of the new version lies, which publishes
the version. So every version can still be read as it was, and a load that
stops midway leaves nothing behind that a reader would see.

In each rewritten bucket the changed entries lie apart from the others. They
are the change history, which stays when old versions are removed.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystream.sinks.tables import read_batches

MANIFEST = "bucket string, holder string"


class VersionedTable:
    """Sums per entry, one version per load; one writer at a time.

    ``entry`` and ``figures`` are the columns as DDL: those that name an entry,
    and those that loads add to. ``bucket`` says in text where an entry is
    stored. Versions are named by text that rises from load to load, such as
    a day.
    """

    def __init__(self, path: str, entry: str, figures: str, bucket: Column):
        self.path = path.rstrip("/")
        self.entry, self.figures = StructType.fromDDL(entry), StructType.fromDDL(figures)
        self.bucket = bucket
        self._manifests: dict[str, dict[str, str]] = {}
        self._loaded: list[str] | None = None
        self._written: set[tuple[str, str]] = set()

    def load(self, added: DataFrame, version: str) -> bool:
        """Add to the figures of some entries as a new version; False if that version was loaded before."""
        spark = added.sparkSession
        loaded = self.loaded(spark)
        if version in loaded:
            return False
        if loaded and version < loaded[-1]:
            raise ValueError(f"version {version} comes before {loaded[-1]}, which is already loaded")
        holders = self._holders(spark, loaded[-1]) if loaded else {}
        columns = [*self.entry.names, *self.figures.names, self.bucket.alias("bucket")]
        added = added.select(*columns, F.lit(1).alias("changed"))
        touched = [row.bucket for row in added.select("bucket").distinct().collect()]
        stored = self._read(spark, {bucket: holders[bucket] for bucket in touched if bucket in holders})
        both = stored.select(*columns, F.lit(0).alias("changed")).unionByName(added)
        merged = both.repartition("bucket").groupBy("bucket", *self.entry.names).agg(
            *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in self.figures], F.max("changed").alias("changed")
        )
        merged.write.mode("overwrite").partitionBy("bucket", "changed").parquet(f"{self.path}/data/version={version}")
        holders = holders | dict.fromkeys(touched, version)
        listed = F.from_json(F.lit(json.dumps(holders)), "map<string, string>")
        manifest = spark.range(0, 1, 1, 1).select(F.explode(listed).alias("bucket", "holder"))
        manifest.write.mode("overwrite").parquet(f"{self.path}/manifests/version={version}")
        self._written |= {(version, bucket) for bucket in touched}
        self._manifests = {version: holders}
        loaded.append(version)
        return True

    def loaded(self, spark: SparkSession) -> list[str]:
        """All versions ever loaded, oldest first."""
        if self._loaded is None:
            self._loaded = _versions(spark, f"{self.path}/manifests")
        return self._loaded

    def kept(self, spark: SparkSession) -> list[str]:
        """The versions that can still be read whole, oldest first."""
        since = _versions(spark, f"{self.path}/kept_from")
        return [version for version in self.loaded(spark) if not since or version >= since[-1]]

    def read(self, spark: SparkSession, version: str | None = None) -> DataFrame:
        """All entries with their figures as of a kept version, by default the newest."""
        kept = self.kept(spark)
        if version is None and not kept:
            return self._read(spark, {})
        if version is not None and version not in kept:
            raise KeyError(f"version {version} was never loaded, or has been removed")
        return self._read(spark, self._holders(spark, version or kept[-1]))

    def changes(self, spark: SparkSession) -> DataFrame:
        """Per version, the entries that it added to, with their new figures; removed versions included."""
        loaded = self.loaded(spark)
        if not loaded:
            return self._read(spark, {}).withColumn("version", F.lit(""))
        rows = self._files(spark).parquet(f"{self.path}/data").where((F.col("changed") == 1) & F.col("version").isin(loaded))
        return rows.select("version", *self.entry.names, *self.figures.names)

    def remove_before(self, spark: SparkSession, version: str) -> list[str]:
        """Give up versions before this one, and the stored entries that no kept version needs.

        Deletes only what this object wrote; returns the other folders that
        are no longer needed, for their owner to remove.
        """
        if version not in self.kept(spark):
            raise KeyError(f"version {version} was never loaded, or has been removed")
        spark.range(1).write.mode("overwrite").parquet(f"{self.path}/kept_from/version={version}")
        manifests = spark.read.schema(f"{MANIFEST}, version string").parquet(f"{self.path}/manifests")
        old, kept = (manifests.where(c).select("bucket", "holder").distinct() for c in (F.col("version") < version, F.col("version") >= version))
        left = []
        for row in old.join(kept, ["bucket", "holder"], "left_anti").collect():
            folder = f"{self._folder(row.bucket, row.holder)}/changed=0"
            if (row.holder, row.bucket) in self._written:
                _delete(spark, folder)
            else:
                left.append(folder)
        return left

    def _holders(self, spark: SparkSession, version: str) -> dict[str, str]:
        """For each bucket of a version, the version whose load wrote it."""
        if version not in self._manifests:
            rows = spark.read.schema(MANIFEST).parquet(f"{self.path}/manifests/version={version}").collect()
            self._manifests[version] = {row.bucket: row.holder for row in rows}
        return self._manifests[version]

    def _folder(self, bucket: str, holder: str) -> str:
        return f"{self.path}/data/version={holder}/bucket={bucket}"

    def _files(self, spark: SparkSession):
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in (*self.entry, *self.figures)]
        schema = ", ".join([*columns, "version string", "bucket string", "changed int"])
        return spark.read.schema(schema).option("basePath", f"{self.path}/data")

    def _read(self, spark: SparkSession, holders: dict[str, str]) -> DataFrame:
        if not holders:
            return spark.createDataFrame([], StructType([*self.entry, *self.figures]))
        stored = self._files(spark).parquet(*[self._folder(*held) for held in holders.items()])
        return stored.select(*self.entry.names, *self.figures.names)


def _versions(spark: SparkSession, path: str) -> list[str]:
    rows = read_batches(spark, path)
    return [] if rows is None else sorted(str(row[0]) for row in rows.select("version").distinct().collect())


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
