"""Session helpers: UTC wall clock, input tables and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Times in the logs are UTC wall-clock values; read and print them as such."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="paystream-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/paystream/{name}-{uuid.uuid4().hex[:12]}"
