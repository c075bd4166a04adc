"""Versioned figures: every version reads as a plain loop left it, and loads rewrite only what they change."""

import os

import pytest
from pyspark.sql import functions as F

from paystream.plans.payment_versions import payment_figures
from paystream.session import run_dir

LOADS = {
    "2026-01-31": {("a", "2026-01"): (2, 30), ("b", "2026-01"): (1, 5)},
    "2026-02-01": {("a", "2026-02"): (1, 7)},
    "2026-02-02": {("b", "2026-01"): (3, 1), ("c", "2026-01"): (1, 2)},
    "2026-02-03": {("a", "2026-02"): (1, 1), ("A", "2026-02"): (1, -4)},
}


def added(spark, load):
    rows = [(*entry, n, total) for entry, (n, total) in load.items()]
    return spark.createDataFrame(rows, "phone string, month string, payments long, total long").withColumn(
        "total", F.col("total").cast("decimal(38,2)")
    )


def figures(df):
    return {(r.phone, r.month): (r.payments, int(r.total)) for r in df.collect()}


def plain_versions():
    now, versions, changes = {}, {}, {}
    for day, load in LOADS.items():
        for entry, new in load.items():
            now[entry] = tuple(map(sum, zip(now.get(entry, (0, 0)), new)))
            changes[day, *entry] = now[entry]
        versions[day] = dict(now)
    return versions, changes


@pytest.fixture(scope="module")
def loaded(spark):
    table = payment_figures(run_dir(spark, "versions"))
    assert figures(table.read(spark)) == {} and table.changes(spark).count() == 0
    for day, load in LOADS.items():
        assert table.load(added(spark, load), day)
    return table


def history(table, spark):
    return {(r.version, r.phone, r.month): (r.payments, int(r.total)) for r in table.changes(spark).collect()}


def test_every_version_reads_as_it_was(spark, loaded):
    versions, changes = plain_versions()
    assert {day: figures(loaded.read(spark, day)) for day in LOADS} == versions
    assert history(loaded, spark) == changes


def test_a_load_counts_once_and_in_order(spark, loaded):
    reopened = payment_figures(loaded.path)
    assert not reopened.load(added(spark, LOADS["2026-02-01"]), "2026-02-01")
    assert figures(reopened.read(spark)) == plain_versions()[0]["2026-02-03"]
    with pytest.raises(ValueError):
        reopened.load(added(spark, LOADS["2026-02-01"]), "2026-01-30")


def test_a_load_rewrites_only_buckets_it_changes(loaded):
    folder = loaded.path.removeprefix("file:")
    written = {day: [f for f in os.listdir(f"{folder}/data/version={day}") if f.startswith("bucket=")] for day in LOADS}
    january, february = ["bucket=2026-01-0"], ["bucket=2026-02-0"]
    assert list(written.values()) == [january, february, january, february]


def test_a_load_that_stopped_midway_is_not_read_and_can_be_repeated(spark):
    table = payment_figures(run_dir(spark, "versions"))
    first, second = list(LOADS)[:2]
    table.load(added(spark, LOADS[first]), first)
    # what a load leaves behind that wrote its bucket but no manifest
    spark.range(1).select(
        F.lit("z").alias("phone"), F.lit("2026-02").alias("month"), F.lit(9).cast("long").alias("payments"),
        F.lit(9).cast("decimal(38,2)").alias("total"), F.lit("2026-02-0").alias("bucket"), F.lit(1).alias("changed"),
    ).write.partitionBy("bucket", "changed").parquet(f"{table.path}/data/version={second}")
    reopened = payment_figures(table.path)
    assert figures(reopened.read(spark)) == plain_versions()[0][first]
    assert {version for version, *_ in history(reopened, spark)} == {first}
    assert reopened.load(added(spark, LOADS[second]), second)
    assert figures(reopened.read(spark)) == plain_versions()[0][second]


def test_removing_old_versions_keeps_the_others(spark):
    table = payment_figures(run_dir(spark, "versions"))
    for day, load in LOADS.items():
        table.load(added(spark, load), day)
    versions, changes = plain_versions()
    # another object did not write the folders, so it only names them
    left = payment_figures(table.path).remove_before(spark, "2026-02-02")
    assert [folder.removeprefix(table.path) for folder in left] == ["/data/version=2026-01-31/bucket=2026-01-0/changed=0"]
    assert table.remove_before(spark, "2026-02-03") == []
    assert table.kept(spark) == ["2026-02-03"]
    assert figures(table.read(spark)) == versions["2026-02-03"]
    assert history(table, spark) == changes
    with pytest.raises(KeyError):
        table.read(spark, "2026-02-01")
