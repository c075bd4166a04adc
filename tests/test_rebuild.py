"""The rebuilt metric tables equal their queries, and are published together or not at all."""

import os

import pytest
from pyspark.sql import functions as F

from paystream.plans import batch, rebuild
from paystream.sources.ip_ranges import RangeConflictError
from tests.compare import diff


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_tables_equal_their_queries_and_a_rerun_replaces_them(spark, data_root, tmp_path, folder):
    t = batch.Tables(spark, os.path.join(data_root, folder))
    rebuild.rebuild_metrics(t, str(tmp_path))
    first = rebuild.published_tables(spark, str(tmp_path))
    assert len(first) == 10
    for name, table in first.items():
        problems = diff(table.collect(), getattr(batch, name)(spark, t.data_dir).collect())
        assert not problems, (name, problems)
    rebuild.rebuild_metrics(t, str(tmp_path))
    again = rebuild.published_tables(spark, str(tmp_path))
    assert set(again["hourly_flow"].inputFiles()).isdisjoint(first["hourly_flow"].inputFiles())
    assert not diff(rebuild.manifest(again).collect(), rebuild.manifest(first).collect())
    (current,) = {name.split("/")[-3] for name in again["hourly_flow"].inputFiles()}
    for log, query in (("recharge", "recharge_rejects_query"), ("orders", "order_rejects_query"), ("payments", "payment_rejects_query")):
        rejects = spark.read.parquet(str(tmp_path / current / "rejects" / log))
        assert not diff(rejects.collect(), getattr(batch, query)(spark, t.data_dir).collect())


def test_a_broken_law_publishes_nothing(spark, data_root, tmp_path, monkeypatch):
    t = batch.Tables(spark, os.path.join(data_root, "sf0.001"))
    flow = rebuild.rm.hourly_flow
    monkeypatch.setattr(rebuild.rm, "hourly_flow", lambda facts: flow(facts).where(F.hour("hour") != 12))
    with pytest.raises(rebuild.BrokenLaw, match="hourly flow"):
        rebuild.rebuild_metrics(t, str(tmp_path))
    assert rebuild.published_tables(spark, str(tmp_path)) == {}


def test_conflicting_ranges_publish_nothing(spark, data_root, tmp_path, monkeypatch):
    t = batch.Tables(spark, os.path.join(data_root, "sf0.001"))
    lines = t.range_lines
    monkeypatch.setattr(batch.Tables, "range_lines", lines.union(lines.limit(40)))
    with pytest.raises(Exception) as raised:
        rebuild.rebuild_metrics(t, str(tmp_path))
    assert isinstance(raised.value, RangeConflictError) or "overlap" in str(raised.value)
    assert rebuild.published_tables(spark, str(tmp_path)) == {}
