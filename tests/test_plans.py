"""Physical plans: the range join is a hash join and no query evaluates Python per row."""

import os
import re

import pytest

from paystream.plans import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_range_join_is_a_hash_join(spark, data_dir):
    plan = plan_text(batch.ip_geolocate(spark, data_dir))
    assert "NestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


@pytest.mark.parametrize(
    "name",
    [n for n in dir(batch) if not n.startswith("_") and callable(getattr(batch, n)) and n not in ("Tables", "DataFrame", "SparkSession")
     and getattr(getattr(batch, n), "__module__", "") == batch.__name__],
)
def test_no_python_in_batch_plans(spark, data_dir, name):
    plan = plan_text(getattr(batch, name)(spark, data_dir))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["recharge_totals", "volume_per_minute", "daily_payments", "monthly_phone_average"])
def test_each_record_is_parsed_once(spark, data_dir, name):
    assert plan_text(getattr(batch, name)(spark, data_dir)).count("from_json(") == 1


@pytest.mark.parametrize(
    "name, summed", [("recharge_totals", {"is_order", "is_success", "paid"}), ("daily_payments", {"day", "amount"})]
)
def test_totals_shuffle_only_what_they_sum(spark, data_dir, name, summed):
    plan = plan_text(getattr(batch, name)(spark, data_dir))
    shuffled = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    names = {re.sub(r"#.*", "", c) for c in max(shuffled, key=len).split(", ")}
    assert names == {"topic", "partition", "offset"} | summed
