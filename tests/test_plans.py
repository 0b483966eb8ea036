"""Physical plan checks: pushed filters, pruned columns, no row-at-a-time Python."""

import pytest

from wattlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_snapshot_is_planned_without_running_jobs(spark, root):
    sc = spark.sparkContext
    sc.setJobGroup("plan-snapshot", "building the weekly snapshot")
    try:
        snapshot = jobs.weekly_snapshot(spark, root)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert list(sc.statusTracker().getJobIdsForGroup("plan-snapshot")) == []
    details = [line for line in _plan(snapshot).splitlines()
               if "offer_details" in line and "Scan parquet" in line]
    assert details
    for line in details:
        assert "EqualTo(profile_id,1)" in line
        # Only the columns the job reads are read.
        assert "url" not in line.split("ReadSchema")[1]


def test_no_row_at_a_time_python(spark, root):
    for name in ("weekly_snapshot", "regulator_prices", "site_prices", "import_legacy_history"):
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "BatchEvalPython" not in plan, name


def test_dimensions_are_broadcast(spark, root):
    plan = _plan(jobs.regulator_prices(spark, root))
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan
