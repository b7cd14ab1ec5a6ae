"""Physical plans have the shapes the jobs rely on at scale."""

from __future__ import annotations

from keyfold.operators import history
from keyfold.plans import job


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_based_item_count_has_no_nested_loop_join(spark, sf001):
    plan = _plan(job("item_count_incremental")(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_reports_stay_in_the_jvm(spark, sf001):
    for name in ("daily_earnings_full", "top_order_full", "current_daily_earnings", "state_as_of",
                 "ingest_full_export", "publish_query_results", "price_drift_at_order"):
        plan = _plan(job(name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_entity_filter_reaches_the_scan(spark, sf001):
    plan = _plan(job("daily_earnings_full")(spark, sf001))
    assert "PushedFilters" in plan and "ENTITY_TYPE" in plan


def test_no_job_builds_all_pairs(spark, sf001):
    names = ("unexported_changes", "daily_table_size", "state_after_each_export", "approx_top_items", "price_drift_at_order")
    plans = {name: _plan(job(name)(spark, sf001)) for name in names}
    log, runs = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("order_log", "export_runs"))
    plans["records of incremental exports"] = _plan(history.incremental_export_records(log, runs, ["PK", "SK"]))
    for name, plan in plans.items():
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
