"""Physical plans: pushdown and pruning reach the scan, no row-at-a-time Python in the core path."""

from __future__ import annotations

import pytest

from timberflow.plans import extracts, panels, scopes, trade


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_extract_filter_and_columns_reach_the_scan(spark, folder):
    plan = _plan(trade.discrepancy_index_table(spark, folder))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("EqualTo(extract,due_diligence)" in p and "StringStartsWith(cmdCode,4403)" in p for p in pushed)
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert "landed_at" not in read_schema and "cmdDesc" not in read_schema


@pytest.mark.parametrize(
    "job",
    [trade.discrepancy_index_table, trade.mirror_table, panels.panel_table, scopes.hierarchy_expand,
     extracts.latest_revision_reports],
)
def test_core_jobs_stay_in_the_jvm(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_mirror_join_shuffles_both_sides_once(spark, folder):
    plan = _plan(trade.mirror_table(spark, folder))
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan
    assert "FullOuter" in plan


def test_mirror_sides_are_shuffled_once_each(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(trade.mirror_table(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if line.strip().startswith("(") and "Exchange" in line]
    assert len(exchanges) == 2, exchanges
    assert "SortMergeJoin" in plan
