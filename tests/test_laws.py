"""Laws the jobs promise, checked on the odd data (nulls, repeats, variants)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from timberflow.plans import markets, panels, trade


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_index_bounds(spark, odd):
    for row in trade.discrepancy_index_table(spark, odd).collect():
        v = row["discrepancies_index"]
        assert math.isnan(v) or -1.0 <= v <= 1.0


def test_policy_variants_agree(spark, odd):
    parent = panels.attach_parent(spark, odd)
    exact = panels.policy_flag(spark, odd)
    dedup = panels.policy_flag_dedup(spark, odd)
    since = panels.policy_flag_since(spark, odd)
    assert dedup.count() == parent.count() == since.count()
    assert set(map(tuple, exact.distinct().collect())) == set(map(tuple, dedup.distinct().collect()))
    flagged = exact.where("policy = 1").drop("policy").distinct()
    assert flagged.subtract(since.where("policy = 1").drop("policy")).count() == 0


def test_approx_cuts_within_tolerance(spark, odd):
    exact = {r["measure"]: r for r in panels.low_tail_cuts(spark, odd).collect()}
    clean = panels.cleaned_imports(spark, odd)
    for r in panels.approx_low_tail_cuts(spark, odd).collect():
        e = exact[r["measure"]]
        assert r["n"] == e["n"]
        k = math.floor((e["n"] - 1) * 0.05 + 0.5)
        col = F.col(r["measure"])
        below = clean.where(col < r["cut"]).count()
        at_most = clean.where(col <= r["cut"]).count()
        tol = 0.001 * e["n"]
        assert below - tol <= k <= at_most - 1 + tol


def test_approx_median_within_tolerance(spark, odd):
    exact = {(r["cmd_code"], r["period"]): r for r in markets.unit_values_by_code_year(spark, odd).collect()}
    rows = markets.unit_value_rows(spark, odd).groupBy("cmd_code", "period").agg(
        F.sort_array(F.collect_list("unit_value")).alias("v")
    )
    values = {(r["cmd_code"], r["period"]): r["v"] for r in rows.collect()}
    for r in markets.approx_median_unit_value(spark, odd).collect():
        key = (r["cmd_code"], r["period"])
        assert r["n"] == exact[key]["n"]
        v = values[key]
        k = (len(v) - 1) // 2
        positions = [i for i, x in enumerate(v) if x == r["median_unit_value"]]
        tol = max(1.0, 0.01 * len(v))
        assert any(abs(p - k) <= tol for p in positions)


def test_approx_partners_within_tolerance(spark, odd):
    exact = (
        spark.read.parquet(f"{odd}/customs_reports.parquet")
        .where(F.col("partnerISO").isNotNull())
        .groupBy("reporterISO", "period", "flowCode")
        .agg(F.countDistinct("partnerISO").alias("n"))
    )
    got = markets.approx_distinct_partners(spark, odd)
    joined = got.join(exact, ["reporterISO", "period", "flowCode"], "full").collect()
    for r in joined:
        assert r["partners"] is not None and r["n"] is not None
        if r["n"] < 10:
            assert r["partners"] == r["n"]
        else:
            assert abs(r["partners"] - r["n"]) <= 0.05 * r["n"]
