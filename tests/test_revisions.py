"""Current report versions, curated merges and quarantine."""

from __future__ import annotations

import datetime as dt

from tests.helpers import report, reports_df
from timberflow.operators import revisions
from timberflow.operators.curation import CuratedReports


def _rows():
    base = report("2015", "BRA", "X", "DEU", "440311", 10, 100)
    revised = report(
        "2015", "BRA", "X", "DEU", "440311", 11, 120,
        batch="due_diligence/X/2015/run-002", landed_at=dt.datetime(2021, 1, 1),
    )
    other = report("2016", "BRA", "X", "DEU", "440311", 1, 2)
    return [base, base, revised, other]


def test_latest_is_order_independent(spark):
    rows = _rows()
    a = revisions.latest_revisions(reports_df(spark, rows)).collect()
    b = revisions.latest_revisions(reports_df(spark, list(reversed(rows))).repartition(3)).collect()
    assert sorted(a) == sorted(b)
    by_period = {r["period"]: r["primaryValue"] for r in a}
    assert by_period == {"2015": 120.0, "2016": 2.0}


def test_latest_sorts_no_rows_before_they_are_dealt(spark):
    latest = revisions.latest_revisions(reports_df(spark, _rows()))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan[plan.index("Exchange"):]


def test_batch_audit_counts(spark):
    audit = {r["batch"]: r for r in revisions.batch_audit(reports_df(spark, _rows())).collect()}
    first = audit["due_diligence/X/2015/run-001"]
    assert (first["rows"], first["repeated_rows"], first["revisions"]) == (2, 1, 0)
    assert audit["due_diligence/X/2015/run-002"]["revisions"] == 1


def test_curated_merge_resumes_and_is_idempotent(spark, tmp_path):
    reports = reports_df(spark, _rows())
    store = CuratedReports(spark, str(tmp_path / "curated"))
    store.merge(reports, spark.createDataFrame([("due_diligence/X/2015/run-001",)], "batch string"))
    first = sorted(store.current().collect())
    assert len(first) == 1 and first[0]["primaryValue"] == 100.0
    final = sorted(store.merge_all(reports, waves=2).collect())
    assert final == sorted(revisions.latest_revisions(reports).select(*revisions.LATEST_COLUMNS).collect())
    versions = store.ledger().select("version").distinct().count()
    again = sorted(store.merge_all(reports, waves=2).collect())
    assert again == final and store.ledger().select("version").distinct().count() == versions


def test_quarantine_reasons(spark):
    rows = [
        report("2015", "BRA", "X", None, "440311", 1, 1),
        report("15", "BRA", "X", "DEU", "440311", 1, 1),
        report("2015", "BRA", "R", "DEU", "440311", 1, 1),
        report("2015", "BRA", "X", "DEU", "4403", 1, 1),
        report("2015", "BRA", "X", "DEU", "440311", -1, 1),
        report("2015", "BRA", "X", "DEU", "440311", 1, 1, refYear=2014),
        report("2015", "BRA", "X", "DEU", "440311", 1, 1),
    ]
    valid, quarantined = revisions.split_quarantine(reports_df(spark, rows))
    assert sorted(r["reason"] for r in quarantined.collect()) == sorted(
        ["null_key", "bad_period", "bad_flow", "bad_product", "negative_measure", "period_mismatch"]
    )
    assert valid.count() == 1


def test_curated_table_with_compaction(spark, tmp_path):
    reports = reports_df(spark, _rows())
    store = CuratedReports(spark, str(tmp_path / "compacting"), compact_every=1)
    result = sorted(store.merge_all(reports, waves=3).collect())
    assert result == sorted(revisions.latest_revisions(reports).select(*revisions.LATEST_COLUMNS).collect())
