"""Reconciled flows, report versions, completeness and synthetic controls on made-up reports."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import report, reports_df
from timberflow.operators.cleaning import clean_trade
from timberflow.operators.completeness import expected_reports, landing_counts
from timberflow.operators.reconciliation import declared_flows, reconcile, workaround_shares
from timberflow.operators.revisions import latest_revisions, version_history, versions_at
from timberflow.operators.synthetic_control import simplex_weights, synthetic_control
from timberflow.sources.tables import read_reports


def test_values_lean_towards_the_reliable_country(spark):
    e = float(np.e)
    rows = [
        # FRA agrees with DEU; BRA declares e times less than FRA receives.
        report("2010", "DEU", "X", "FRA", "440310", 1, 100), report("2010", "FRA", "M", "DEU", "440310", 1, 100),
        report("2010", "BRA", "X", "FRA", "440310", 1, 100), report("2010", "FRA", "M", "BRA", "440310", 1, 100 * e),
        report("2011", "BRA", "X", "DEU", "440310", 1, 7), report("2011", "DEU", "M", "FRA", "440310", 1, None),
    ]
    flows = reconcile(declared_flows(clean_trade(reports_df(spark, rows))))
    values = {(r.exporter_iso, r.importer_iso): r.value for r in flows.collect()}
    assert values[("DEU", "FRA")] == 100 and values[("BRA", "DEU")] == 7 and values[("FRA", "DEU")] is None
    # BRA's error as exporter is 1, FRA's as importer 1/2: the importer's value weighs twice as much.
    assert values[("BRA", "FRA")] == pytest.approx((100 * 0.5 + 100 * e * 1) / 1.5)


def test_overlapping_laws_do_not_multiply_flows(spark):
    flows = spark.createDataFrame(
        [("2010", "BRA", "FRA", "440310", 60.0), ("2010", "BRA", "USA", "440310", 20.0), ("2010", "BRA", "FRA", "440710", 40.0),
         ("2020", "BRA", "CHN", "440310", 10.0), ("2010", "BRA", "CHN", "010101", 99.0)],
        "period string, exporter_iso string, importer_iso string, cmd_code string, value double")
    scope = spark.createDataFrame(
        [("A", "FRA", "440310", "2015"), ("A", "FRA", "440310", "2016"), ("B", "USA", "440310", "2012"), ("B", "USA", "440710", "2012"),
         ("C", "CHN", "010101", None)],
        "due_diligence_policy string, reporter_iso string, code string, year_implementation string")
    matrix = spark.createDataFrame(
        [("2010", "4403", "BRA", "BRA", 30.0), ("2010", "4403", "BRA", "FRA", 90.0)],
        "period string, heading string, exporter_iso string, importer_iso string, value double")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in workaround_shares(flows, matrix, scope, "4403").collect()}
    assert rows == {
        ("A", "BRA", "before"): (0.6, 0.75, 0.6, 0.25), ("A", "BRA", "after"): (None, 0.0, None, None),
        ("B", "BRA", "before"): (1.0, 20 / 120, 1.0, 0.25), ("B", "BRA", "after"): (None, 0.0, None, None),
    }


def test_past_results_can_be_reproduced(spark, data_root):
    reports = read_reports(spark, f"{data_root}/odd")
    history = version_history(reports).cache()
    for moment in ("2005-03-01", "2018-07-15", "2030-01-01"):
        at = F.lit(moment).cast("timestamp")
        then = latest_revisions(reports.where(F.col("landed_at") <= at), ("netWgt", "primaryValue")).drop("batch", "landed_at")
        now = versions_at(history, at).select(then.columns)
        assert then.exceptAll(now).isEmpty() and now.exceptAll(then).isEmpty()


def test_unchanged_landings_open_no_version(spark):
    landed = [(1, 5, "a"), (2, 5, "a"), (3, None, "a"), (4, None, "b"), (5, 5, "a"), (5, 9, "b")]
    rows = [report("2010", "DEU", "X", "FRA", "440310", 1, v, landed_at=dt.datetime(2012, 1, d), batch=b) for d, v, b in landed]
    got = version_history(reports_df(spark, rows + rows[:3])).orderBy("version").collect()
    assert [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.primaryValue) for r in got] == [
        (1, 1, 3, 5.0), (2, 3, 5, None), (3, 5, None, 9.0)]


def test_expected_reports_chain_growth(spark):
    def landed(period, *years):
        return [report(str(period), "DEU", "X", "FRA", f"44{period % 100:02d}{i:02d}", 1, 1, landed_at=dt.datetime(y, 6, 1)) for i, y in enumerate(years)]

    rows = landed(2010, 2010, 2010, 2011, 2012) + landed(2011, 2011, 2011, 2012, 2012) + landed(2012, 2012) + landed(2013, 2013)
    got = {r.period: tuple(r)[2:] for r in expected_reports(landing_counts(reports_df(spark, rows + rows[:2])), 2012).collect()}
    # One year after: 3 + 4 reports of 2 + 2; two years after: 4 of 3.
    assert got == {"2010": (4, 4.0, 1.0), "2011": (4, 4 * 4 / 3, pytest.approx(0.75)), "2012": (1, pytest.approx(7 / 4 * 4 / 3), pytest.approx(3 / 7))}


def test_simplex_weights_are_optimal():
    rng = np.random.default_rng(0)
    for years, donors in ((3, 1), (5, 4), (12, 40), (8, 150)):
        paths, target = rng.lognormal(size=(years, donors)), rng.lognormal(size=years)
        w = simplex_weights(paths, target)
        slopes = paths.T @ (paths @ w - target) + 0.1 * w
        assert w.min() >= 0 and w.sum() == pytest.approx(1)
        # No donor out of use has a lower slope than those in use, which are all alike.
        assert np.ptp(slopes[w > 0]) < 1e-7 and slopes.min() > slopes[w > 0].mean() - 1e-7


def test_synthetic_control_finds_the_twin(spark):
    years = [str(y) for y in range(2000, 2010)]
    path = {y: 10.0 + (i * 7) % 5 for i, y in enumerate(years)}
    rows = [(iso, y, scale * path[y] * (0.5 if iso == "FRA" and y >= "2006" else 1)) for iso, scale in (("FRA", 1), ("TWN", 9)) for y in years]
    rows += [("ODD", y, float(i)) for i, y in enumerate(years)] + [("NEW", "2008", 5.0)]
    laws = spark.createDataFrame([("law", 2006, "FRA"), ("law", 2007, "FRA"), ("early", 1990, "FRA")], "law string, year int, iso string")
    got = synthetic_control(spark.createDataFrame(rows, "reporter_iso string, period string, value double"), laws).collect()
    assert {r.law for r in got} == {"law"} and len(got) == 10
    for r in got:
        assert r.actual_index == pytest.approx(r.synthetic_index * (0.5 if r.period >= "2006" else 1), rel=0.2)
