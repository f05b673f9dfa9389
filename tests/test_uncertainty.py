"""Intervals, breaks and balanced flows against plain versions on made-up scores and flows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from timberflow.operators import balancing
from timberflow.operators.uncertainty import best_runs, gap_breaks, index_intervals
from timberflow.plans import flows as flow_jobs


def test_intervals_hold_the_wanted_share_of_resamples(spark):
    rng = np.random.default_rng(1)
    scores = {
        "EVN": rng.uniform(-1, 1, 400), "ONE": np.r_[np.ones(29), -1.0], "TWO": rng.choice([-1.0, 1.0], 35, p=[0.8, 0.2]),
        "FEW": np.array([-0.5, 0.25]), "SAM": np.full(50, 0.3), "SOL": np.array([0.1]),
    }
    rows = [(iso, float(v)) for iso, values in scores.items() for v in values] + [("EVN", None), ("NUL", None)]
    table = spark.createDataFrame(rows, "exporter_iso string, score double")
    got = {r.exporter_iso: r for r in index_intervals(table).collect()}
    assert got.keys() == scores.keys()
    for iso, values in scores.items():
        r = got[iso]
        assert r.n == len(values) and r.discrepancies_index == pytest.approx(values.mean())
        assert values.min() <= r.lower <= r.upper <= values.max()
        if r.n >= 30 and iso != "SAM":
            means = rng.choice(values, (20_000, r.n)).mean(1)
            assert (means < r.lower - 1e-9).mean() <= 0.05 and (means <= r.lower + 1e-9).mean() >= 0.01
            assert (means > r.upper + 1e-9).mean() <= 0.05 and (means >= r.upper - 1e-9).mean() >= 0.01
    again = {r.exporter_iso: r for r in index_intervals(table.repartition(7, "score")).collect()}
    assert all(again[iso].lower == pytest.approx(r.lower) and again[iso].upper == pytest.approx(r.upper) for iso, r in got.items())


def test_runs_cost_least_of_all_cuts():
    rng = np.random.default_rng(2)
    for n in [1, 2, 3, 5, 8, 9] * 5:
        series = np.round(rng.choice([0.0, 0.6], n) + rng.normal(0, 0.1, n), 1)
        noise = (np.diff(series) ** 2).sum() / (2 * (n - 1)) if n > 1 else 0.0
        options = []
        for k in range(n):
            for cuts in combinations(range(1, n), k):
                ends = [0, *cuts, n]
                cost = sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in zip(ends, ends[1:])) + 3 * noise * np.log(n) * (k + 1)
                options.append((round(cost, 10), k, cuts))
        assert best_runs(series) == list(zip([0, *min(options)[2]], [*min(options)[2], n]))


def test_planted_breaks_are_found_and_noise_has_none(spark):
    rng = np.random.default_rng(3)
    rows = [(iso, str(1996 + y), float((0.8 if iso == "BRK" and y >= 15 else 0) + rng.normal(0, 0.05))) for iso in ("BRK", "CLM") for y in range(28) if y != 4]
    rows += [("FIX", str(y), 0.1) for y in range(2000, 2010)] + [("FIX", "2011", None)]
    got = gap_breaks(spark.createDataFrame(rows, "exporter_iso string, period string, gap double")).orderBy("exporter_iso", "first_period").collect()
    assert [tuple(r)[:4] for r in got] == [
        ("BRK", "1996", "2010", 14), ("BRK", "2011", "2023", 13), ("CLM", "1996", "2023", 27), ("FIX", "2000", "2009", 10)]
    assert got[0].change is None and got[1].change == pytest.approx(got[1].mean_gap - got[0].mean_gap)


def test_balanced_flows_solve_the_equations(spark, monkeypatch):
    monkeypatch.setattr(balancing, "BATCH", 40)
    rng = np.random.default_rng(4)
    names = ["AAA", "BBB", "CCC", "DDD", "EEE"]
    flows = [(p, a, b, "440310", float(rng.lognormal())) for p in ("2010", "2011", "2012", "2013") for a in names for b in names if a != b and rng.random() < 0.8]
    totals = [(p, "440310", f, iso, float(rng.lognormal() * 5)) for p in ("2010", "2011", "2013") for f in "XM" for iso in (*names[:3], "ZZZ")]
    flow_table = spark.createDataFrame(flows, "period string, exporter_iso string, importer_iso string, cmd_code string, value double")
    total_table = spark.createDataFrame(totals, "period string, cmd_code string, flow_code string, iso string, total double")
    got = balancing.balance(flow_table, total_table).toPandas()
    assert len(got) == len(flows)
    declared = {(p, f, iso): t for p, _, f, iso, t in totals}
    got["factor"] = got["balanced_value"] / got["value"]
    for period, own in got.groupby("period"):
        if period == "2012":
            assert np.allclose(own["factor"], 1)
            continue
        for exporter, rows in own.groupby("exporter_iso"):
            if total := declared.get((period, "X", exporter)):
                assert rows["balanced_value"].sum() == pytest.approx(total)
        # The factors of importers without a total are 1, so those of exporters can be read off there.
        a = own[own["importer_iso"].isin(names[3:])].groupby("exporter_iso")["factor"].agg(["min", "max"])
        assert np.allclose(a["min"], a["max"])
        for importer, rows in own.groupby("importer_iso"):
            b = (rows["factor"].to_numpy() / a["min"].reindex(rows["exporter_iso"]).to_numpy())
            b, total = b[~np.isnan(b)], declared.get((period, "M", importer))
            assert np.allclose(b, total / rows["balanced_value"].sum() if total else 1, rtol=1e-6)
    unplaced = {(r.period, r.iso) for r in balancing.unplaced_totals(flow_table, total_table).collect()}
    assert {("2010", "ZZZ"), ("2011", "ZZZ"), ("2013", "ZZZ")} <= unplaced


def test_reports_of_missed_totals_are_written(spark, data_root, tmp_path):
    balanced = flow_jobs.flows_balanced_to_totals(spark, f"{data_root}/odd", str(tmp_path / "out"))
    missed = spark.read.parquet(str(tmp_path / "out" / "import_totals"))
    assert balanced.where("balanced_value is null or balanced_value < 0").isEmpty()
    assert not missed.isEmpty() and missed.where("share_met < 0 or total <= 0").isEmpty()
    assert spark.read.parquet(str(tmp_path / "out" / "unplaced_export_totals")).columns == ["period", "cmd_code", "iso", "total"]
