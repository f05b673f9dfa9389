"""Fixed-effects least squares, PPML, PageRank and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from timberflow.operators import estimation, network


def test_fixed_effects_match_dense_least_squares(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(400):
        r, p, c = rng.choice("ABCD"), rng.choice(["2010", "2011", "2012"]), rng.choice(["x", "y", "z"])
        d = "1" if (r in "AB" and p != "2010" and rng.random() < 0.7) else None
        y = {"A": 1, "B": 2, "C": 0.5, "D": 0}[r] + {"2010": 0, "2011": 0.3, "2012": 0.8}[p] + (0.4 if d else 0)
        rows.append((r, p, c, d, y + rng.gauss(0, 0.1)))
    df = spark.createDataFrame(rows, "r string, p string, c string, d string, y double")
    fit = estimation.fit_fixed_effects(df, "y", ["r", "p", "c", "d"], "d")
    levels = sorted({("r", x[0]) for x in rows} | {("p", x[1]) for x in rows} | {("c", x[2]) for x in rows})
    cols = levels + [("d", "1")]
    X = np.array([[1.0 if (f == "r" and x[0] == v) or (f == "p" and x[1] == v) or (f == "c" and x[2] == v)
                   or (f == "d" and x[3] == v) else 0.0 for f, v in cols] for x in rows])
    y = np.array([x[4] for x in rows])
    beta, _, rank, _ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    sigma2 = resid @ resid / (len(y) - rank)
    se = np.sqrt(sigma2 * np.linalg.pinv(X.T @ X)[-1, -1])
    assert fit.n == 400 and fit.rank == rank
    assert fit.coefficients["1"] == pytest.approx(beta[-1], rel=1e-6)
    assert fit.std_errors["1"] == pytest.approx(se, rel=1e-6)


def test_unidentified_effect_is_null(spark):
    df = spark.createDataFrame(
        [("A", "1", 1.0), ("A", "1", 2.0), ("B", None, 3.0)], "r string, d string, y double"
    )
    fit = estimation.fit_fixed_effects(df, "y", ["r", "d"], "d")
    assert fit.coefficients["1"] is None


def test_ppml_matches_full_dummy_newton(spark):
    rng = np.random.default_rng(5)
    rows = []
    for year in ("2010", "2011"):
        for e in "ABCD":
            for i in "ABCD":
                if e == i:
                    continue
                x = float((i in "AB") and (e not in "AB") and year == "2011")
                mu = np.exp(1.0 + 0.3 * (e == "C") - 0.2 * (i == "D") + 0.5 * x)
                rows.append((year, rng.poisson(mu * 20) / 10.0, x, f"{e}|{year}", f"{i}|{year}"))
    df = spark.createDataFrame(rows, "period string, y double, x double, a string, b string")
    fit = estimation.poisson_two_way(df, "y", "x", "a", "b", "period")
    levels_a = sorted({r[3] for r in rows})
    # One importer-year level per year is the reference: the effects are collinear within a year.
    levels_b = [b for b in sorted({r[4] for r in rows}) if not b.startswith("A|")]
    X = np.array([[r[2]] + [1.0 * (r[3] == a) for a in levels_a] + [1.0 * (r[4] == b) for b in levels_b] for r in rows])
    y = np.array([r[1] for r in rows])
    theta = np.zeros(X.shape[1])
    theta[1:1 + len(levels_a)] = np.log(y.mean())
    for _ in range(100):
        mu = np.exp(X @ theta)
        theta = theta + np.linalg.solve(X.T @ (X * mu[:, None]), X.T @ (y - mu))
    assert fit["converged"]
    assert fit["beta"] == pytest.approx(theta[0], rel=1e-6)


def test_pagerank_matches_power_iteration(spark):
    edges = [("2000", "A", "B", 2.0), ("2000", "B", "C", 1.0), ("2000", "A", "C", 1.0), ("2000", "C", "A", 3.0),
             ("2000", "C", "D", 1.0)]
    df = spark.createDataFrame(edges, "period string, src string, dst string, weight double")
    got = {r["iso"]: r["rank"] for r in network.pagerank(df).collect()}
    nodes = ["A", "B", "C", "D"]
    n = len(nodes)
    r = np.full(n, 1 / n)
    out = {u: sum(w for _, s, _, w in edges if s == u) for u in nodes}
    for _ in range(500):
        nxt = np.full(n, 0.15 / n)
        dangling = sum(r[nodes.index(u)] for u in nodes if out[u] == 0)
        nxt += 0.85 * dangling / n
        for _, s, d, w in edges:
            nxt[nodes.index(d)] += 0.85 * r[nodes.index(s)] * w / out[s]
        r = nxt
    for i, iso in enumerate(nodes):
        assert got[iso] == pytest.approx(r[i], rel=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_components_match_union_find(spark):
    edges = [("1", "A", "B"), ("1", "C", "B"), ("1", "D", "E"), ("1", "F", "D"), ("2", "A", "E")]
    df = spark.createDataFrame(edges, "period string, src string, dst string")
    got = {(r["period"], r["iso"]): (r["component"], r["size"]) for r in network.connected_components(df).collect()}
    assert got == {
        ("1", "A"): ("A", 3), ("1", "B"): ("A", 3), ("1", "C"): ("A", 3),
        ("1", "D"): ("D", 3), ("1", "E"): ("D", 3), ("1", "F"): ("D", 3),
        ("2", "A"): ("A", 2), ("2", "E"): ("A", 2),
    }
