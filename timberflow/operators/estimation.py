"""Least squares with fixed effects, solved from distributed normal equations.

Every regressor is a dummy of a categorical factor (reporter, period,
product, ...), and the coefficients of interest are the levels of one
"effect" factor. Spark aggregates the Gram matrix X'X and X'y: the count of
rows per pair of factor levels and the sum of y per level. That table is
bounded by the number of factor levels squared, not by the number of rows,
so the driver solves a small dense system (as Spark ML's normal-equation
solver does). Rank-deficient designs (unrestricted dummies) are solved with
a pseudo-inverse; an effect is reported only when it is estimable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class FixedEffectsFit:
    n: int
    rank: int
    rss: float
    coefficients: dict[str, float | None]
    std_errors: dict[str, float | None]


def _entries(factors: Sequence[str]):
    return F.filter(
        F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).cast("string").alias("l")) for f in factors]),
        lambda e: e["l"].isNotNull(),
    )


def fit_fixed_effects(df: DataFrame, y: str, factors: Sequence[str], effect: str, tol: float = 1e-9) -> FixedEffectsFit:
    """Fit y on dummies of ``factors``; return the coefficients of ``effect``'s levels.

    Rows with a null ``y`` are dropped; a null level means the row has no
    dummy for that factor.
    """
    rows = df.where(F.col(y).isNotNull()).select(F.col(y).cast("double").alias("_y"), _entries(factors).alias("_e"))
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("_y") * F.col("_y")).alias("yy")).first()
    n = int(totals["n"])
    if n == 0:
        return FixedEffectsFit(0, 0, 0.0, {}, {})
    singles = rows.select("_y", F.explode("_e").alias("e")).groupBy("e.f", "e.l").agg(
        F.count(F.lit(1)).alias("c"), F.sum("_y").alias("sy")
    ).collect()
    pairs = (
        rows.select(F.explode("_e").alias("a"), "_e")
        .select("a", F.explode("_e").alias("b"))
        .where((F.col("a.f") < F.col("b.f")))
        .groupBy(F.col("a.f").alias("fa"), F.col("a.l").alias("la"), F.col("b.f").alias("fb"), F.col("b.l").alias("lb"))
        .agg(F.count(F.lit(1)).alias("c"))
        .collect()
    )
    index = {(r["f"], r["l"]): i for i, r in enumerate(singles)}
    p = len(index)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for r in singles:
        i = index[(r["f"], r["l"])]
        xtx[i, i] = r["c"]
        xty[i] = r["sy"]
    for r in pairs:
        i, j = index[(r["fa"], r["la"])], index[(r["fb"], r["lb"])]
        xtx[i, j] = xtx[j, i] = r["c"]
    w, v = np.linalg.eigh(xtx)
    keep = w > tol * max(w.max(), 1.0)
    rank = int(keep.sum())
    vk = v[:, keep]
    pinv = (vk / w[keep]) @ vk.T
    b = pinv @ xty
    rss = float(totals["yy"] - b @ xty)
    dof = n - rank
    sigma2 = rss / dof if dof > 0 else float("nan")
    coefficients, std_errors = {}, {}
    for (f, level), i in index.items():
        if f != effect:
            continue
        unit = np.zeros(p)
        unit[i] = 1.0
        estimable = np.linalg.norm(vk @ (vk.T @ unit) - unit) < 1e-6
        coefficients[level] = float(b[i]) if estimable else None
        std_errors[level] = float(np.sqrt(max(sigma2 * pinv[i, i], 0.0))) if estimable and dof > 0 else None
    return FixedEffectsFit(n, rank, rss, coefficients, std_errors)


def _ppml_group(pdf: pd.DataFrame, beta: float, inner: int = 2000, tol: float = 1e-12) -> pd.DataFrame:
    """Score and profile curvature of beta for one independent block of the model.

    Within the block the two fixed-effect sets are solved to convergence for
    the given beta; rows in a fixed-effect group without any positive outcome
    carry no information on beta and are dropped first.
    """
    d = pdf.copy()
    while True:
        pos_a = d.groupby("a")["y"].transform("sum") > 0
        pos_b = d.groupby("b")["y"].transform("sum") > 0
        keep = pos_a & pos_b
        if keep.all():
            break
        d = d[keep]
    if d.empty:
        return pd.DataFrame({"g": [0.0], "h": [0.0], "n": [0], "settled": [True]})
    y = d["y"].to_numpy(float)
    x = d["x"].to_numpy(float)
    a_codes, a_idx = np.unique(d["a"].to_numpy(), return_inverse=True)
    b_codes, b_idx = np.unique(d["b"].to_numpy(), return_inverse=True)
    sy_a = np.bincount(a_idx, y, len(a_codes))
    sy_b = np.bincount(b_idx, y, len(b_codes))
    ea = np.zeros(len(a_codes))
    eb = np.zeros(len(b_codes))
    base = beta * x
    effects_settled = slopes_settled = False
    for _ in range(inner):
        ea_new = np.log(sy_a / np.bincount(a_idx, np.exp(base + eb[b_idx]), len(a_codes)))
        eb_new = np.log(sy_b / np.bincount(b_idx, np.exp(base + ea_new[a_idx]), len(b_codes)))
        change = max(np.abs(ea_new - ea).max(), np.abs(eb_new - eb).max())
        ea, eb = ea_new, eb_new
        if change < tol:
            effects_settled = True
            break
    mu = np.exp(base + ea[a_idx] + eb[b_idx])
    xt = x.copy()
    for _ in range(inner):
        prev = xt.copy()
        for idx, size in ((a_idx, len(a_codes)), (b_idx, len(b_codes))):
            xt = xt - (np.bincount(idx, mu * xt, size) / np.bincount(idx, mu, size))[idx]
        if np.abs(xt - prev).max() < tol:
            slopes_settled = True
            break
    return pd.DataFrame({
        "g": [float(np.sum(x * (y - mu)))], "h": [float(np.sum(mu * xt * xt))], "n": [len(d)],
        "settled": [effects_settled and slopes_settled],
    })


def poisson_two_way(
    df: DataFrame, y: str, x: str, fe_a: str, fe_b: str, block: str,
    max_iterations: int = 50, tol: float = 1e-10,
) -> dict:
    """Poisson pseudo-maximum likelihood of y on x with two sets of fixed effects.

    Both fixed-effect sets must nest within ``block`` (for a gravity model:
    exporter-year and importer-year effects nest within the year), so for a
    given beta each block is solved on its own: one grouped pandas task per
    block, whose size is bounded by the pairs of one year. Beta is shared and
    takes Newton steps on the profile likelihood from the summed scores.
    """
    data = df.select(
        F.col(block).alias("blk"), F.col(y).cast("double").alias("y"), F.col(x).cast("double").alias("x"),
        F.col(fe_a).alias("a"), F.col(fe_b).alias("b"),
    ).where(F.col("y").isNotNull()).checkpoint()
    beta = 0.0
    converged = False
    iterations = 0
    n = 0
    for iterations in range(1, max_iterations + 1):
        current = beta
        parts = data.groupBy("blk").applyInPandas(
            lambda pdf: _ppml_group(pdf, current), "g double, h double, n long, settled boolean"
        ).agg(F.sum("g").alias("g"), F.sum("h").alias("h"), F.sum("n").alias("n"), F.bool_and("settled").alias("settled")).first()
        n = int(parts["n"] or 0)
        if not parts["h"]:
            return {"beta": None, "iterations": iterations, "converged": False, "n": n}
        delta = parts["g"] / parts["h"]
        beta += delta
        if abs(delta) < tol * max(1.0, abs(beta)):
            # Without settled fixed effects the score is not that of the model.
            converged = bool(parts["settled"])
            break
    return {"beta": beta, "iterations": iterations, "converged": converged, "n": n}
