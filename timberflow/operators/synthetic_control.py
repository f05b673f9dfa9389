"""Synthetic controls: what would the members of a law have imported without it?

The counterfactual is a weighted mix of countries without a law whose imports moved like
the members' before the law. Each law is one task over yearly totals of countries, so a
task's size is bounded by countries times years, whatever the number of reports.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weight of the squared donor weights beside the squared differences.
RIDGE = 0.1


def simplex_weights(donors: np.ndarray, target: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Weights w >= 0 with sum 1 that minimise |donors @ w - target|^2 + ridge * |w|^2.

    The optimum is unique, as the problem is strictly convex. An active set
    finds it exactly: the best weights of the donors in use solve a linear
    system; a donor whose weight would turn negative leaves, and the one that
    lowers the sum most steeply enters until none does.
    """
    n = donors.shape[1]
    gram = donors.T @ donors + ridge * np.eye(n)
    slope = donors.T @ target
    weights = np.zeros(n)
    used = [int(np.argmin(np.diag(gram) - 2 * slope))]
    weights[used] = 1.0
    while True:
        while True:
            system = np.ones((len(used) + 1, len(used) + 1))
            system[:-1, :-1], system[-1, -1] = gram[np.ix_(used, used)], 0.0
            best = np.linalg.solve(system, np.r_[slope[used], 1.0])[:-1]
            if (best >= 0).all():
                break
            now, falling = weights[used], best < 0
            share = now[falling] / (now[falling] - best[falling])
            weights[used] = now + share.min() * (best - now)
            leaving = np.flatnonzero(falling)[share.argmin()]
            weights[used[leaving]] = 0.0
            del used[leaving]
        weights[used] = best
        gradient = gram @ weights - slope
        level = gradient[used].mean()
        enters = int(np.argmin(gradient))
        if enters in used or gradient[enters] >= level - 1e-12 * max(1.0, np.abs(gradient).max()):
            return weights
        used.append(enters)


def synthetic_control(imports: DataFrame, laws: DataFrame) -> DataFrame:
    """Actual and synthetic import index per law and year, both 1 on average before the law.

    ``imports`` holds reporter_iso, period and value; ``laws`` holds law, year
    and iso. Donors are all reporters under no law that imported anything
    before the law's first year. Laws without donors or earlier imports are
    left out.
    """
    yearly = imports.groupBy("reporter_iso", "period").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))
    first = laws.groupBy("law").agg(F.min("year").alias("first_year"))
    in_law = laws.select("law", F.col("iso").alias("reporter_iso")).distinct()
    members = in_law.join(yearly, "reporter_iso").select("law", "reporter_iso", "period", "value", F.lit(True).alias("member"))
    outside = yearly.join(in_law.select("reporter_iso").distinct(), "reporter_iso", "left_anti")
    # The years of all reports, for countries that are silent in some, and the laws: both short lists.
    names = [r.law for r in first.select("law").orderBy("law").collect()]
    years = sorted(r.period for r in yearly.select("period").distinct().collect())
    donors = outside.select(F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("law"), "reporter_iso", "period", "value", F.lit(False).alias("member"))

    def fit(batch: pd.DataFrame) -> pd.DataFrame:
        law, first_year = batch["law"].iat[0], batch["first_year"].iat[0]
        none = pd.DataFrame({"law": [], "period": [], "actual_index": [], "synthetic_index": []}, dtype=object)
        before = np.array([y.isdigit() and int(y) < first_year for y in years])
        actual = batch[batch["member"]].groupby("period")["value"].sum().reindex(years, fill_value=0.0).to_numpy()
        paths = batch[~batch["member"]].pivot_table(index="period", columns="reporter_iso", values="value", aggfunc="sum", fill_value=0.0)
        paths = paths.reindex(years, fill_value=0.0).to_numpy()
        if not before.any() or actual[before].mean() == 0:
            return none
        paths = paths[:, paths[before].mean(0) > 0]
        if not paths.shape[1]:
            return none
        actual, paths = actual / actual[before].mean(), paths / paths[before].mean(0)
        synthetic = paths @ simplex_weights(paths[before], actual[before])
        return pd.DataFrame({"law": law, "period": years, "actual_index": actual, "synthetic_index": synthetic})

    rows = members.unionByName(donors).join(F.broadcast(first), "law")
    return rows.groupBy("law").applyInPandas(fit, "law string, period string, actual_index double, synthetic_index double")
