"""How certain discrepancy indices are, and when they shifted.

Both work on small summaries of the scores of each exporter, so no task ever holds all
flows of a large one.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scores lie in [-1, 1]. Those within one of so many steps are resampled at their mean.
STEPS = 4096
RESAMPLES = 2000
#: What a further run of years has to save, in variances of the noise times ln(n).
RUN_PENALTY = 3.0


def index_intervals(scores: DataFrame) -> DataFrame:
    """Mean score per exporter with a 95 % interval from resampling its scores (``exporter_iso``, ``score``).

    Scores are counted per step first. Drawing n of n scores with replacement
    is then one multinomial draw over the steps, whatever n is. The draws
    depend only on the exporter and its scores.
    """
    step = F.floor((F.col("score") + 1) * (STEPS / 2)).alias("step")
    counted = scores.where("score is not null").groupBy("exporter_iso", step).agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"), F.min("score").alias("least"), F.max("score").alias("most"))

    def resample(steps: pd.DataFrame) -> pd.DataFrame:
        steps = steps.sort_values("step")
        counts, n, exporter = steps["n"].to_numpy(), int(steps["n"].sum()), steps["exporter_iso"].iat[0]
        draws = np.random.default_rng(zlib.crc32(exporter.encode())).multinomial(n, counts / n, size=RESAMPLES)
        means = draws @ (steps["total"].to_numpy() / counts) / n
        lower, upper = np.clip(np.quantile(means, [0.025, 0.975], method="inverted_cdf"), steps["least"].min(), steps["most"].max())
        return pd.DataFrame({"exporter_iso": [exporter], "discrepancies_index": steps["total"].sum() / n, "n": n, "lower": lower, "upper": upper})

    return counted.groupBy("exporter_iso").applyInPandas(
        resample, "exporter_iso string, discrepancies_index double, n bigint, lower double, upper double")


def best_runs(series: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the runs that cost least: squared distances from their means, and a penalty for each run.

    Of equal costs the fewest runs win, then the earliest first cut, and so on.
    """
    n = len(series)
    noise = (np.diff(series) ** 2).sum() / (2 * (n - 1)) if n > 1 else 0.0
    penalty, scale = RUN_PENALTY * noise * np.log(n), max(1.0, float((series**2).sum()))
    # The best cuts of what is left from each start: cost, runs and the end of the first run.
    best = [(0.0, 0, n)] * (n + 1)
    for start in range(n - 1, -1, -1):
        options = []
        for end in range(start + 1, n + 1):
            run = series[start:end]
            options.append((((run - run.mean()) ** 2).sum() + penalty + best[end][0], 1 + best[end][1], end))
        least = min(options)[0]
        best[start] = min((o for o in options if o[0] <= least + 1e-12 * scale), key=lambda o: o[1:])
    runs, start = [], 0
    while start < n:
        runs.append((start, best[start][2]))
        start = best[start][2]
    return runs


def gap_breaks(gaps: DataFrame) -> DataFrame:
    """The runs of years in which each exporter's ``gap`` kept its level (``exporter_iso``, ``period``, ``gap``)."""

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("period")
        gap, period = series["gap"].to_numpy(), series["period"].to_numpy()
        runs = best_runs(gap)
        means = np.array([gap[a:b].mean() for a, b in runs])
        return pd.DataFrame({
            "exporter_iso": series["exporter_iso"].iat[0], "first_period": [period[a] for a, _ in runs], "last_period": [period[b - 1] for _, b in runs],
            "periods": [b - a for a, b in runs], "mean_gap": means, "change": np.r_[np.nan, np.diff(means)]})

    runs = gaps.where("gap is not null").groupBy("exporter_iso").applyInPandas(
        cut, "exporter_iso string, first_period string, last_period string, periods bigint, mean_gap double, change double")
    return runs.withColumn("change", F.when(~F.isnan("change"), F.col("change")))
