"""Bilateral flows adjusted to the totals that countries declare.

Flows and World totals come from different reports and contradict each other. Each flow is
scaled by a factor of its exporter and one of its importer: exporters' totals then hold
exactly, and importers' as nearly as the same flows allow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORLD = "W00"
MARKET = ["period", "cmd_code"]
#: About so many flows are balanced in one task.
BATCH = 500_000


def declared_totals(latest: DataFrame) -> DataFrame:
    """Total exports (flow X) and imports (M) above 0 that each country declared per period and product."""
    return (
        latest.where(F.col("partnerISO") == WORLD)
        .groupBy("period", F.col("cmdCode").alias("cmd_code"), F.col("flowCode").alias("flow_code"), F.col("reporterISO").alias("iso"))
        .agg(F.sum("primaryValue").alias("total"))
        .where(F.col("total") > 0)
    )


def scale_factors(values: np.ndarray, exporter: np.ndarray, importer: np.ndarray, exports: np.ndarray, imports: np.ndarray) -> np.ndarray:
    """``values`` times both factors. ``exports`` and ``imports`` hold each country's total, NaN without one.

    An exporter's factor is its total over its scaled values. An importer's is
    its total over its balanced values, which hold the factor themselves, so
    it is a square root of totals over values. That halves what is left to
    correct in every round, and the rounds end at the one solution.
    """
    a, b = np.ones(len(exports)), np.ones(len(imports))
    has_a, has_b = ~np.isnan(exports), ~np.isnan(imports)
    while True:
        a = np.where(has_a, exports / np.bincount(exporter, values * b[importer], len(a)), 1.0)
        step = np.where(has_b, np.sqrt(imports / np.bincount(importer, values * a[exporter], len(b))), 1.0)
        settled = np.allclose(step, b, rtol=1e-13, atol=0)
        b = step
        if settled:
            # Exporters' totals hold exactly with the last factors of the importers.
            a = np.where(has_a, exports / np.bincount(exporter, values * b[importer], len(a)), 1.0)
            return values * a[exporter] * b[importer]


def balance(flows: DataFrame, totals: DataFrame) -> DataFrame:
    """``flows`` (value above 0) with ``balanced_value``.

    Products and years are balanced apart from each other. Many share a task,
    but never one several tasks: it has one flow for each pair of countries at
    most. ``flows`` is counted first; it should be a written table.
    """
    parts = 1 + flows.count() // BATCH
    part = F.pmod(F.xxhash64(*MARKET), F.lit(parts)).alias("part")

    def run(own: pd.DataFrame, declared: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for role, flow_code in (("exporter", "X"), ("importer", "M")):
            key = [*MARKET, f"{role}_iso"]
            total = declared[declared["flow_code"] == flow_code].rename(columns={"iso": key[-1]})
            number = own.groupby(key, sort=False).ngroup().to_numpy()
            side = np.full(number.max(initial=-1) + 1, np.nan)
            side[number] = own[key].merge(total, "left", key)["total"].to_numpy(dtype=float)
            sides.append((number, side))
        (exporter, exports), (importer, imports) = sides
        balanced = scale_factors(own["value"].to_numpy(), exporter, importer, exports, imports)
        return own.drop(columns="part").assign(balanced_value=balanced)

    return flows.select("*", part).groupBy("part").cogroup(totals.select("*", part).groupBy("part")).applyInPandas(
        run, "period string, exporter_iso string, importer_iso string, cmd_code string, value double, balanced_value double")


def unplaced_totals(flows: DataFrame, totals: DataFrame) -> DataFrame:
    """Export totals of countries without any flow that could carry them."""
    exporters = flows.select(*MARKET, F.col("exporter_iso").alias("iso")).distinct()
    return totals.where(F.col("flow_code") == "X").join(exporters, [*MARKET, "iso"], "left_anti").drop("flow_code")


def missed_totals(balanced: DataFrame, totals: DataFrame) -> DataFrame:
    """Each import total beside the sum of the importer's balanced flows, 0 if it has none."""
    sums = balanced.groupBy(*MARKET, F.col("importer_iso").alias("iso")).agg(F.sum("balanced_value").alias("balanced"))
    wanted = totals.where(F.col("flow_code") == "M").drop("flow_code").join(sums, [*MARKET, "iso"], "left")
    met = F.coalesce("balanced", F.lit(0.0))
    return wanted.select(*MARKET, "iso", "total", met.alias("balanced"), (met / F.col("total")).alias("share_met"))
