"""Low-tail trimming of cleaned import records.

Both cuts come from the same cleaned table before either is applied. The cut
of a measure is its exact nearest-rank quantile; rows at or below a cut go,
nulls pass, and only the low tail is removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.functions.ranks import nearest_rank, rank_select
from timberflow.operators.cleaning import MEASURES

DEFAULT_Q = 0.05


def melt_measures(df: DataFrame, measures: Sequence[str] = MEASURES, keep: Sequence[str] = ()) -> DataFrame:
    """Long form (measure, value) of the measure columns, after the columns of ``keep``."""
    pairs = ", ".join(f"'{m}', `{m}`" for m in measures)
    return df.selectExpr(*keep, f"stack({len(measures)}, {pairs}) AS (measure, value)")


def every_measure(spark: SparkSession, result: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """(measure, n, cut) from (measure, n, value), with a row for measures without values too."""
    names = spark.createDataFrame([(m,) for m in measures], "measure string")
    return names.join(result, "measure", "left").select(
        "measure",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("value").cast("double").alias("cut"),
    )


def low_tail_cuts(
    clean: DataFrame, q: float = DEFAULT_Q, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Exact cut per measure: the sorted non-null value at floor((n - 1) * q + 0.5).

    One row per measure (measure, n, cut); a measure without values has n = 0
    and a null cut.
    """
    cuts = rank_select(melt_measures(clean, measures), ["measure"], "value", nearest_rank(q))
    return every_measure(clean.sparkSession, cuts, measures)


def approx_low_tail_cuts(
    clean: DataFrame, q: float = DEFAULT_Q, measures: Sequence[str] = MEASURES,
    accuracy: int = 100_000,
) -> DataFrame:
    """Sketch-based cut per measure, within n / accuracy positions of the exact one.

    The exact count comes first so the sketch is asked for the percentage whose
    nearest index is the exact target position.
    """
    long = melt_measures(clean, measures)
    counts = long.groupBy("measure").agg(F.count("value").alias("n"))
    target = F.floor((F.col("n") - 1).cast("double") * q + 0.5)
    rows = []
    for m in measures:
        n_row = counts.where(F.col("measure") == m).select("n", target.alias("k")).first()
        if n_row is None or n_row["n"] == 0:
            continue
        p = min(1.0, (n_row["k"] + 0.5) / n_row["n"])
        rows.append(
            long.where(F.col("measure") == m).agg(
                F.lit(m).alias("measure"),
                F.count("value").alias("n"),
                F.percentile_approx("value", F.lit(p), accuracy).alias("value"),
            )
        )
    if not rows:
        empty = clean.sparkSession.createDataFrame([], "measure string, n bigint, value double")
        return every_measure(clean.sparkSession, empty, measures)
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return every_measure(clean.sparkSession, result, measures)


def trim_low_outliers(
    clean: DataFrame, cuts: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Keep rows strictly above every measure's cut, or null in it.

    ``cuts`` is the (measure, n, cut) table; it has one row per measure, so it
    is pivoted to one row and broadcast.
    """
    wide = cuts.groupBy().agg(
        *[F.max(F.when(F.col("measure") == m, F.col("cut"))).alias(f"_cut_{m}") for m in measures]
    )
    keep = None
    for m in measures:
        rule = F.col(m).isNull() | F.col(f"_cut_{m}").isNull() | (F.col(m) > F.col(f"_cut_{m}"))
        keep = rule if keep is None else keep & rule
    return clean.crossJoin(F.broadcast(wide)).where(keep).select(*clean.columns)
