"""Column profiles: counts, nulls, mean, spread, extremes and exact quartiles.

One aggregate pass gives counts, nulls, moments and extremes; the quartiles
of all columns come from one sort of their counted values. Only
the finished profile (one row per column) is rendered to text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timberflow.functions.ranks import nearest_rank, ranks_of_counts

QUARTILES = (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))
PROFILE_COLUMNS = ("column_name", "count", "null_count", "mean", "std", "min", "q25", "q50", "q75", "max")


@F.pandas_udf(T.StringType())
def _render(values: pd.Series, integral: pd.Series) -> pd.Series:
    """Numbers as text: integers plainly, doubles in shortest round-trip form."""
    out = []
    for v, is_int in zip(values, integral):
        if v is None or pd.isna(v):
            # Arrow hands nulls over as NaN; a profile has no NaN statistics.
            out.append(None)
        elif is_int and float(v).is_integer():
            out.append(str(int(v)))
        else:
            out.append(repr(float(v)))
    return pd.Series(out, dtype=object)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df`` with its statistics rendered as strings.

    ``df`` is read twice: for the aggregates and for the counted values behind the quartiles.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    integral = {f.name for f in fields if isinstance(f.dataType, T.IntegralType)}
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"c{i}"), F.count_if(c.isNull()).alias(f"z{i}")]
        if f.name in numeric:
            d = c.cast("double")
            aggs += [
                F.avg(d).alias(f"m{i}"), F.stddev_samp(d).alias(f"s{i}"),
                F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}"),
                F.lit(None).cast("string").alias(f"los{i}"), F.lit(None).cast("string").alias(f"his{i}"),
            ]
        else:
            aggs += [
                F.lit(None).cast("double").alias(f"m{i}"), F.lit(None).cast("double").alias(f"s{i}"),
                F.lit(None).cast("double").alias(f"lo{i}"), F.lit(None).cast("double").alias(f"hi{i}"),
                F.min(c.cast("string")).alias(f"los{i}"), F.max(c.cast("string")).alias(f"his{i}"),
            ]
    one = df.agg(*aggs)
    parts = ", ".join(
        f"'{f.name}', c{i}, z{i}, m{i}, s{i}, lo{i}, hi{i}, los{i}, his{i}, {str(f.name in integral).lower()}"
        for i, f in enumerate(fields)
    )
    long = one.selectExpr(
        f"stack({len(fields)}, {parts}) AS (column_name, count, null_count, mean, std, "
        "lo, hi, los, his, integral)"
    )
    if numeric:
        pairs = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in numeric)
        counted = (
            df.selectExpr(f"stack({len(numeric)}, {pairs}) AS (column_name, value)").where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count("*").alias("times"))
        )
        wide = ranks_of_counts(counted, ["column_name"], {name: nearest_rank(q) for name, q in QUARTILES}).drop("n")
        long = long.join(wide, "column_name", "left")
    else:
        long = long.select("*", *[F.lit(None).cast("double").alias(name) for name, _ in QUARTILES])
    is_int = F.col("integral")
    return long.select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        _render(F.col("mean"), F.lit(False)).alias("mean"),
        _render(F.col("std"), F.lit(False)).alias("std"),
        F.coalesce(_render(F.col("lo"), is_int), F.col("los")).alias("min"),
        *[_render(F.col(name), is_int).alias(name) for name, _ in QUARTILES],
        F.coalesce(_render(F.col("hi"), is_int), F.col("his")).alias("max"),
    )
