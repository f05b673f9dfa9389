"""Exact rank selection against a brute-force sort, including the refinement rounds."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from timberflow.functions.ranks import lower_median, nearest_rank, rank_select


def brute(values, position):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return 0, None
    return len(vals), vals[position(len(vals))]


@pytest.mark.parametrize("window_rows,broadcast_groups", [(200_000, 10_000), (50, 10_000), (50, 0)])
def test_grouped_rank_select_matches_sort(spark, window_rows, broadcast_groups):
    rng = random.Random(7)
    rows = []
    # One hot group with a third of the rows, ties, nulls and a group of nulls only.
    for _ in range(3000):
        rows.append(("hot", float(rng.randint(0, 500))))
    for g in range(20):
        for _ in range(rng.randint(1, 300)):
            rows.append((f"g{g}", rng.choice([None, rng.random() * 100, 5.0])))
    rows.append(("empty", None))
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {
        r["g"]: (r["n"], r["v"])
        for r in rank_select(
            df, ["g"], "v", lower_median(), max_window_rows=window_rows, buckets=8,
            max_broadcast_groups=broadcast_groups,
        ).collect()
    }
    by_group: dict[str, list] = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for g, values in by_group.items():
        assert got[g] == brute(values, lambda n: (n - 1) // 2), g


@pytest.mark.parametrize("window_rows", [200_000, 100])
def test_global_nearest_rank(spark, window_rows):
    rng = random.Random(3)
    values = [rng.choice([None, round(rng.gauss(0, 10), 1)]) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = rank_select(df, [], "v", nearest_rank(0.05), max_window_rows=window_rows).first()
    n, cut = brute(values, lambda n: math.floor((n - 1) * 0.05 + 0.5))
    assert (row["n"], row["v"]) == (n, cut)


def test_rank_select_empty_input(spark):
    df = spark.createDataFrame([], "v double")
    row = rank_select(df, [], "v", nearest_rank(0.5)).first()
    assert (row["n"], row["v"]) == (0, None)


def test_result_independent_of_partitioning(spark):
    df = spark.range(2000).select((F.col("id") % 13).alias("g"), ((F.col("id") * 7919) % 1000).cast("double").alias("v"))
    a = sorted(rank_select(df.repartition(1), ["g"], "v", lower_median()).collect())
    b = sorted(rank_select(df.repartition(9, "v"), ["g"], "v", lower_median()).collect())
    assert a == b


@pytest.mark.parametrize("distinct", [1, 2])
def test_heavily_tied_column(spark, distinct):
    """The rows exceed the window limit, yet no value can be bracketed away."""
    df = spark.range(4000).select((F.col("id") % distinct).cast("double").alias("v"))
    got = rank_select(df, [], "v", lower_median(), max_window_rows=100).first()
    assert (got.n, got.v) == (4000, 0.0)
