"""Exact order statistics at scale.

Spark's built-in percentiles either interpolate (``percentile``), pick a
different index (``percentile_disc``, ``percentile_approx``), or gather all
distinct values of a group into one aggregation buffer. The trimming and
price jobs need the exact value at a given zero-based position of the sorted
non-null values, per group, on tables where one group may hold a third of
all rows.

``rank_select`` brackets the wanted position with a distributed quantile
sketch, counts exactly how many values fall below and inside the bracket,
and repeats on the bracket until every group's bracket is small or holds few
distinct values. Only then are the distinct bracketed values ordered by a
window with their counts, one small partition per group.
The driver only ever receives one number per round; the per-group state
(one row per group) is cached, and checkpointed while it is refined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timberflow.storage import shared_dir, written

_V = "_rank_v"


def _in_range(lo: str, hi: str) -> Column:
    v = F.col(_V)
    return (F.col(lo).isNull() | (v >= F.col(lo))) & (F.col(hi).isNull() | (v <= F.col(hi)))


def rank_select(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    position: Callable[[Column], Column],
    *,
    max_window_rows: int = 200_000,
    buckets: int = 64,
    accuracy: int = 10_000,
    max_broadcast_groups: int = 10_000,
) -> DataFrame:
    """Per group of ``keys``: ``n`` non-null values and the value at ``position(n)``.

    ``position`` maps the non-null count to a zero-based position in ascending
    order (repeats counted). The result has one row per group present in
    ``df``, with ``n`` = 0 and a null value when the group has no non-null
    value. An empty ``keys`` gives one row for the whole table.
    """
    keys = list(keys)
    spark = df.sparkSession
    shared_dir(spark)
    global_group = not keys
    if global_group:
        df = df.withColumn("_rank_g", F.lit(0))
        keys = ["_rank_g"]
    values = df.select(*keys, F.col(value).cast("double").alias(_V))
    nonnull = values.where(F.col(_V).isNotNull())

    counts = values.groupBy(*keys).agg(F.count(_V).alias("n"))
    if global_group:
        # A global aggregate yields a row even on empty input.
        counts = spark.range(1).select(F.lit(0).alias("_rank_g")).join(counts, keys, "left").select(
            *keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
        )
    # One row per group: small, cached rather than written; the refinement
    # rounds below cut their growing lineage with checkpoints.
    counts = counts.persist()
    # Every join below pairs the values with one row per group. Broadcast that
    # side when the group count is checked to be small (a constant key, as in
    # the global case, would otherwise send every value to one task); leave
    # larger group tables to the planner's size-checked join choice.
    few_groups = counts.count() <= max_broadcast_groups

    def per_group(side: DataFrame) -> DataFrame:
        return F.broadcast(side) if few_groups else side

    state = (
        counts.where(F.col("n") > 0)
        .select(
            *keys,
            position(F.col("n")).cast("bigint").alias("_k"),
            F.lit(None).cast("double").alias("_lo"),
            F.lit(None).cast("double").alias("_hi"),
            F.lit(0).cast("bigint").alias("_below"),
            F.col("n").alias("_in"),
            F.lit(False).alias("_stuck"),
        )
        .persist()
    )

    def needs_refining(s: DataFrame) -> DataFrame:
        return s.where(
            (F.col("_in") > max_window_rows)
            & ~F.col("_stuck")
            & (F.col("_lo").isNull() | F.col("_hi").isNull() | (F.col("_lo") < F.col("_hi")))
        )

    probs = [i / buckets for i in range(buckets + 1)]
    # Each round makes a bracket smaller or marks it as stuck, so the rounds end.
    while True:
        pending = needs_refining(state)
        if pending.limit(1).count() == 0:
            break
        bracket = pending.select(*keys, "_lo", "_hi")
        inside = nonnull.join(per_group(bracket), keys).where(_in_range("_lo", "_hi"))
        sketch = inside.groupBy(*keys).agg(
            F.percentile_approx(_V, probs, accuracy).alias("_q")
        )
        rel = (F.col("_k") - F.col("_below")) / F.col("_in")
        j = F.floor(rel * buckets).cast("int")
        cand = pending.join(sketch, keys).select(
            *keys, "_k", "_lo", "_hi", "_below", "_in",
            F.element_at("_q", F.greatest(j - 1, F.lit(0)) + 1).alias("_nlo"),
            F.element_at("_q", F.least(j + 2, F.lit(buckets)) + 1).alias("_nhi"),
        )
        tally = (
            nonnull.join(per_group(cand.select(*keys, "_lo", "_hi", "_nlo", "_nhi")), keys)
            .where(_in_range("_lo", "_hi"))
            .groupBy(*keys)
            .agg(
                F.count_if(F.col(_V) < F.col("_nlo")).alias("_add"),
                F.count_if((F.col(_V) >= F.col("_nlo")) & (F.col(_V) <= F.col("_nhi"))).alias("_nin"),
            )
        )
        moved = cand.join(tally, keys)
        new_below = F.col("_below") + F.col("_add")
        ok = (new_below <= F.col("_k")) & (F.col("_k") < new_below + F.col("_nin")) & (
            F.col("_nin") < F.col("_in")
        )
        refined = moved.select(
            *keys, "_k",
            F.when(ok, F.col("_nlo")).otherwise(F.col("_lo")).alias("_lo"),
            F.when(ok, F.col("_nhi")).otherwise(F.col("_hi")).alias("_hi"),
            F.when(ok, new_below).otherwise(F.col("_below")).alias("_below"),
            F.when(ok, F.col("_nin")).otherwise(F.col("_in")).alias("_in"),
            (~ok).alias("_stuck"),
        )
        untouched = state.join(pending.select(*keys), keys, "left_anti")
        state = untouched.unionByName(refined).checkpoint()

    single = (F.col("_lo").isNotNull()) & (F.col("_lo") == F.col("_hi"))
    direct = state.where(single).select(*keys, F.col("_lo").alias("_value"))
    ranged = state.where(~single).select(*keys, "_k", "_lo", "_hi", "_below")
    # Repeated values are counted first, so a heavily tied group is a few rows here.
    tied = nonnull.join(per_group(ranged), keys).where(_in_range("_lo", "_hi")).groupBy(*keys, "_k", "_below", _V).count()
    window = Window.partitionBy(*keys).orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        tied.withColumn("_upto", F.col("_below") + F.sum("count").over(window))
        .where((F.col("_upto") > F.col("_k")) & (F.col("_upto") - F.col("count") <= F.col("_k")))
        .select(*keys, F.col(_V).alias("_value"))
    )
    result = counts.join(direct.unionByName(picked), keys, "left").select(
        *keys, "n", F.col("_value").alias(value)
    )
    if global_group:
        result = result.drop("_rank_g")
    return result


def ranks_of_counts(
    counts: DataFrame, keys: Sequence[str], positions: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Per group of ``keys``: ``n`` and the values at several positions, one column each.

    ``counts`` has one row per group and ``value`` with how many ``times`` it occurs; keys
    are not null. The values are sorted over all partitions once. Row counts per partition
    tell where each position lies, and only those partitions are ranked, so no group has to
    fit in a task and more positions cost no further pass.
    """
    keys = list(keys)
    ordered = written(
        counts.sparkSession,
        counts.select(*keys, "value", "times").repartitionByRange(*keys, "value").withColumn("_part", F.spark_partition_id()),
        "counted_values",
    )
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(*keys, "_part").agg(F.sum("times").alias("_rows")).select(
        *keys, "_part", "_rows",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(group).alias("n"))
    named = F.array(*[F.struct(F.lit(name).alias("name"), at(F.col("n")).cast("bigint").alias("at")) for name, at in positions.items()])
    wanted = parts.withColumn("_wanted", F.filter(
        named, lambda w: (w["at"] >= F.col("_before")) & (w["at"] < F.col("_before") + F.col("_rows")))).where(F.size("_wanted") > 0)
    upto = F.col("_before") + F.sum("times").over(Window.partitionBy(*keys, "_part").orderBy("value"))
    found = ordered.join(wanted, [*keys, "_part"]).withColumn("_upto", upto).select(*keys, "n", "value", "times", "_upto", F.explode("_wanted").alias("_w"))
    found = found.where((F.col("_w.at") < F.col("_upto")) & (F.col("_w.at") >= F.col("_upto") - F.col("times")))
    return found.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("_w.name") == name, F.col("value"))).alias(name) for name in positions])


def nearest_rank(q: float) -> Callable[[Column], Column]:
    """Zero-based nearest-rank position floor((n - 1) * q + 0.5)."""
    return lambda n: F.floor((n - F.lit(1)).cast("double") * F.lit(q) + F.lit(0.5))


def lower_median() -> Callable[[Column], Column]:
    """Zero-based position floor((n - 1) / 2): the lower middle value."""
    return lambda n: F.floor((n - F.lit(1)) / F.lit(2))
