"""Discrepancy indices over mirror flows.

Each mirror row scores (e - i) / (e + i) from the exporter's declared value e
and the importer's declared value i (nulls read as 0): +1 for an export-only
flow, -1 for an import-only one. The index of an exporter is the unweighted
mean of its rows' scores; a value well below 0 means its partners declare
more than it does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timberflow.functions.exprs import ROUGH_WOOD_PREFIX, normalized_difference


def with_prefix(mirror: DataFrame, prefix: str | None = ROUGH_WOOD_PREFIX) -> DataFrame:
    """Mirror rows of one product family (string prefix of ``cmd_code``)."""
    if prefix is None:
        return mirror
    return mirror.where(F.col("cmd_code").startswith(prefix))


def score(on_zero: str = "nan") -> Column:
    return normalized_difference(F.col("primary_value_exp"), F.col("primary_value_imp"), on_zero)


def index_order() -> list[Column]:
    """Descending index with NaN first (nulls last), ties by exporter."""
    return [F.desc_nulls_last("discrepancies_index"), F.asc("exporter_iso")]


def discrepancy_index(
    mirror: DataFrame,
    prefix: str | None = ROUGH_WOOD_PREFIX,
    on_zero: str = "nan",
    by: tuple[str, ...] = (),
    with_rows: bool = False,
) -> DataFrame:
    """Mean score per exporter (and the ``by`` columns), highest first.

    With ``on_zero='nan'`` a zero-total row makes its exporter's index NaN;
    with ``on_zero='skip'`` such rows are left out, and an exporter whose rows
    are all skipped gets a null index. The mean is a partial-plus-final hash
    aggregate, so a hot exporter is combined map-side before the shuffle.
    """
    scored = with_prefix(mirror, prefix).select("exporter_iso", *by, score(on_zero).alias("s"))
    aggs = [F.avg("s").alias("discrepancies_index")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return scored.groupBy("exporter_iso", *by).agg(*aggs)


def rank_exporters(index: DataFrame) -> DataFrame:
    """Attach the 1-based rank of each exporter in index order.

    The index has one row per exporter, a table bounded by the number of
    countries, so one ordered window over it is cheap.
    """
    w = Window.orderBy(*index_order())
    return index.select(
        F.row_number().over(w).cast("int").alias("rank"), "exporter_iso", "discrepancies_index"
    )


def index_ratio_of_sums(mirror: DataFrame, prefix: str | None = ROUGH_WOOD_PREFIX) -> DataFrame:
    """Value-weighted gap per exporter: (E - I) / (E + I) of summed values."""
    sums = with_prefix(mirror, prefix).groupBy("exporter_iso").agg(
        F.sum(F.coalesce("primary_value_exp", F.lit(0.0))).alias("value_exp"),
        F.sum(F.coalesce("primary_value_imp", F.lit(0.0))).alias("value_imp"),
    )
    return sums.select(
        "exporter_iso", "value_exp", "value_imp",
        normalized_difference(F.col("value_exp"), F.col("value_imp"), "skip").alias(
            "discrepancies_index"
        ),
    )


def pair_discrepancy(mirror_sides: DataFrame, prefix: str | None = ROUGH_WOOD_PREFIX) -> DataFrame:
    """Per exporter-importer pair: summed values on both sides and one-sided counts.

    Needs mirror rows with the ``has_exp`` / ``has_imp`` side markers.
    """
    sums = with_prefix(mirror_sides, prefix).groupBy("exporter_iso", "importer_iso").agg(
        F.sum(F.coalesce("primary_value_exp", F.lit(0.0))).alias("value_exp"),
        F.sum(F.coalesce("primary_value_imp", F.lit(0.0))).alias("value_imp"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("has_exp") & ~F.col("has_imp")).alias("export_only"),
        F.count_if(F.col("has_imp") & ~F.col("has_exp")).alias("import_only"),
    )
    return sums.select(
        "exporter_iso", "importer_iso", "value_exp", "value_imp", "rows", "export_only",
        "import_only",
        normalized_difference(F.col("value_exp"), F.col("value_imp"), "skip").alias("gap"),
    )
