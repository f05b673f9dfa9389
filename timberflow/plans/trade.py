"""Jobs over cleaned trade: orientation, mirror flows and discrepancy indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.functions.exprs import ROUGH_WOOD_PREFIX
from timberflow.functions.naming import snake_name
from timberflow.operators import cleaning, discrepancy, mirror, uncertainty
from timberflow.operators.profiling import profile_columns
from timberflow.plans.inputs import REGULATED, cleaned
from timberflow.sources import schemas, sinks
from timberflow.sources.tables import read_reports, read_table, table_path
from timberflow.storage import job_dir, written


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw to snake-case column names of the customs and forestry tables."""
    rows = []
    for table in ("customs_reports", "forestry_stats"):
        for raw in spark.read.parquet(table_path(data_dir, table)).columns:
            rows.append((table, raw, snake_name(raw)))
    return spark.createDataFrame(rows, "table_name string, raw_name string, snake_name string")


def clean_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir, REGULATED, ("X", "M"))


def oriented_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return mirror.one_side_flows(cleaned(spark, data_dir), "X")


def oriented_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    return mirror.one_side_flows(cleaned(spark, data_dir), "M")


def mirror_table(
    spark: SparkSession, data_dir: str, with_sides: bool = False, prefix: str | None = None
) -> DataFrame:
    """Mirror flows of the regulated extract, optionally of one product family only.

    ``cmd_code`` is part of the flow key, so restricting both sides to a
    prefix before the full join gives the same rows as filtering after it,
    while the filter reaches the Parquet scan (it cannot cross the join's
    coalesced key).
    """
    rows = cleaning.filter_trade(read_reports(spark, data_dir, REGULATED))
    if prefix is not None:
        rows = rows.where(F.col("cmd_code").startswith(prefix))
    return mirror.mirror_flows_co_partitioned(rows, with_sides=with_sides)


def mirror_flows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mirror flows of the regulated extract, written as comma CSV and profiled.

    Returns the written table read back with its declared schema; the column
    profile is written beside it.
    """
    out = out_dir or job_dir(spark, "mirror_flows")
    flows = written(spark, mirror_table(spark, data_dir), "mirror_table")
    sinks.write_csv(flows, f"{out}/mirror")
    profile_columns(flows).write.parquet(f"{out}/profile")
    return sinks.read_csv(spark, f"{out}/mirror", schemas.MIRROR)


def mirror_flows_iso_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return mirror.mirror_flows_iso_keys(cleaned(spark, data_dir))


def mirror_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    sides = mirror_table(spark, data_dir, with_sides=True)
    return sides.groupBy("period", mirror.match_status().alias("status")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("primary_value_exp").alias("value_exp"),
        F.sum("primary_value_imp").alias("value_imp"),
    )


def discrepancy_index_table(spark: SparkSession, data_dir: str, on_zero: str = "nan") -> DataFrame:
    return discrepancy.discrepancy_index(mirror_table(spark, data_dir, prefix=ROUGH_WOOD_PREFIX), on_zero=on_zero)


def discrepancy_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rough-wood discrepancy index per exporter, written as a two-column CSV, highest first."""
    out = out_dir or job_dir(spark, "discrepancy_index")
    index = discrepancy_index_table(spark, data_dir).orderBy(*discrepancy.index_order())
    sinks.write_csv(index, f"{out}/index", single_file=True)
    return sinks.read_csv(spark, f"{out}/index", schemas.INDEX)


def discrepancy_index_skip_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return discrepancy_index_table(spark, data_dir, on_zero="skip").orderBy(*discrepancy.index_order())


def rough_wood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of each rough-wood mirror row, null where both sides declared nothing."""
    return mirror_table(spark, data_dir, prefix=ROUGH_WOOD_PREFIX).select("exporter_iso", "period", discrepancy.score("skip").alias("score"))


def discrepancy_index_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrepancy index per exporter with a 95 % interval from resampling its flows."""
    return uncertainty.index_intervals(rough_wood_scores(spark, data_dir))


def declaration_gap_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years in which each exporter's mean declaration gap shifted to a new level."""
    gaps = rough_wood_scores(spark, data_dir).groupBy("exporter_iso", "period").agg(F.avg("score").alias("gap"))
    return uncertainty.gap_breaks(gaps)


def index_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return discrepancy.rank_exporters(discrepancy_index_table(spark, data_dir))


def index_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return discrepancy.discrepancy_index(
        mirror_table(spark, data_dir, prefix=ROUGH_WOOD_PREFIX), by=("period",), with_rows=True
    ).select("exporter_iso", "period", "discrepancies_index", "rows")


def index_by_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    m = mirror_table(spark, data_dir).withColumn("heading", F.substring("cmd_code", 1, 4))
    return discrepancy.discrepancy_index(m, prefix=None, by=("heading",), with_rows=True).select(
        "exporter_iso", "heading", "discrepancies_index", "rows"
    )


def index_ratio_of_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return discrepancy.index_ratio_of_sums(mirror_table(spark, data_dir, prefix=ROUGH_WOOD_PREFIX))


def pair_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return discrepancy.pair_discrepancy(mirror_table(spark, data_dir, with_sides=True, prefix=ROUGH_WOOD_PREFIX))


def underdeclared_exports(spark: SparkSession, data_dir: str, ratio: float = 0.5) -> DataFrame:
    """Matched rough-wood flows whose exporter declares under ``ratio`` of the importer's value.

    Per exporter and year: matched flows, how many are under-declared, and the
    value the exporter and the importers declared on those flows. A screen
    for the pattern the index summarises, at the level of single flows.
    """
    sides = mirror_table(spark, data_dir, with_sides=True, prefix=ROUGH_WOOD_PREFIX).where(
        F.col("has_exp") & F.col("has_imp")
    )
    low = F.coalesce(F.col("primary_value_exp"), F.lit(0.0)) < F.lit(ratio) * F.coalesce(
        F.col("primary_value_imp"), F.lit(0.0)
    )
    return sides.groupBy("exporter_iso", "period").agg(
        F.count(F.lit(1)).alias("matched_flows"),
        F.count_if(low).alias("underdeclared_flows"),
        F.coalesce(F.sum(F.when(low, F.col("primary_value_exp"))), F.lit(0.0)).alias("declared_value"),
        F.coalesce(F.sum(F.when(low, F.col("primary_value_imp"))), F.lit(0.0)).alias("partner_value"),
    )
