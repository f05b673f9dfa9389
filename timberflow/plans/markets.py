"""Market structure jobs: rankings, concentration, blocs, diversion and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.functions.exprs import ROUGH_WOOD_PREFIX, period_int
from timberflow.functions.ranks import lower_median, rank_select
from timberflow.operators import revisions
from timberflow.operators.rankings import top_k
from timberflow.plans.inputs import PLACEBO, REGULATED, cleaned
from timberflow.plans.trade import mirror_table
from timberflow.sources.tables import read_reports, read_table


def top_partners_per_importer(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    values = cleaned(spark, data_dir, REGULATED, ("M",)).groupBy("reporter_iso", "period", "partner_iso").agg(
        F.sum("primary_value").alias("value")
    )
    ranked = top_k(values, ["reporter_iso", "period"], [F.desc_nulls_last("value"), F.asc("partner_iso")], k)
    return ranked.select("reporter_iso", "period", "rank", "partner_iso", "value")


def top_exporters_by_product(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    values = (
        mirror_table(spark, data_dir)
        .groupBy("cmd_code", "period", "exporter_iso")
        .agg(F.sum("primary_value_imp").alias("value"))
        .where(F.col("value").isNotNull())
    )
    ranked = top_k(values, ["cmd_code", "period"], [F.desc("value"), F.asc("exporter_iso")], k)
    return ranked.select("cmd_code", "period", "rank", "exporter_iso", "value")


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl index of each importer's suppliers per heading and year.

    hhi = sum(v^2) / (sum v)^2 over partners, so one aggregate after the
    per-partner sums is enough.
    """
    rows = cleaned(spark, data_dir, REGULATED, ("M",)).unionByName(cleaned(spark, data_dir, PLACEBO, ("M",)))
    per_partner = rows.groupBy(
        "reporter_iso", F.substring("cmd_code", 1, 4).alias("heading"), "period", "partner_iso"
    ).agg(F.coalesce(F.sum("primary_value"), F.lit(0.0)).alias("v"))
    per_group = per_partner.groupBy("reporter_iso", "heading", "period").agg(
        F.count_if(F.col("v") > 0).alias("suppliers"),
        F.sum("v").alias("total_value"),
        F.sum(F.col("v") * F.col("v")).alias("_sq"),
    )
    return per_group.where(F.col("total_value") > 0).select(
        "reporter_iso", "heading", "period", "suppliers", "total_value",
        (F.col("_sq") / (F.col("total_value") * F.col("total_value"))).alias("hhi"),
    )


def bloc_aggregate_imports(spark: SparkSession, data_dir: str, bloc_law: str = "concordia_timber") -> DataFrame:
    """The bloc's imports from outside partners, as if it were one reporter."""
    # Member countries of one bloc: bounded by the number of countries.
    members = F.broadcast(
        read_table(spark, data_dir, "law_members").where(F.col("law") == bloc_law).select("iso").distinct()
    )
    rows = (
        cleaned(spark, data_dir, REGULATED, ("M",))
        .join(members.withColumnRenamed("iso", "reporter_iso"), "reporter_iso", "left_semi")
        .join(members.withColumnRenamed("iso", "partner_iso"), "partner_iso", "left_anti")
    )
    return rows.groupBy("period", "cmd_code", "partner_iso").agg(
        F.countDistinct("reporter_iso").alias("members"),
        F.sum("net_wgt").alias("net_wgt"),
        F.sum("primary_value").alias("primary_value"),
    )


def _first_law_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """First year any law is in force, per member country: one row per country, broadcast."""
    return F.broadcast(read_table(spark, data_dir, "law_members").groupBy("iso").agg(F.min("year").alias("_since")))


def diversion_by_market_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rough-wood export value to markets with a law in force versus markets without."""
    since = _first_law_year(spark, data_dir)
    rows = mirror_table(spark, data_dir, prefix=ROUGH_WOOD_PREFIX)
    joined = rows.join(since, rows["importer_iso"] == since["iso"], "left")
    market = F.when(
        F.col("_since").isNotNull() & (F.col("_since") <= period_int(F.col("period"))), "regulated"
    ).otherwise("unregulated")
    value = F.coalesce("primary_value_imp", "primary_value_exp", F.lit(0.0))
    return joined.groupBy("exporter_iso", "period", market.alias("market")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(value).alias("value")
    )


def indirect_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-step rough-wood routes origin -> via -> destination per year.

    The via country has no law in force that year and the destination has one.
    Edges are first summed to one row per (period, exporter, importer), so the
    path join works on a table bounded by countries squared per year.
    """
    since = _first_law_year(spark, data_dir)
    edges = (
        mirror_table(spark, data_dir, prefix=ROUGH_WOOD_PREFIX)
        .groupBy("period", "exporter_iso", "importer_iso")
        .agg(F.sum(F.coalesce("primary_value_imp", "primary_value_exp", F.lit(0.0))).alias("value"))
    )
    def regulated(role: str):
        start = F.col(f"{role}_since")
        return start.isNotNull() & (start <= period_int(F.col("period")))

    first = edges.select(
        "period", F.col("exporter_iso").alias("origin"), F.col("importer_iso").alias("via"),
        F.col("value").alias("value_in"),
    ).join(since.select(F.col("iso").alias("via"), F.col("_since").alias("via_since")), "via", "left").where(
        ~regulated("via")
    )
    second = edges.select(
        "period", F.col("exporter_iso").alias("via"), F.col("importer_iso").alias("destination"),
        F.col("value").alias("value_out"),
    ).join(
        since.select(F.col("iso").alias("destination"), F.col("_since").alias("destination_since")),
        "destination", "left",
    ).where(regulated("destination"))
    routes = first.join(second, ["period", "via"]).where(
        (F.col("origin") != F.col("via"))
        & (F.col("via") != F.col("destination"))
        & (F.col("origin") != F.col("destination"))
    )
    return routes.select("period", "origin", "via", "destination", "value_in", "value_out")


def world_total_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared World total against the sum of partner rows, from current report versions."""
    latest = revisions.latest_revisions(read_reports(spark, data_dir))
    world = F.col("partnerISO") == "W00"
    partner = F.col("partnerISO").isNotNull() & (F.col("partnerISO") != "W00")
    groups = latest.groupBy("extract", "reporterISO", "period", "flowCode", "cmdCode").agg(
        F.count_if(world).alias("_world_rows"),
        F.sum(F.when(world, F.col("primaryValue"))).alias("world_value"),
        F.coalesce(F.sum(F.when(partner, F.col("primaryValue"))), F.lit(0.0)).alias("partner_sum"),
    )
    return groups.where(F.col("_world_rows") > 0).select(
        "extract", "reporterISO", "period", "flowCode", "cmdCode", "world_value", "partner_sum",
        (F.col("world_value") - F.col("partner_sum")).alias("gap"),
    )


def name_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO codes reported under more than one exact area name."""
    reports = read_reports(spark, data_dir)
    def named(iso: str, name: str):
        return F.when(F.col(name).isNotNull(), F.col(iso))

    sides = reports.select(
        F.array(
            F.struct(F.col("reporterISO").alias("iso"), F.col("reporterDesc").alias("name")),
            F.struct(F.col("partnerISO").alias("iso"), F.col("partnerDesc").alias("name")),
        ).alias("_pairs"),
        F.array_distinct(
            F.array_compact(F.array(named("reporterISO", "reporterDesc"), named("partnerISO", "partnerDesc")))
        ).alias("_isos"),
    )
    names = (
        sides.select(F.explode("_pairs").alias("p"))
        .select("p.iso", "p.name")
        .where(F.col("iso").isNotNull() & F.col("name").isNotNull())
        .groupBy("iso")
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
        .where(F.size("names") >= 2)
    )
    rows = sides.select(F.explode("_isos").alias("iso")).groupBy("iso").agg(F.count(F.lit(1)).alias("rows"))
    return names.join(rows, "iso").select("iso", "names", "rows")


def unit_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned imports of both extracts (each cleaned on its own) with their unit value."""
    rows = cleaned(spark, data_dir, REGULATED, ("M",)).unionByName(cleaned(spark, data_dir, PLACEBO, ("M",)))
    ok = F.col("primary_value").isNotNull() & F.col("net_wgt").isNotNull() & (F.col("net_wgt") > 0)
    return rows.where(ok).withColumn("unit_value", F.col("primary_value") / F.col("net_wgt"))


def unit_values_by_code_year(spark: SparkSession, data_dir: str) -> DataFrame:
    medians = rank_select(unit_value_rows(spark, data_dir), ["cmd_code", "period"], "unit_value", lower_median())
    return medians.select("cmd_code", "period", "n", F.col("unit_value").alias("median_unit_value"))


def approx_median_unit_value(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    return unit_value_rows(spark, data_dir).groupBy("cmd_code", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("unit_value", 0.5, accuracy).alias("median_unit_value"),
    )


def unit_value_outliers(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Records priced above ``factor`` x or below 1 / ``factor`` x their product-year median."""
    rows = unit_value_rows(spark, data_dir)
    medians = unit_values_by_code_year(spark, data_dir).drop("n")
    joined = rows.join(medians, ["cmd_code", "period"]).where(F.col("median_unit_value") != 0)
    ratio = F.col("unit_value") / F.col("median_unit_value")
    return joined.where((ratio > factor) | (ratio < 1.0 / factor)).select(
        "period", "reporter_iso", "reporter_desc", "flow_code", "partner_iso", "partner_desc",
        "cmd_code", "net_wgt", "primary_value", "unit_value", "median_unit_value", ratio.alias("ratio"),
    )


def approx_distinct_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading partners per reporter, year and flow.

    A group has at most one partner for each country code, so counting them
    exactly costs no more than a sketch and small counts are never off.
    """
    rows = read_reports(spark, data_dir).where(F.col("partnerISO").isNotNull())
    return rows.groupBy("reporterISO", "period", "flowCode").agg(
        F.count_distinct("partnerISO").cast("double").alias("partners")
    )
