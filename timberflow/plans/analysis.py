"""Network and policy-effect jobs built on mirror flows and the stacked panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.functions.exprs import ROUGH_WOOD_PREFIX, period_int
from timberflow.operators import estimation, network
from timberflow.plans.panels import stacked_did_panel
from timberflow.plans.trade import mirror_table
from timberflow.sources.tables import read_table

EVENT_WINDOW = 5


def _rough_wood(spark: SparkSession, data_dir: str, with_sides: bool = False) -> DataFrame:
    return mirror_table(spark, data_dir, with_sides=with_sides, prefix=ROUGH_WOOD_PREFIX)


def trade_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, countries grouped by matched rough-wood declarations."""
    edges = (
        _rough_wood(spark, data_dir, with_sides=True)
        .where(F.col("has_exp") & F.col("has_imp"))
        .select("period", F.col("exporter_iso").alias("src"), F.col("importer_iso").alias("dst"))
        .distinct()
    )
    return network.connected_components(edges)


def trade_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, PageRank of countries in the rough-wood network weighted by declared value."""
    edges = _rough_wood(spark, data_dir).groupBy(
        "period", F.col("exporter_iso").alias("src"), F.col("importer_iso").alias("dst")
    ).agg(F.sum(F.coalesce("primary_value_imp", "primary_value_exp", F.lit(0.0))).alias("weight"))
    return network.pagerank(edges)


def _did_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = stacked_did_panel(spark, data_dir).where(F.col("log_value").isNotNull())
    return panel.withColumn("treated_reporter", F.concat_ws("|", F.col("treated").cast("string"), "reporter_iso"))


def did_policy_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way (and more) fixed-effects difference-in-differences on log import value."""
    frame = _did_frame(spark, data_dir).withColumn(
        "did", F.when((F.col("treated") == 1) & (F.col("post") == 1), F.lit("1"))
    )
    fit = estimation.fit_fixed_effects(
        frame, "log_value", ["reporter_iso", "period", "cmd_code", "treated_reporter", "did"], "did"
    )
    return spark.createDataFrame(
        [(fit.coefficients.get("1"), fit.std_errors.get("1"), fit.n)], "beta double, se double, n bigint"
    )


def event_study_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects by year relative to implementation (-5..5, -1 left out as the reference)."""
    frame = _did_frame(spark, data_dir)
    k = F.when(
        F.col("first_year").isNotNull(),
        F.greatest(F.lit(-EVENT_WINDOW), F.least(F.lit(EVENT_WINDOW), period_int(F.col("period")) - F.col("first_year"))),
    )
    frame = frame.withColumn("_k", k).withColumn(
        "event", F.when((F.col("treated") == 1) & F.col("_k").isNotNull() & (F.col("_k") != -1), F.col("_k").cast("string"))
    )
    fit = estimation.fit_fixed_effects(
        frame, "log_value", ["reporter_iso", "period", "cmd_code", "treated_reporter", "event"], "event"
    )
    counts = frame.where(F.col("treated") == 1).groupBy(F.col("_k").alias("relative_year")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    rows = [(j, fit.coefficients.get(str(j))) for j in range(-EVENT_WINDOW, EVENT_WINDOW + 1) if j != -1]
    coefs = spark.createDataFrame(rows, "relative_year int, coefficient double")
    return coefs.join(counts, "relative_year", "left").select(
        "relative_year", "coefficient", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def gravity_policy_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """PPML gravity estimate of a law's effect on bilateral rough-wood imports.

    Outcome: importer-declared rough-wood value per (exporter, importer, year),
    zero where only the exporter declared the flow. Regressor: the importer has
    a law in force that year and the exporter has none (imports that fall under
    due diligence). Exporter-year and importer-year effects absorb everything
    that varies by country and year.
    """
    # One row per member country: bounded by the number of countries.
    since = F.broadcast(read_table(spark, data_dir, "law_members").groupBy("iso").agg(F.min("year").alias("_since")))
    flows = _rough_wood(spark, data_dir).groupBy("period", "exporter_iso", "importer_iso").agg(
        F.coalesce(F.sum("primary_value_imp"), F.lit(0.0)).alias("value")
    )
    year = period_int(F.col("period"))
    flows = flows.join(since.select(F.col("iso").alias("importer_iso"), F.col("_since").alias("_imp")), "importer_iso", "left")
    flows = flows.join(since.select(F.col("iso").alias("exporter_iso"), F.col("_since").alias("_exp")), "exporter_iso", "left")
    law = (F.col("_imp").isNotNull() & (F.col("_imp") <= year)) & ~(F.col("_exp").isNotNull() & (F.col("_exp") <= year))
    frame = flows.select(
        "period", "value", law.cast("double").alias("law"),
        F.concat_ws("|", "exporter_iso", "period").alias("exporter_year"),
        F.concat_ws("|", "importer_iso", "period").alias("importer_year"),
    )
    fit = estimation.poisson_two_way(frame, "value", "law", "exporter_year", "importer_year", "period")
    return spark.createDataFrame(
        [(fit["beta"], int(fit["n"]), int(fit["iterations"]), bool(fit["converged"]))],
        "beta double, n bigint, iterations int, converged boolean",
    )
