"""Jobs over reconciled flows: one value per flow, trade matrices and responses to the laws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.functions.exprs import ROUGH_WOOD_PREFIX
from timberflow.operators import balancing, cleaning, reconciliation, revisions
from timberflow.operators.synthetic_control import synthetic_control
from timberflow.operators.weights import fill_weights, weight_accuracy
from timberflow.plans.inputs import REGULATED, regulated_scope
from timberflow.sources.tables import read_reports, read_table
from timberflow.storage import job_dir, written

CLEANED_PAYLOAD = ("reporterISO", "reporterDesc", "partnerISO", "partnerDesc", "netWgt", "primaryValue")


def current_trade(spark: SparkSession, data_dir: str, extract: str | None = None, flows=("X", "M")) -> DataFrame:
    """Cleaned records of the current version of each report, of one extract or of both."""
    latest = revisions.latest_revisions(read_reports(spark, data_dir, extract), CLEANED_PAYLOAD)
    return cleaning.clean_trade(latest, flows=flows)


def reconciled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One best value per bilateral flow, leaning towards the more reliable country."""
    declared = written(spark, reconciliation.declared_flows(current_trade(spark, data_dir)), "declared_flows")
    return reconciliation.reconcile(declared)


def _matrix(spark: SparkSession, data_dir: str, flows: DataFrame) -> DataFrame:
    products = read_table(spark, data_dir, "item_products")
    domestic = reconciliation.domestic_flows(
        read_table(spark, data_dir, "forestry_stats"), products,
        reconciliation.export_prices(read_reports(spark, data_dir)), cleaning.cutoff_year(),
    )
    return reconciliation.trade_matrix(flows, products, domestic)


def trade_matrix_with_domestic_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade per year, heading and country pair, with what each country sells to itself."""
    return _matrix(spark, data_dir, reconciled_flows(spark, data_dir))


def workaround_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts to uncovered products, other markets, processed wood and home use around each law."""
    flows = written(spark, reconciled_flows(spark, data_dir), "reconciled_flows")
    scope = written(spark, regulated_scope(spark, data_dir), "regulated_scope")
    return reconciliation.workaround_shares(flows, _matrix(spark, data_dir, flows), scope, ROUGH_WOOD_PREFIX)


def flows_balanced_to_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reconciled flows scaled to the World totals that exporters and importers declared.

    Export totals that no flow can carry and the share to which each import
    total is met are written beside the balanced flows.
    """
    out = out_dir or job_dir(spark, "flows_balanced_to_totals")
    flows = written(spark, reconciled_flows(spark, data_dir).where("value > 0").drop("value_exp", "value_imp"), "positive_flows")
    latest = revisions.latest_revisions(read_reports(spark, data_dir), ("reporterISO", "partnerISO", "primaryValue"))
    totals = written(spark, balancing.declared_totals(latest), "declared_totals")
    balancing.balance(flows, totals).write.parquet(f"{out}/flows")
    balanced = spark.read.parquet(f"{out}/flows")
    balancing.unplaced_totals(flows, totals).write.parquet(f"{out}/unplaced_export_totals")
    balancing.missed_totals(balanced, totals).write.parquet(f"{out}/import_totals")
    return balanced


def fill_missing_weights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trade records with missing weights filled from their value and comparable prices.

    How well known weights are met is written beside the records, with the
    same figure for the product's median price.
    """
    out = out_dir or job_dir(spark, "fill_missing_weights")
    fill_weights(written(spark, current_trade(spark, data_dir), "current_trade")).write.parquet(f"{out}/records")
    filled = spark.read.parquet(f"{out}/records")
    weight_accuracy(filled).write.parquet(f"{out}/accuracy")
    return filled


def synthetic_control_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import path of each law's members against a mix of countries without a law that moved alike before."""
    imports = current_trade(spark, data_dir, REGULATED, ("M",)).select("reporter_iso", "period", F.col("primary_value").alias("value"))
    totals = imports.groupBy("reporter_iso", "period").agg(F.sum("value").alias("value"))
    return synthetic_control(written(spark, totals, "yearly_imports"), read_table(spark, data_dir, "law_members"))
