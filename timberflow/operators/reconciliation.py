"""One best value per bilateral flow, and trade matrices built on it.

Exporters and importers often declare different values for the same flow. How far a
country's declarations lie from its partners' over all flows tells how much to trust it,
and the reconciled value leans towards the more reliable side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberflow.operators.mirror import ISO_FLOW_KEY

# Forestry statistics: elements that make up what stays in the country.
PRODUCTION, EXPORT_QUANTITY = "5516", "5916"
CUBIC_METRES = "m³"


def declared_flows(clean: DataFrame) -> DataFrame:
    """Summed value per flow as declared by the exporter and by the importer, by ISO codes."""
    is_export = F.col("flow_code") == "X"
    exporter, importer = (
        F.when(is_export, F.col(a)).otherwise(F.col(b)) for a, b in (("reporter_iso", "partner_iso"), ("partner_iso", "reporter_iso"))
    )
    return (
        clean.where(F.col("reporter_iso") != F.col("partner_iso"))
        .groupBy("period", exporter.alias("exporter_iso"), importer.alias("importer_iso"), "cmd_code")
        .agg(
            F.sum(F.when(is_export, F.col("primary_value"))).alias("value_exp"),
            F.sum(F.when(~is_export, F.col("primary_value"))).alias("value_imp"),
        )
    )


def reconcile(flows: DataFrame) -> DataFrame:
    """``flows`` with ``value``, weighted by the reliability of the two countries in their roles.

    A country's error in a role is its mean absolute log ratio to its
    partners' declarations. The other side's error is a value's weight, so the
    value never lies outside the two declarations. Where one side is missing
    or not above 0, the larger declaration counts. ``flows`` is read twice;
    it should be a written table.
    """
    both = (F.col("value_exp") > 0) & (F.col("value_imp") > 0)
    gap = F.abs(F.ln(F.col("value_exp") / F.col("value_imp")))
    matched = flows.where(both)
    errors = {role: matched.groupBy(f"{role}_iso").agg(F.avg(gap).alias(f"_{role}_error")) for role in ("exporter", "importer")}
    for role, error in errors.items():
        # One row per country.
        flows = flows.join(F.broadcast(error), f"{role}_iso", "left")
    exp_error, imp_error = F.col("_exporter_error"), F.col("_importer_error")
    larger, smaller = F.greatest("value_exp", "value_imp"), F.least("value_exp", "value_imp")
    weighted = (F.col("value_exp") * imp_error + F.col("value_imp") * exp_error) / (exp_error + imp_error)
    value = F.when(~F.coalesce(both, F.lit(False)), larger).when(exp_error + imp_error == 0, F.col("value_exp")).otherwise(
        # Rounding may step over a bound.
        F.greatest(smaller, F.least(larger, weighted))
    )
    return flows.select(*ISO_FLOW_KEY, "value_exp", "value_imp", value.alias("value"))


def export_prices(reports: DataFrame) -> DataFrame:
    """USD per cubic metre of each heading's declared exports in each period."""
    priced = reports.where(
        (F.col("flowCode") == "X") & (F.col("altQtyUnitAbbr") == CUBIC_METRES) & (F.col("altQty") > 0) & F.col("primaryValue").isNotNull()
    )
    return priced.groupBy("period", F.substring("cmdCode", 1, 4).alias("heading")).agg(
        (F.sum("primaryValue") / F.sum("altQty")).alias("price")
    )


def domestic_flows(stats: DataFrame, item_products: DataFrame, prices: DataFrame, last_year: str) -> DataFrame:
    """What each country sells to itself per year and heading: production less exports, at export prices.

    Missing quantities count as 0. Without a price, or when exports reach
    production, there is no domestic flow.
    """
    quantity = F.when(F.col("element_code") == PRODUCTION, F.col("value")).when(F.col("element_code") == EXPORT_QUANTITY, -F.col("value"))
    kept = (
        stats.where(
            F.col("area_code_iso3").isNotNull() & (F.col("year") <= last_year) & F.col("element_code").isin(PRODUCTION, EXPORT_QUANTITY)
        )
        .distinct()
        .join(item_products, "item_code")
        .groupBy(F.col("year").alias("period"), "heading", F.col("area_code_iso3").alias("exporter_iso"))
        .agg(F.sum(quantity).alias("_quantity"))
    )
    valued = kept.join(prices, ["period", "heading"]).withColumn("value", F.col("_quantity") * F.col("price"))
    return valued.where(F.col("value") > 0).select("period", "heading", "exporter_iso", F.col("exporter_iso").alias("importer_iso"), "value")


def trade_matrix(flows: DataFrame, item_products: DataFrame, domestic: DataFrame) -> DataFrame:
    """Reconciled flows per year, heading and country pair, with the domestic flows on the diagonal."""
    headings = item_products.select("heading").distinct()
    foreign = (
        flows.withColumn("heading", F.substring("cmd_code", 1, 4))
        .join(headings, "heading", "left_semi")
        .groupBy("period", "heading", "exporter_iso", "importer_iso")
        .agg(F.sum("value").alias("value"))
    )
    return foreign.unionByName(domestic)


def workaround_shares(flows: DataFrame, matrix: DataFrame, scope: DataFrame, rough_prefix: str) -> DataFrame:
    """Per law, exporter outside it and phase: where its trade goes before and after the law.

    Flows are summed by the sets of laws that cover their importer and their
    product before they meet the laws, so overlapping laws never multiply
    them. A law without an implementation year is left out with its products.
    """
    scope = scope.select("due_diligence_policy", "reporter_iso", "code", "year_implementation")
    first = scope.groupBy("due_diligence_policy").agg(F.min("year_implementation").alias("first_year")).where("first_year is not null")
    # The hand-kept list of laws.
    listed = [F.struct(F.lit(law).alias("law"), F.lit(year).alias("first_year")) for law, year in first.collect()]
    laws = F.array(*listed).cast("array<struct<law:string,first_year:string>>")
    in_force = scope.join(first, "due_diligence_policy", "left_semi")

    def laws_by(column: str, key: str, name: str) -> DataFrame:
        return in_force.groupBy(F.col(column).alias(key)).agg(F.sort_array(F.collect_set("due_diligence_policy")).alias(name))

    members = {role: F.broadcast(laws_by("reporter_iso", f"{role}_iso", f"_{role}_laws")) for role in ("exporter", "importer")}
    sums = (
        flows.join(laws_by("code", "cmd_code", "_product_laws"), "cmd_code")
        .join(members["importer"], "importer_iso", "left")
        .groupBy("exporter_iso", "period", "_importer_laws", "_product_laws", F.col("cmd_code").startswith(rough_prefix).alias("_rough"))
        .agg(F.sum("value").alias("value"))
    )

    def by_law(rows: DataFrame) -> DataFrame:
        """``rows`` once for each law that their exporter is not a member of, with the phase."""
        each = rows.join(members["exporter"], "exporter_iso", "left").withColumn("_law", F.explode(laws)).withColumn("due_diligence_policy", F.col("_law.law"))
        outside = ~F.coalesce(F.array_contains("_exporter_laws", F.col("due_diligence_policy")), F.lit(False))
        return each.where(outside).withColumn("phase", F.when(F.col("period") < F.col("_law.first_year"), "before").otherwise("after"))

    key = ["due_diligence_policy", "exporter_iso", "phase"]
    to_member = F.coalesce(F.array_contains("_importer_laws", F.col("due_diligence_policy")), F.lit(False))
    covered = F.array_contains("_product_laws", F.col("due_diligence_policy"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("value"))), F.lit(0.0))

    shares = by_law(sums).groupBy(*key).agg(
        F.try_divide(total(to_member & covered), total(to_member)).alias("covered_share"),
        F.try_divide(total(to_member & covered), total(covered)).alias("member_share"),
        F.try_divide(total(to_member & F.col("_rough")), total(to_member)).alias("rough_share"),
    )
    at_home = F.col("exporter_iso") == F.col("importer_iso")
    yearly = matrix.groupBy("exporter_iso", "period").agg(F.sum(F.when(at_home, F.col("value"))).alias("_home"), F.sum("value").alias("_all"))
    home = by_law(yearly).groupBy(*key).agg(F.try_divide(F.sum("_home"), F.sum("_all")).alias("home_share"))
    return shares.join(home, key, "left")
