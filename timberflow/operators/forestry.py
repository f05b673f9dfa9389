"""Forestry statistics: wide element table, apparent consumption and item coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Element codes of the forestry statistics and the column each becomes.
ELEMENTS = (
    ("5516", "production"),
    ("5616", "import_qty"),
    ("5916", "export_qty"),
    ("5622", "import_value"),
    ("5922", "export_value"),
)


def leaf_item_filter():
    """Item codes that are not aggregates (aggregates carry a '>')."""
    return ~F.col("code").contains(">")


def requested_items(params: DataFrame) -> DataFrame:
    return params.where((F.col("par") == "item") & leaf_item_filter()).select(
        F.col("code").alias("item_code")
    ).distinct()


def leaf_items(params: DataFrame) -> DataFrame:
    """All elements and every non-aggregate item, repeated rows once."""
    keep = (F.col("par") == "element") | ((F.col("par") == "item") & leaf_item_filter())
    return params.where(keep).select("par", "code", "label").distinct()


def by_element(stats: DataFrame) -> DataFrame:
    """One row per area, item and year with one value column per element.

    A conditional aggregate rather than ``pivot`` so the element list is fixed
    and no extra job discovers it.
    """
    distinct = stats.distinct()
    return distinct.groupBy("area", "item_code", "year").agg(
        F.max("area_code_iso3").alias("area_iso"),
        F.max("item").alias("item"),
        *[F.max(F.when(F.col("element_code") == code, F.col("value"))).alias(name) for code, name in ELEMENTS],
    ).select("area", "area_iso", "item_code", "item", "year", *[name for _, name in ELEMENTS])


def apparent_consumption(wide: DataFrame) -> DataFrame:
    """Production plus imports minus exports, per country, item and year (not clipped)."""
    rows = wide.where(F.col("area_iso").isNotNull() & F.col("production").isNotNull())
    return rows.select(
        "area_iso", "item_code", "year", "production", "import_qty", "export_qty",
        (
            F.col("production") + F.coalesce("import_qty", F.lit(0.0)) - F.coalesce("export_qty", F.lit(0.0))
        ).alias("consumption"),
    )


def item_coverage(stats: DataFrame, params: DataFrame) -> DataFrame:
    """Requested item codes missing from the statistics, and observed ones never requested."""
    requested = requested_items(params)
    observed = stats.select("item_code").distinct()
    missing = requested.join(observed, "item_code", "left_anti").withColumn("status", F.lit("missing"))
    unexpected = observed.join(requested, "item_code", "left_anti").withColumn("status", F.lit("unexpected"))
    return missing.unionByName(unexpected)


def reconcile_exports(stats: DataFrame, item_products: DataFrame, customs_exports: DataFrame) -> DataFrame:
    """Forestry export quantities (m3) against customs export weights (kg).

    Both sides are summed per country, year and the heading that ``item_products``
    gives for each item; ``customs_exports`` holds cleaned export records
    (reporter_iso, period, cmd_code, net_wgt). One row per key of either side,
    the other side's value null when it has no such exports; kg_per_m3 is null
    unless both are positive.
    """
    forestry = (
        by_element(stats).where(F.col("area_iso").isNotNull() & F.col("export_qty").isNotNull())
        .join(item_products, "item_code")
        .groupBy(F.col("area_iso").alias("iso"), "year", "heading")
        .agg(F.sum("export_qty").alias("forestry_export_qty"))
    )
    customs = (
        customs_exports.withColumn("heading", F.substring("cmd_code", 1, 4))
        .join(item_products.select("heading").distinct(), "heading", "left_semi")
        .groupBy(F.col("reporter_iso").alias("iso"), F.col("period").alias("year"), "heading")
        .agg(F.sum("net_wgt").alias("customs_export_wgt"))
    )
    both = forestry.join(customs, ["iso", "year", "heading"], "full")
    ratio = F.when(
        (F.col("forestry_export_qty") > 0) & (F.col("customs_export_wgt") > 0),
        F.col("customs_export_wgt") / F.col("forestry_export_qty"),
    )
    return both.select("iso", "year", "heading", "forestry_export_qty", "customs_export_wgt", ratio.alias("kg_per_m3"))
