"""Mirror flows: what the exporter and the importer each declared.

Exporters' reports (flow X) and importers' reports (flow M) describe the same
shipments from two sides. Orienting both as exporter -> importer and joining
them on the flow key shows where the declarations agree, differ, or exist on
one side only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLOW_KEY = ("period", "exporter_iso", "exporter_desc", "importer_iso", "importer_desc", "cmd_code")
ISO_FLOW_KEY = ("period", "exporter_iso", "importer_iso", "cmd_code")
MIRROR_COLUMNS = FLOW_KEY + ("net_wgt_exp", "primary_value_exp", "net_wgt_imp", "primary_value_imp")

_SUFFIX = {"X": "_exp", "M": "_imp"}


def one_side_flows(clean: DataFrame, flow_code: str) -> DataFrame:
    """One direction of the cleaned reports, oriented as exporter -> importer.

    ``X``: the reporter is the exporter and measures get ``_exp``; ``M``: the
    reporter is the importer and measures get ``_imp``. ``flow_code`` is
    dropped. Any other flow code is an error.
    """
    if flow_code not in _SUFFIX:
        raise ValueError(f"flow_code must be 'X' or 'M', not {flow_code!r}")
    exporter, importer = ("reporter", "partner") if flow_code == "X" else ("partner", "reporter")
    suffix = _SUFFIX[flow_code]
    return clean.where(F.col("flow_code") == flow_code).select(
        "period",
        F.col(f"{exporter}_iso").alias("exporter_iso"),
        F.col(f"{exporter}_desc").alias("exporter_desc"),
        F.col(f"{importer}_iso").alias("importer_iso"),
        F.col(f"{importer}_desc").alias("importer_desc"),
        "cmd_code",
        F.col("net_wgt").alias(f"net_wgt{suffix}"),
        F.col("primary_value").alias(f"primary_value{suffix}"),
    )


def pair_sides(exports: DataFrame, imports: DataFrame, keys) -> DataFrame:
    """Full outer pairing of two oriented sides on ``keys``; key columns are merged.

    Null keys never match. The flow key holds period, both countries and the
    product, so a large reporter spreads over many keys, and exact copies are
    removed map-side before the shuffle; when both sides arrive partitioned
    on the keys the join adds no exchange of its own.
    """
    keys = list(keys)
    exp_cols = [c for c in exports.columns if c not in keys]
    imp_cols = [c for c in imports.columns if c not in keys]
    return exports.join(imports, keys, "full").select(*keys, *exp_cols, *imp_cols)


def mirror_flows(clean: DataFrame, keys=FLOW_KEY, with_sides: bool = False) -> DataFrame:
    """Pair the export and import sides on the flow key, keeping one-sided rows.

    Repeated keys multiply; unmatched rows keep the other side's measures
    null. ``with_sides`` adds boolean ``has_exp`` and ``has_imp`` saying which
    side's row exists, independent of null measures.
    """
    exports = one_side_flows(clean, "X")
    imports = one_side_flows(clean, "M")
    if keys != FLOW_KEY:
        drop = [c for c in FLOW_KEY if c not in keys]
        exports, imports = exports.drop(*drop), imports.drop(*drop)
    if with_sides:
        exports = exports.withColumn("has_exp", F.lit(True))
        imports = imports.withColumn("has_imp", F.lit(True))
    paired = pair_sides(exports, imports, keys)
    columns = list(keys) + ["net_wgt_exp", "primary_value_exp", "net_wgt_imp", "primary_value_imp"]
    if with_sides:
        return paired.select(
            *columns,
            F.coalesce("has_exp", F.lit(False)).alias("has_exp"),
            F.coalesce("has_imp", F.lit(False)).alias("has_imp"),
        )
    return paired.select(*columns)


def oriented_reports(clean_rows: DataFrame) -> DataFrame:
    """Cleaned rows of both flows with exporter and importer columns, before de-duplication."""
    is_export = F.col("flow_code") == "X"
    return clean_rows.select(
        "period",
        F.when(is_export, F.col("reporter_iso")).otherwise(F.col("partner_iso")).alias("exporter_iso"),
        F.when(is_export, F.col("reporter_desc")).otherwise(F.col("partner_desc")).alias("exporter_desc"),
        F.when(is_export, F.col("partner_iso")).otherwise(F.col("reporter_iso")).alias("importer_iso"),
        F.when(is_export, F.col("partner_desc")).otherwise(F.col("reporter_desc")).alias("importer_desc"),
        "cmd_code", "flow_code", "net_wgt", "primary_value",
    )


def mirror_flows_co_partitioned(filtered: DataFrame, with_sides: bool = False) -> DataFrame:
    """Mirror flows from cleaned-but-not-de-duplicated rows, one shuffle per side.

    ``filtered`` holds the nine cleaning columns after the row rules and
    before removing repeats. Each side is dealt on the flow key once; removing
    repeats and the pairing join both keep that partitioning. Repeats are
    removed by sorted or hashed rows that can spill, never in one key's array.
    """
    oriented = oriented_reports(filtered)
    sides = []
    for flow, suffix in (("X", "_exp"), ("M", "_imp")):
        side = oriented.where(F.col("flow_code") == flow).select(
            *FLOW_KEY, F.col("net_wgt").alias(f"net_wgt{suffix}"), F.col("primary_value").alias(f"primary_value{suffix}"),
        ).repartition(*FLOW_KEY).distinct()
        if with_sides:
            side = side.withColumn(f"has{suffix}", F.lit(True))
        sides.append(side)
    paired = pair_sides(sides[0], sides[1], FLOW_KEY)
    if with_sides:
        return paired.select(
            *MIRROR_COLUMNS,
            F.coalesce("has_exp", F.lit(False)).alias("has_exp"),
            F.coalesce("has_imp", F.lit(False)).alias("has_imp"),
        )
    return paired.select(*MIRROR_COLUMNS)


def mirror_flows_iso_keys(clean: DataFrame) -> DataFrame:
    """Mirror flows paired on ISO codes only, each side summed per key first.

    Name variants of one country no longer split a pair, and each key gives
    at most one row. Sums skip nulls and are null when all inputs are null.
    """
    sides = []
    for flow, suffix in (("X", "_exp"), ("M", "_imp")):
        side = one_side_flows(clean, flow).groupBy(*ISO_FLOW_KEY).agg(
            F.sum(f"net_wgt{suffix}").alias(f"net_wgt{suffix}"),
            F.sum(f"primary_value{suffix}").alias(f"primary_value{suffix}"),
        )
        sides.append(side)
    return pair_sides(sides[0], sides[1], ISO_FLOW_KEY).select(
        *ISO_FLOW_KEY, "net_wgt_exp", "primary_value_exp", "net_wgt_imp", "primary_value_imp"
    )


def match_status():
    """'matched', 'export_only' or 'import_only' from the side markers."""
    return (
        F.when(F.col("has_exp") & F.col("has_imp"), "matched")
        .when(F.col("has_exp"), "export_only")
        .otherwise("import_only")
    )
