"""Report versions: latest revision per report key, batch audits and quarantine.

A report is identified by (extract, period, reporter, flow, partner, product).
A download run can land a report again (an exact repeat) or re-issue it with
changed measures (a revision, landed later). The current version of a report
is the row from its latest landed batch. Picking it is an aggregate with
``max_by`` per key. Rows are dealt once, on the whole key, so a reporter with a third
of all rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPORT_KEY = ("extract", "period", "reporterCode", "flowCode", "partnerCode", "cmdCode")
VERSION_PAYLOAD = (
    "reporterISO", "reporterDesc", "partnerISO", "partnerDesc", "netWgt", "primaryValue",
    "qty", "grossWgt", "cifvalue", "fobvalue", "batch", "landed_at",
)
LATEST_COLUMNS = REPORT_KEY + VERSION_PAYLOAD


def latest_revisions(reports: DataFrame, payload=VERSION_PAYLOAD) -> DataFrame:
    """One row per report key: the version with the greatest (landed_at, batch).

    Landing a batch again, or landing batches in another order, gives the
    same result. Few reports have several versions, so rows are dealt before they are
    aggregated: to combine them first, each scan task would sort all its rows and spill.
    """
    payload = list(payload)
    for needed in ("landed_at", "batch"):
        if needed not in payload:
            payload.append(needed)
    latest = reports.select(*REPORT_KEY, *payload).repartition(*REPORT_KEY).groupBy(*REPORT_KEY).agg(
        F.max_by(F.struct(*payload), F.struct("landed_at", "batch")).alias("_v")
    )
    return latest.select(*REPORT_KEY, *[F.col(f"_v.{c}").alias(c) for c in payload])


def version_history(reports: DataFrame) -> DataFrame:
    """Each version of each report with the span in which it was current.

    A landing opens a new version only if it changes a measure, so landing a
    batch again adds none. ``valid_to`` is when the next version opened, null
    for the current one. Rows are dealt once, on the report key; a report's
    rows are only its own landings.
    """
    landings = (
        reports.select(*REPORT_KEY, "batch", "landed_at", "netWgt", "primaryValue")
        .repartition(*REPORT_KEY)
        .groupBy(*REPORT_KEY, "landed_at")
        .agg(F.max_by(F.struct("netWgt", "primaryValue"), "batch").alias("_measures"))
    )
    in_order = Window.partitionBy(*REPORT_KEY).orderBy("landed_at")
    before = F.lag("_measures").over(in_order)
    opened = landings.withColumn("_opens", before.isNull() | ~before.eqNullSafe(F.col("_measures"))).where("_opens")
    return opened.select(
        *REPORT_KEY,
        F.row_number().over(in_order).cast("bigint").alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
        "_measures.netWgt", "_measures.primaryValue",
    )


def versions_at(history: DataFrame, moment: Column) -> DataFrame:
    """The versions that were current at ``moment``: what a job run then would have read."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def batch_audit(reports: DataFrame) -> DataFrame:
    """Per landed batch: size, products, exact repeats, revisions and World rows."""
    sizes = reports.groupBy("batch").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("cmdCode").alias("distinct_products"),
        F.count_if(F.col("partnerISO") == "W00").alias("world_rows"),
    )
    distinct_rows = reports.distinct().groupBy("batch").agg(F.count(F.lit(1)).alias("_distinct"))
    # Copies of one report in one batch collapse map-side before any join.
    versions = reports.groupBy(*REPORT_KEY, "batch", "landed_at").agg(F.count(F.lit(1)).alias("_c"))
    first_seen = versions.groupBy(*REPORT_KEY).agg(F.min("landed_at").alias("_first"))
    revisions = (
        versions.join(first_seen, list(REPORT_KEY))
        .groupBy("batch")
        .agg(F.coalesce(F.sum(F.when(F.col("landed_at") > F.col("_first"), F.col("_c"))), F.lit(0)).cast("bigint").alias("revisions"))
    )
    return (
        sizes.join(distinct_rows, "batch").join(revisions, "batch")
        .select(
            "batch", "landed_at", "rows", "distinct_products",
            (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
            "revisions", "world_rows",
        )
    )


def quarantine_reason() -> Column:
    """First broken rule of a landed report, or null when the row is valid."""
    key_null = None
    for c in ("period", "reporterISO", "flowCode", "partnerISO", "cmdCode"):
        test = F.col(c).isNull()
        key_null = test if key_null is None else key_null | test
    return (
        F.when(key_null, "null_key")
        .when(~F.col("period").rlike("^[0-9]{4}$"), "bad_period")
        .when(~F.col("flowCode").isin("X", "M"), "bad_flow")
        .when(~F.col("cmdCode").rlike("^[0-9]{6}$"), "bad_product")
        .when((F.col("netWgt") < 0) | (F.col("primaryValue") < 0), "negative_measure")
        .when(F.col("refYear") != F.col("period").try_cast("int"), "period_mismatch")
    )


def split_quarantine(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with key, batch, landed_at and reason)."""
    tagged = reports.withColumn("_reason", quarantine_reason())
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = tagged.where(F.col("_reason").isNotNull()).select(
        *REPORT_KEY, "batch", "landed_at", F.col("_reason").alias("reason")
    )
    return valid, quarantined
