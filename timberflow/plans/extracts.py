"""Landing-zone jobs: report versions, quarantine, coverage checks and gated extracts."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timberflow.operators import completeness, coverage, forestry, revisions
from timberflow.plans.inputs import PLACEBO, REGULATED, scope_for
from timberflow.sources import schemas, sinks
from timberflow.sources.landing import conform, read_forestry_batches, read_landed
from timberflow.sources.tables import read_reports, read_table, table_path
from timberflow.storage import completed_or_fresh, job_dir, written

TRADE_FLOWS = ("X", "M")
logger = logging.getLogger(__name__)


def latest_revision_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.latest_revisions(read_reports(spark, data_dir))


def report_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every report with the time span in which it was current."""
    return revisions.version_history(read_reports(spark, data_dir))


def expected_final_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each period is at the end of the last full landing year, and how many reports to expect."""
    counts = written(spark, completeness.landing_counts(read_reports(spark, data_dir)), "landing_counts")
    last = read_reports(spark, data_dir).agg(F.year(F.max("landed_at"))).first()[0]
    return completeness.expected_reports(counts, (last or 0) - 1)


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.batch_audit(read_reports(spark, data_dir))


def quarantine_invalid_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid reports and the quarantine separately; return the quarantine."""
    out = out_dir or job_dir(spark, "quarantine_invalid_reports")
    valid, quarantined = revisions.split_quarantine(read_reports(spark, data_dir))
    valid.write.parquet(f"{out}/valid")
    quarantined.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def extract_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = spark.read.parquet(table_path(data_dir, "customs_reports"))
    width = len(reports.columns)
    return reports.groupBy("extract").agg(F.count(F.lit(1)).alias("rows")).select(
        "extract", "rows", F.lit(width).cast("int").alias("columns"), (F.col("rows") == 0).alias("empty")
    )


def observed_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct non-null periods, products and flows per extract, with their rank.

    Each (extract, dimension) window holds one row per distinct value, a set
    bounded by the years, products and flows of the request.
    """
    reports = read_reports(spark, data_dir)
    parts = [
        reports.select("extract", F.lit(dim).alias("dimension"), F.col(col).alias("value"))
        for dim, col in coverage.TRADE_DIMENSIONS
    ]
    values = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("extract", "dimension").orderBy("value")
    return values.withColumn("rank", F.row_number().over(w).cast("int"))


def trade_coverage(spark: SparkSession, data_dir: str, extract: str = REGULATED) -> DataFrame:
    """Coverage report of one extract against its requested periods, products and flows."""
    reports = read_reports(spark, data_dir, extract)
    requested = coverage.requested_values(
        spark, coverage.requested_periods(), TRADE_FLOWS, scope_for(spark, data_dir, extract).select("code")
    )
    return coverage.coverage_report(coverage.observed_values(reports), requested)


def coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_coverage(spark, data_dir, REGULATED)


def placebo_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage report of the placebo extract against the placebo scope's products."""
    return trade_coverage(spark, data_dir, PLACEBO)


def consolidated_extract(spark: SparkSession, data_dir: str, extract: str) -> DataFrame:
    """Every landed report of an extract, all batches, cast to the nine declared columns."""
    return conform(read_reports(spark, data_dir, extract), schemas.TRADE_RAW)


def land_trade_extract(
    spark: SparkSession, data_dir: str, extract: str = REGULATED, out_dir: str | None = None
) -> DataFrame:
    """Consolidate an extract and write it as gzip Parquet only when its coverage is exact.

    Raises :class:`timberflow.sources.sinks.CoverageError` otherwise, which
    names the table of all gaps. The extract is written in one job: a rerun into the same folder
    returns a finished earlier write as it is, and after a stop mid-write it
    writes the whole table again beside the unfinished folder, so no batch is
    ever appended twice.
    """
    out = out_dir or job_dir(spark, f"land_trade_extract/{extract}")
    done, target = completed_or_fresh(spark, f"{out}/extract")
    if not done:
        table = consolidated_extract(spark, data_dir, extract)
        sinks.write_gated(trade_coverage(spark, data_dir, extract), lambda: sinks.write_parquet_gzip(table, target), f"{out}/coverage-{uuid4().hex}")
    return spark.read.schema(schemas.TRADE_RAW).parquet(target)


def consolidate_trade_batches(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """All landed JSON report batches under ``landing_dir`` as one gzip Parquet table of declared types."""
    out = out_dir or job_dir(spark, "consolidate_trade_batches")
    sinks.write_parquet_gzip(read_landed(spark, landing_dir, schemas.TRADE_BATCH), f"{out}/reports")
    return spark.read.schema(schemas.TRADE_BATCH).parquet(f"{out}/reports")


def consolidate_forestry_batches(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """All landed forestry batches under ``landing_dir`` as one semicolon CSV with snake-case columns."""
    out = out_dir or job_dir(spark, "consolidate_forestry_batches")
    sinks.write_csv(read_forestry_batches(spark, landing_dir), f"{out}/statistics", sep=";")
    return sinks.read_csv(spark, f"{out}/statistics", schemas.FORESTRY_STATS, sep=";")


def export_semicolon_csv(spark: SparkSession, data_dir: str, extract: str = REGULATED, out_dir: str | None = None) -> DataFrame:
    """A landed extract exported unchanged as one semicolon CSV dataset and read back.

    The dataset is one folder of part files written in parallel, each with the
    header: an extract grows with the data, so it is never funnelled through
    a single task.
    """
    out = out_dir or job_dir(spark, "export_semicolon_csv")
    sinks.write_csv(read_reports(spark, data_dir, extract), f"{out}/extract", sep=";")
    return sinks.read_csv(spark, f"{out}/extract", schemas.CUSTOMS_REPORTS, sep=";")


def leaf_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return forestry.leaf_items(read_table(spark, data_dir, "forestry_params"))


def forestry_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return forestry.item_coverage(
        read_table(spark, data_dir, "forestry_stats"), read_table(spark, data_dir, "forestry_params")
    )


def forestry_by_element(spark: SparkSession, data_dir: str) -> DataFrame:
    return forestry.by_element(read_table(spark, data_dir, "forestry_stats")).drop("item")


def forestry_customs_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forestry export quantities against customs export weights per country, year and heading."""
    from timberflow.plans.inputs import cleaned

    exports = cleaned(spark, data_dir, REGULATED, ("X",)).unionByName(cleaned(spark, data_dir, PLACEBO, ("X",)))
    return forestry.reconcile_exports(read_table(spark, data_dir, "forestry_stats"), read_table(spark, data_dir, "item_products"), exports)


def apparent_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return forestry.apparent_consumption(forestry.by_element(read_table(spark, data_dir, "forestry_stats")))


def land_forestry_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fail: bool = False
) -> DataFrame:
    """All forestry rows, written as semicolon CSV only when the item coverage is exact.

    When the check fails, only the report of missing and unexpected item codes
    is written. The job then raises :class:`timberflow.sources.sinks.CoverageError`
    if ``fail``, else logs where the report lies and returns the unwritten table.
    """
    out = out_dir or job_dir(spark, "land_forestry_extract")
    done, target = completed_or_fresh(spark, f"{out}/extract")
    if done:
        return sinks.read_csv(spark, target, schemas.FORESTRY_EXTRACT, sep=";")
    stats = read_table(spark, data_dir, "forestry_stats")
    report = forestry.item_coverage(stats, read_table(spark, data_dir, "forestry_params"))
    table = conform(stats, schemas.FORESTRY_EXTRACT)
    try:
        sinks.write_gated(report, lambda: sinks.write_csv(table, target, sep=";"), f"{out}/coverage-{uuid4().hex}")
    except sinks.CoverageError as gap:
        if fail:
            raise
        logger.warning("%s", gap)
        return table
    return sinks.read_csv(spark, target, schemas.FORESTRY_EXTRACT, sep=";")


def upsert_curated_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed batches merged in landing order into a curated, keyed report table."""
    from timberflow.operators.curation import CuratedReports

    out = out_dir or job_dir(spark, "upsert_curated_reports")
    return CuratedReports(spark, out).merge_all(read_reports(spark, data_dir))


def mirror_flows_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror flows from the current version of each regulated report."""
    from timberflow.operators import cleaning, mirror

    latest = revisions.latest_revisions(read_reports(spark, data_dir, REGULATED))
    return mirror.mirror_flows_co_partitioned(cleaning.filter_trade(latest))


def revision_effect_on_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exporter: the rough-wood index from all landed rows and from current versions only.

    Re-issued reports with changed measures multiply mirror pairs when every
    landed version is kept; the difference shows how much that moves each
    exporter's index.
    """
    from timberflow.functions.exprs import ROUGH_WOOD_PREFIX
    from timberflow.operators import cleaning, discrepancy, mirror

    def index(reports: DataFrame, name: str) -> DataFrame:
        rows = cleaning.filter_trade(reports).where(F.col("cmd_code").startswith(ROUGH_WOOD_PREFIX))
        return discrepancy.discrepancy_index(mirror.mirror_flows_co_partitioned(rows)).withColumnRenamed(
            "discrepancies_index", name
        )

    reports = read_reports(spark, data_dir, REGULATED)
    every = index(reports, "index_all_versions")
    current = index(revisions.latest_revisions(reports), "index_current_versions")
    return every.join(current, "exporter_iso", "full").select(
        "exporter_iso", "index_all_versions", "index_current_versions",
        (F.col("index_current_versions") - F.col("index_all_versions")).alias("difference"),
    )
