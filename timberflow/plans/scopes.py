"""Jobs building the policy scope tables and their code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.operators import scope
from timberflow.plans.inputs import placebo_scope, regulated_scope
from timberflow.sources import schemas, sinks
from timberflow.sources.tables import read_table
from timberflow.storage import job_dir


def _codes(spark, data_dir, name="due_diligence_codes"):
    return read_table(spark, data_dir, name), read_table(spark, data_dir, "hs_catalogue")


def hierarchy_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    codes, catalogue = _codes(spark, data_dir)
    return scope.hierarchy_expand(codes, catalogue, "4")


def regulated_codes_hs6(spark: SparkSession, data_dir: str) -> DataFrame:
    codes, catalogue = _codes(spark, data_dir)
    return scope.regulated_codes(codes, catalogue).orderBy(*scope.SCOPE_ORDER)


def placebo_codes_hs6(spark: SparkSession, data_dir: str) -> DataFrame:
    codes, catalogue = _codes(spark, data_dir, "placebo_codes")
    return scope.placebo_codes(codes, catalogue).orderBy(*scope.SCOPE_ORDER)


def member_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    return scope.member_expand(
        read_table(spark, data_dir, "policy_members"), read_table(spark, data_dir, "due_diligence_codes")
    )


def _write_scope(spark: SparkSession, table: DataFrame, out: str) -> DataFrame:
    # A scope table is bounded by countries x 6-digit products: one file is fine.
    sinks.write_csv(table.orderBy(*scope.SCOPE_ORDER), out, single_file=True)
    return sinks.read_csv(spark, out, schemas.SCOPE)


def build_regulated_scope(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The regulated scope table, written as one sorted comma CSV and read back."""
    out = out_dir or job_dir(spark, "build_regulated_scope")
    return _write_scope(spark, regulated_scope(spark, data_dir), f"{out}/scope")


def build_placebo_scope(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The placebo scope table, written as one sorted comma CSV and read back."""
    out = out_dir or job_dir(spark, "build_placebo_scope")
    return _write_scope(spark, placebo_scope(spark, data_dir), f"{out}/scope")


def scope_size_by_law(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [("regulated", regulated_scope(spark, data_dir)), ("placebo", placebo_scope(spark, data_dir))]
    parts = [
        t.groupBy(F.lit(name).alias("scope"), "due_diligence_policy", "classification").agg(
            F.countDistinct("code").alias("products"),
            F.countDistinct("reporter_iso").alias("members"),
            F.count(F.lit(1)).alias("rows"),
        )
        for name, t in tables
    ]
    return parts[0].unionByName(parts[1])


def catalogue_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows that break the hierarchy: orphans, level or prefix mismatches."""
    cat = read_table(spark, data_dir, "hs_catalogue")
    lower = cat.where(F.col("level").isin("4", "6"))
    parents = cat.select("classification", F.col("code").alias("parent_code")).distinct()
    cols = ["classification", "code", "level", "parent_code"]
    orphan = lower.join(parents, ["classification", "parent_code"], "left_anti").select(
        *cols, F.lit("orphan").alias("problem")
    )
    level_mismatch = cat.where(
        ~F.coalesce(F.length("code") == F.col("level").try_cast("int"), F.lit(False))
    ).select(*cols, F.lit("level_mismatch").alias("problem"))
    prefix_mismatch = lower.where(~F.col("code").startswith(F.col("parent_code"))).select(
        *cols, F.lit("prefix_mismatch").alias("problem")
    )
    return orphan.unionByName(level_mismatch).unionByName(prefix_mismatch)


def edition_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-6 codes present in one edition and not the next, per consecutive pair."""
    full = read_table(spark, data_dir, "hs_catalogue")
    # The editions are a handful of labels (H3..H6); listing them names the pairs.
    editions = [r[0] for r in full.select("classification").distinct().orderBy("classification").collect()]
    cat = full.where(F.col("level") == "6")
    pairs = spark.createDataFrame(list(zip(editions, editions[1:])), "from_edition string, to_edition string")
    codes = cat.select("classification", "code").distinct()
    a = pairs.join(codes, pairs["from_edition"] == codes["classification"]).select(
        "from_edition", "to_edition", "code"
    )
    b = pairs.join(codes, pairs["to_edition"] == codes["classification"]).select(
        "from_edition", "to_edition", "code"
    )
    keys = ["from_edition", "to_edition", "code"]
    return a.join(b, keys, "left_anti").withColumn("change", F.lit("dropped")).unionByName(
        b.join(a, keys, "left_anti").withColumn("change", F.lit("added"))
    )
