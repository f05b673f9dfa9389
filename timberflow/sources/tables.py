"""Readers for the landed tables of a data folder.

A data folder holds one Parquet file (or directory) per table, named
``<table>.parquet``. Reads always use the declared schema, so column pruning
and filters reach the Parquet scan and types never drift with the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timberflow.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str, extract: str | None = None) -> DataFrame:
    """Customs reports, optionally restricted to one extract (pushed to the scan)."""
    reports = read_table(spark, data_dir, "customs_reports")
    if extract is not None:
        reports = reports.where(reports["extract"] == extract)
    return reports
