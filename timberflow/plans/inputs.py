"""Shared inputs of the jobs, built lazily from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timberflow.operators import cleaning, scope
from timberflow.sources.tables import read_reports, read_table

REGULATED = "due_diligence"
PLACEBO = "placebo"


def cleaned(spark: SparkSession, data_dir: str, extract: str = REGULATED, flows=("X", "M")) -> DataFrame:
    return cleaning.clean_trade(read_reports(spark, data_dir, extract), flows=flows)


def regulated_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = read_table(spark, data_dir, "due_diligence_codes")
    return scope.regulated_scope(
        codes, read_table(spark, data_dir, "hs_catalogue"), read_table(spark, data_dir, "policy_members")
    )


def placebo_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = read_table(spark, data_dir, "placebo_codes")
    return scope.placebo_scope(
        codes, read_table(spark, data_dir, "hs_catalogue"), read_table(spark, data_dir, "policy_members")
    )


def scope_for(spark: SparkSession, data_dir: str, extract: str) -> DataFrame:
    if extract == REGULATED:
        return regulated_scope(spark, data_dir)
    if extract == PLACEBO:
        return placebo_scope(spark, data_dir)
    raise ValueError(f"unknown extract {extract!r}")
