"""Projection and cleaning of customs reports.

The cleaned table is the entry point of every trade job: nine columns with
snake-case names, no late years, only the wanted flows, no aggregate areas,
no self-trade and no repeated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberflow.functions.exprs import DEFAULT_EXCLUDED_ISO, iso_excluded
from timberflow.functions.naming import snake_name

# The nine columns the trade jobs keep, in their landed spelling.
TRADE_COLUMNS = (
    "period", "reporterISO", "reporterDesc", "flowCode", "partnerISO", "partnerDesc",
    "cmdCode", "netWgt", "primaryValue",
)
CLEAN_COLUMNS = tuple(snake_name(c) for c in TRADE_COLUMNS)
MEASURES = ("net_wgt", "primary_value")

DEFAULT_YEAR_STOP = 2025


def cutoff_year(year_stop: int = DEFAULT_YEAR_STOP) -> str:
    """Last analysed year: two years before the stop year, as a string."""
    return str(year_stop - 2)


def project_trade(reports: DataFrame) -> DataFrame:
    """Keep the nine used columns under their snake-case names."""
    return reports.select([F.col(c).alias(snake_name(c)) for c in TRADE_COLUMNS])


def clean_rules(
    year_stop: int = DEFAULT_YEAR_STOP,
    flows: Sequence[str] = ("X", "M"),
    excluded_iso: Sequence[str] = DEFAULT_EXCLUDED_ISO,
) -> list[tuple[str, Column]]:
    """The row rules of cleaning in order, each as (name, keep-condition).

    A null in any tested column makes the keep-condition null, which drops
    the row, as a filter does.
    """
    return [
        ("cutoff", F.col("period") <= F.lit(cutoff_year(year_stop))),
        ("flow", F.col("flow_code").isin(list(flows))),
        (
            "non_country",
            ~iso_excluded(F.col("reporter_iso"), excluded_iso)
            & ~iso_excluded(F.col("partner_iso"), excluded_iso)
            & F.col("reporter_iso").isNotNull()
            & F.col("partner_iso").isNotNull(),
        ),
        ("self_trade", F.col("reporter_desc") != F.col("partner_desc")),
    ]


def filter_trade(
    reports: DataFrame,
    year_stop: int = DEFAULT_YEAR_STOP,
    flows: Sequence[str] = ("X", "M"),
    excluded_iso: Sequence[str] = DEFAULT_EXCLUDED_ISO,
) -> DataFrame:
    """Project, rename and apply the row rules, keeping repeated rows."""
    projected = project_trade(reports) if "reporterISO" in reports.columns else reports
    keep = None
    for _, rule in clean_rules(year_stop, flows, excluded_iso):
        keep = rule if keep is None else keep & rule
    return projected.where(keep)


def clean_trade(
    reports: DataFrame,
    year_stop: int = DEFAULT_YEAR_STOP,
    flows: Sequence[str] = ("X", "M"),
    excluded_iso: Sequence[str] = DEFAULT_EXCLUDED_ISO,
) -> DataFrame:
    """Project, rename, filter and de-duplicate raw reports.

    Duplicates are judged on all nine kept columns, so rows that differ only
    in a measure both survive. Cleaning its own output changes nothing.
    """
    return filter_trade(reports, year_stop, flows, excluded_iso).distinct()
