"""Policy enrichment of cleaned trade records.

Adds the parent heading of each product and a 0/1 flag for reports that fall
under a law. The scope table is a dimension bounded by countries x products,
so it is built once and broadcast after counting its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberflow.functions.exprs import period_int
from timberflow.storage import shared_dir

PANEL_ORDER = ("period", "reporter_iso", "partner_iso", "cmd_code", "primary_value")


#: Rows of a lookup table that every executor can hold.
BROADCAST_ROWS = 500_000


def lookup_side(lookup: DataFrame) -> DataFrame:
    """``lookup`` built once, and broadcast if it is counted to be small.

    The planner cannot tell how small a scope table is after the joins that
    make it, and would shuffle the trade rows on their product instead. Larger
    lookups are left to its own choice of join.
    """
    shared_dir(lookup.sparkSession)
    built = lookup.checkpoint()
    return F.broadcast(built) if built.count() <= BROADCAST_ROWS else built


def attach_parent(rows: DataFrame, scope: DataFrame) -> DataFrame:
    """Add ``parent_code`` right after ``cmd_code``; null when the product is out of scope."""
    lookup = lookup_side(scope.select(F.col("code").alias("_code"), "parent_code").distinct())
    joined = rows.join(lookup, rows["cmd_code"] == lookup["_code"], "left")
    cols = []
    for c in rows.columns:
        cols.append(c)
        if c == "cmd_code":
            cols.append("parent_code")
    return joined.select(*cols)


def policy_flag(rows: DataFrame, scope: DataFrame, match: str = "exact", dedupe: bool = False) -> DataFrame:
    """Add ``policy`` (int): 1 for reports under a law, else 0.

    ``match='exact'``: the report's year equals a scope row's implementation
    year for its reporter and product. The scope side is not de-duplicated
    unless ``dedupe``, so repeated scope rows multiply flagged rows.
    ``match='since'``: 1 from the first implementation year onward, one output
    row per input row.
    """
    if match == "exact":
        marks = scope.select(
            "reporter_iso",
            F.col("year_implementation").alias("period"),
            F.col("code").alias("cmd_code"),
        )
        if dedupe:
            marks = marks.distinct()
        marks = lookup_side(marks.withColumn("policy", F.lit(1)))
        joined = rows.join(marks, ["reporter_iso", "period", "cmd_code"], "left")
        return joined.select(*rows.columns, F.coalesce("policy", F.lit(0)).cast("int").alias("policy"))
    if match == "since":
        first = scope.groupBy("reporter_iso", F.col("code").alias("cmd_code")).agg(
            F.min("year_implementation").alias("_first")
        )
        joined = rows.join(lookup_side(first), ["reporter_iso", "cmd_code"], "left")
        flag = F.when(F.col("_first").isNotNull() & (F.col("period") >= F.col("_first")), 1).otherwise(0)
        return joined.select(*rows.columns, flag.cast("int").alias("policy"))
    raise ValueError(f"match must be 'exact' or 'since', not {match!r}")


def law_exposure(rows: DataFrame, laws: DataFrame, law_keys: list[str]) -> DataFrame:
    """0/1 ``reporter_<law>`` and ``partner_<law>`` columns per law.

    A law is in force for a country in a year when the country is one of the
    law's members and the year is at or after the law's first year. ``laws``
    holds (law, year, iso); it is a small dimension, collapsed to one row per
    (iso, law) and joined twice (reporter, partner) as a map of law -> year.
    """
    starts = laws.groupBy("iso", "law").agg(F.min("year").alias("year"))
    per_iso = starts.groupBy("iso").agg(
        F.map_from_entries(F.collect_list(F.struct("law", "year"))).alias("_laws")
    )
    year = period_int(F.col("period"))
    # One row per member country: bounded by the number of countries.
    rep = F.broadcast(per_iso.select(F.col("iso").alias("_r_iso"), F.col("_laws").alias("_r_laws")))
    par = F.broadcast(per_iso.select(F.col("iso").alias("_p_iso"), F.col("_laws").alias("_p_laws")))
    joined = rows.join(rep, rows["reporter_iso"] == rep["_r_iso"], "left").join(
        par, rows["partner_iso"] == par["_p_iso"], "left"
    )

    def flag(side: str, law: str):
        start = F.col(f"_{side}_laws").getItem(law)
        return F.when(start.isNotNull() & (year >= start), 1).otherwise(0).cast("int")

    return joined.select(
        *rows.columns,
        *[flag("r", law).alias(f"reporter_{law}") for law in law_keys],
        *[flag("p", law).alias(f"partner_{law}") for law in law_keys],
    )
