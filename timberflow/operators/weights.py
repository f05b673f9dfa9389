"""Missing weights filled from values and the prices of comparable records.

A record's price is estimated on the log scale from other records of its product and year,
shrunk towards those of the product, its heading, its chapter and all products in turn.
Where there are many comparable records they decide; where there are few or none, the wider
group does. Sums over the groups are small, and taking a record's own price out of them
keeps it from supporting itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberflow.functions.ranks import rank_select
from timberflow.operators.policy import lookup_side

#: Groups from wide to narrow: digits of the product code, whether the year counts, and how
#: many records the wider group's price weighs as.
LEVELS = ((0, False, 0.0), (2, False, 1.0), (4, False, 1.0), (6, False, 0.1), (6, True, 1.0))


def _known() -> Column:
    return F.coalesce((F.col("net_wgt") > 0) & (F.col("primary_value") > 0), F.lit(False))


def _log_price() -> Column:
    return F.when(_known(), F.ln(F.col("primary_value") / F.col("net_wgt")))


def fill_weights(records: DataFrame) -> DataFrame:
    """``records`` with ``estimated_wgt`` and ``filled_wgt``.

    The estimate is null without a value above 0 or any other record with a
    price. A known weight is kept, a missing one or 0 replaced if it can be.
    """
    price = _log_price()
    narrowest = records.where(_known()).groupBy("cmd_code", "period").agg(F.count(F.lit(1)).alias("n"), F.sum(price).alias("total"))
    # One row for each product and year at most.
    sums = lookup_side(narrowest)
    rows = records.withColumn("_own", price)
    estimate = F.lit(0.0)
    for i, (digits, yearly, weight) in enumerate(LEVELS):
        key = [F.substring("cmd_code", 1, digits).alias(f"_code{i}"), *([F.col("period").alias(f"_period{i}")] if yearly else [])]
        group = sums.groupBy(*key).agg(F.sum("n").alias(f"_n{i}"), F.sum("total").alias(f"_total{i}"))
        match = F.substring("cmd_code", 1, digits) == F.col(f"_code{i}")
        rows = rows.join(lookup_side(group), match & (F.col("period") == F.col(f"_period{i}")) if yearly else match, "left")
        others = F.coalesce(f"_n{i}", F.lit(0)) - F.when(_known(), 1).otherwise(0)
        total = F.when(others > 0, F.col(f"_total{i}") - F.coalesce("_own", F.lit(0.0))).otherwise(0.0)
        estimate = F.try_divide(total + weight * estimate, others + weight) if weight else F.try_divide(total, others)
        rows = rows.withColumn(f"_price{i}", estimate)
        estimate = F.col(f"_price{i}")
    estimated = F.when(F.col("primary_value") > 0, F.col("primary_value") / F.exp(estimate))
    filled = F.when(F.col("net_wgt") > 0, F.col("net_wgt")).otherwise(F.coalesce("estimated_wgt", "net_wgt"))
    return rows.select(*records.columns, estimated.alias("estimated_wgt")).withColumn("filled_wgt", filled)


def weight_accuracy(filled: DataFrame) -> DataFrame:
    """Mean squared log error of the estimates on known weights, beside that of the product's median price.

    Both leave the record itself out, so only products with other priced records count.
    """
    known = filled.where(_known()).withColumn("price", F.col("primary_value") / F.col("net_wgt"))
    rows = known
    for i in range(3):
        # The values around the middle of each product's prices; without one, the median moves between them.
        at = rank_select(known.select("cmd_code", "price"), ["cmd_code"], "price", lambda n, i=i: F.greatest(
            F.lit(0), F.least(n - 1, F.floor((n - 2) / 2) + i)))
        rows = rows.join(lookup_side(at.select("cmd_code", F.col("n").alias(f"_n{i}"), F.col("price").alias(f"_mid{i}"))), "cmd_code")
    low, mid, high, price = F.col("_mid0"), F.col("_mid1"), F.col("_mid2"), F.col("price")
    even = F.when(price <= low, mid).otherwise(low)
    odd = F.when(price < mid, mid + high).when(price > mid, low + mid).otherwise(low + high) / 2
    median = F.when(F.col("_n0") % 2 == 0, even).otherwise(odd)
    return rows.where(F.col("_n0") > 1).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(F.pow(F.ln(F.col("estimated_wgt") / F.col("net_wgt")), 2)).alias("estimate_error"),
        F.avg(F.pow(F.ln(price / median), 2)).alias("median_error"),
    )
