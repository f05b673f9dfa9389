"""How complete each year of reports is, judged by how earlier years filled up.

Reports keep landing for years. The counts of each period by the end of each later
year form a triangle whose missing corner is estimated by chained growth factors: how
much all periods grew, on average, from one age to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberflow.functions.exprs import period_int
from timberflow.operators.revisions import REPORT_KEY


def landing_counts(reports: DataFrame) -> DataFrame:
    """Reports by extract, period and the year (UTC) in which they first landed.

    The result has one row for each pair of years at most.
    """
    first = reports.groupBy(*REPORT_KEY).agg(F.min("landed_at").alias("_first"))
    return first.groupBy("extract", "period", F.year("_first").alias("year")).agg(F.count(F.lit(1)).alias("n"))


def expected_reports(counts: DataFrame, last_year: int) -> DataFrame:
    """Landed and expected final reports of each period up to ``last_year``, the last full landing year.

    ``expected`` is null if a growth factor it needs has no earlier reports to
    start from; ``completeness`` is null then and where nothing is expected.
    """
    year = period_int(F.col("period"))
    periods = (
        counts.where(year <= last_year)
        .groupBy("extract", "period")
        .agg(F.collect_list(F.struct("year", "n")).alias("_landings"))
        .withColumn("_age", F.lit(last_year) - year)
    )

    def landed_by(age):
        due = F.filter("_landings", lambda x: x.year <= year + age)
        return F.aggregate(due, F.lit(0).cast("bigint"), lambda total, x: total + x.n)

    steps = periods.where("_age > 0").select("extract", "period", "_landings", F.explode(F.sequence(F.lit(0), F.col("_age") - 1)).alias("age"))
    growth = (
        steps.groupBy("extract", "age")
        .agg(F.try_divide(F.sum(landed_by(F.col("age") + 1)), F.sum(landed_by(F.col("age")))).alias("factor"))
        .groupBy("extract")
        .agg(F.collect_list(F.struct("age", "factor")).alias("_growth"))
    )
    # Steps reach as far as the first period's age, so all later factors of a period are there.
    ahead = F.filter(F.coalesce("_growth", F.array()), lambda g: g.age >= F.col("_age"))
    grown = periods.join(growth, "extract", "left").select(
        "extract", "period", landed_by(F.col("_age")).alias("landed"),
        F.aggregate(ahead, F.lit(1.0), lambda product, g: product * g.factor).alias("_factor"),
    )
    expected = F.col("landed") * F.col("_factor")
    return grown.select("extract", "period", "landed", expected.alias("expected"), F.try_divide(F.col("landed").cast("double"), expected).alias("completeness"))
