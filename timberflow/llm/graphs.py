"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.storage import job_dir


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, which cuts its lineage."""
    folder = job_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes that are not smallest.

    ``links`` has columns ``a`` and ``b``. In each round every node joins its smallest
    smaller neighbour, chains are followed to their end, and links are redrawn between the
    ends. Only local minima stay, so few rounds are needed, and they end when no link is
    left. Links with a null end are ignored.
    """
    labels = None
    links = saved(spark, links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .where("a < b").distinct(), "links")
    while labels is None or not links.isEmpty():
        up = saved(spark, links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component")), "parents")
        while not _next(up, up).where("moved").isEmpty():
            up = saved(spark, _next(up, up).drop("moved"), "parents")
        labels = up if labels is None else _next(labels, up).drop("moved").unionAll(up)
        for end in ("a", "b"):
            links = links.join(up.withColumnRenamed("node", end), end, "left").withColumn(
                end, F.coalesce("component", end)).drop("component")
        links = saved(spark, links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .where("a < b").distinct(), "links")
    return saved(spark, labels, "components")


def _next(labels: DataFrame, up: DataFrame) -> DataFrame:
    """``labels`` with each component replaced by the one above it; ``moved`` tells where there is one."""
    above = up.select(F.col("node").alias("component"), F.col("component").alias("__above"))
    return labels.join(above, "component", "left").select(
        "node", F.coalesce("__above", "component").alias("component"), F.col("__above").isNotNull().alias("moved"))
