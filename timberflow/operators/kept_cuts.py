"""Trimming cuts kept up to date while report batches land.

The cuts are exact quantiles of the current, cleaned import records. Computing them anew
reads every report; here each landing only adds its differences to three tables:

- ``versions``: the newest version of each report the landing changed,
- ``rows``: by how many reports each cleaned record is backed more or less,
- ``values``: how often each value of a measure occurs more or less.

A ledger names the landed batches and is written last, so a stopped landing leaves nothing
behind that counts, and landing a batch again changes nothing. Every ``compact_every``
landings the tables are written whole, which bounds how many folders are read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.functions.naming import snake_name
from timberflow.functions.ranks import nearest_rank, ranks_of_counts
from timberflow.operators import cleaning, revisions
from timberflow.operators.trimming import DEFAULT_Q, every_measure, melt_measures
from timberflow.storage import path_exists, written

LEDGER_SCHEMA = "batch string, wave long, folder string, whole boolean"


def import_versions(reports: DataFrame) -> DataFrame:
    """The newest import report per key as (key, landed, record).

    ``record`` is the cleaned record, null where cleaning drops it.
    """
    latest = revisions.latest_revisions(reports.where(F.col("flowCode") == "M"))
    named = latest.select(
        F.struct(*revisions.REPORT_KEY).alias("key"), F.struct("landed_at", "batch").alias("landed"),
        *[F.col(c).alias(snake_name(c)) for c in cleaning.TRADE_COLUMNS])
    keep = F.lit(True)
    for _, rule in cleaning.clean_rules(flows=("M",)):
        keep = keep & rule
    return named.select("key", "landed", F.when(keep, F.struct(*cleaning.CLEAN_COLUMNS)).alias("record"))


class KeptCuts:
    def __init__(self, spark: SparkSession, root: str, compact_every: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every

    def ledger(self) -> DataFrame:
        path = f"{self.root}/ledger"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(path)

    def _folders(self) -> tuple[int, list[str]]:
        """The last wave and the folders that count: the last whole one and those after it."""
        ledger = self.ledger()
        start = ledger.where("whole").agg(F.max("wave")).first()[0] or 0
        # At most compact_every + 1 rows.
        waves = ledger.where(F.col("wave") >= start).select("wave", "folder").distinct().orderBy("wave").collect()
        return (waves[-1]["wave"] if waves else 0), [w["folder"] for w in waves]

    def _read(self, folders: list[str], name: str) -> DataFrame | None:
        return self.spark.read.parquet(*[f"{f}/{name}" for f in folders]) if folders else None

    def _commit(self, batches: DataFrame, wave: int, folder: str, whole: bool) -> None:
        batches.select("batch", F.lit(wave).cast("long").alias("wave"), F.lit(folder).alias("folder"), F.lit(whole).alias("whole")).write.mode(
            "append").parquet(f"{self.root}/ledger")

    def land(self, reports: DataFrame) -> None:
        """Takes in all batches of ``reports`` that have not landed yet."""
        batches = written(self.spark, reports.select("batch").distinct().join(self.ledger(), "batch", "left_anti"), "new_batches")
        if batches.isEmpty():
            return
        wave, folders = self._folders()
        folder = f"{self.root}/waves/{uuid.uuid4().hex}"
        fresh = written(self.spark, import_versions(reports.join(batches, "batch", "left_semi")), "new_versions")
        version = F.struct("landed", "record")
        both = fresh.withColumn("known", F.lit(False))
        if folders:
            known = self._read(folders, "versions").join(fresh.select("key"), "key", "left_semi")
            both = both.unionByName(known.withColumn("known", F.lit(True)))
        changed = written(self.spark, both.groupBy("key").agg(
            F.max_by(F.when(F.col("known"), version), F.when(F.col("known"), F.col("landed"))).alias("old"),
            F.max_by(version, "landed").alias("new"),
        ).where(F.col("old").isNull() | (F.col("old.landed") < F.col("new.landed"))), "changed_versions")
        changed.select("key", "new.landed", "new.record").write.parquet(f"{folder}/versions")

        signed = changed.select(F.explode(F.array(
            F.struct(F.col("old.record").alias("record"), F.lit(-1).alias("by")),
            F.struct(F.col("new.record").alias("record"), F.lit(1).alias("by")))).alias("c")).select("c.*")
        signed.where(F.col("record").isNotNull()).groupBy("record").agg(F.sum("by").alias("by")).where("by != 0").write.parquet(f"{folder}/rows")
        rows = self._read([folder], "rows")
        backing = rows.select("record", "by", F.lit(0).cast("long").alias("was"))
        if folders:
            before = self._read(folders, "rows").join(rows.select("record"), "record", "left_semi")
            backing = backing.unionByName(before.select("record", F.lit(0).cast("long").alias("by"), F.col("by").alias("was")))
        # A record counts once however many reports back it.
        backing = backing.groupBy("record").agg(F.sum("by").alias("by"), F.sum("was").alias("was"))
        turned = backing.select("record.*", ((F.col("was") + F.col("by") > 0).cast("int") - (F.col("was") > 0).cast("int")).alias("times")).where("times != 0")
        melt_measures(turned, keep=("times",)).where("value is not null").groupBy("measure", "value").agg(
            F.sum("times").alias("times")).where("times != 0").write.parquet(f"{folder}/values")
        self._commit(batches, wave + 1, folder, False)
        if len(folders) + 1 > self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Writes the three tables whole, as the new start."""
        wave, folders = self._folders()
        folder = f"{self.root}/waves/{uuid.uuid4().hex}"
        self._read(folders, "versions").groupBy("key").agg(F.max_by(F.struct("landed", "record"), "landed").alias("v")).select(
            "key", "v.*").write.parquet(f"{folder}/versions")
        self._read(folders, "rows").groupBy("record").agg(F.sum("by").alias("by")).where("by != 0").write.parquet(f"{folder}/rows")
        self._values(folders).write.parquet(f"{folder}/values")
        self._commit(self.spark.createDataFrame([(None,)], "batch string"), wave + 1, folder, True)

    def _values(self, folders: list[str]) -> DataFrame:
        return self._read(folders, "values").groupBy("measure", "value").agg(F.sum("times").alias("times")).where("times != 0")

    def cuts(self, q: float = DEFAULT_Q) -> DataFrame:
        """(measure, n, cut) over everything landed so far, as ``trimming.low_tail_cuts`` gives them."""
        _, folders = self._folders()
        if not folders:
            return every_measure(self.spark, self.spark.createDataFrame([], "measure string, n long, value double"))
        return every_measure(self.spark, ranks_of_counts(self._values(folders), ["measure"], {"value": nearest_rank(q)}))
