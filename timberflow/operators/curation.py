"""Curated report table: landed batches merged in landing order, newest version per key.

The curated table lives in a folder with a ledger of merged batches. Each
merge wave writes only the current versions of its own batches' reports
into a fresh delta folder, then appends the wave's batch names, with that
folder, to the ledger. The table is the newest version per report key over
the last compacted base and the deltas after it; every ``compact_every``
waves the table is written whole as a new base. A merge therefore costs the
size of the wave, not of the table, and nothing is ever rewritten in place.

A run stopped before its ledger write leaves an unreferenced folder, so a
rerun merges exactly the batches that are not in the ledger. Re-merging a
batch already in the ledger changes nothing, and because the newest version
wins by (landed_at, batch), the result does not depend on how batches are
grouped into waves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timberflow.operators import revisions
from timberflow.storage import path_exists

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.StringType()),
        T.StructField("wave", T.LongType()),
        T.StructField("version", T.StringType()),
    ]
)
BASES_SCHEMA = T.StructType([T.StructField("wave", T.LongType()), T.StructField("version", T.StringType())])


class CuratedReports:
    def __init__(self, spark: SparkSession, root: str, compact_every: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/ledger"
        self.bases_path = f"{self.root}/bases"
        self.compact_every = compact_every

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def ledger(self) -> DataFrame:
        return self._read(self.ledger_path, LEDGER_SCHEMA)

    def _layout(self) -> tuple[int, int, str | None, list[str]]:
        """(last wave, base wave, base folder, delta folders after the base)."""
        base = self._read(self.bases_path, BASES_SCHEMA).orderBy(F.desc("wave")).limit(1).collect()
        base_wave, base_version = (0, None) if not base else (int(base[0]["wave"]), base[0]["version"])
        # One row per merge wave since the last compaction: at most compact_every rows.
        deltas = (
            self.ledger().where(F.col("wave") > base_wave).select("wave", "version").distinct()
            .orderBy("wave").collect()
        )
        last = max([base_wave] + [int(r["wave"]) for r in deltas])
        return last, base_wave, base_version, [r["version"] for r in deltas]

    def _read_version(self, version: str) -> DataFrame:
        return self.spark.read.parquet(version).select(*revisions.LATEST_COLUMNS)

    def current(self) -> DataFrame | None:
        _, _, base, deltas = self._layout()
        parts = ([base] if base else []) + deltas
        if not parts:
            return None
        rows = self._read_version(parts[0])
        for part in parts[1:]:
            rows = rows.unionByName(self._read_version(part))
        return rows if len(parts) == 1 else revisions.latest_revisions(rows)

    def pending_batches(self, reports: DataFrame) -> DataFrame:
        """Landed batches not yet merged, with their landing time."""
        landed = reports.groupBy("batch").agg(F.min("landed_at").alias("landed_at"))
        return landed.join(self.ledger().select("batch"), "batch", "left_anti")

    def _merge_wave(self, reports: DataFrame, batches: DataFrame, wave: int) -> None:
        rows = reports.join(batches, "batch", "left_semi").select(*revisions.LATEST_COLUMNS)
        version = f"{self.root}/versions/{uuid.uuid4().hex}"
        revisions.latest_revisions(rows).write.parquet(version)
        entries = batches.select("batch", F.lit(wave).cast("long").alias("wave"), F.lit(version).alias("version"))
        entries.write.mode("append").parquet(self.ledger_path)

    def compact(self) -> None:
        """Write the whole current table as a new base for the waves merged so far."""
        last, base_wave, _, deltas = self._layout()
        if not deltas:
            return
        version = f"{self.root}/versions/{uuid.uuid4().hex}"
        self.current().write.parquet(version)
        self.spark.createDataFrame([(last, version)], BASES_SCHEMA).write.mode("append").parquet(self.bases_path)

    def merge(self, reports: DataFrame, batches: DataFrame) -> None:
        """Merge the landed batches named in ``batches`` (column ``batch``) as one wave."""
        todo = batches.select("batch").distinct().join(self.ledger().select("batch"), "batch", "left_anti").checkpoint()
        if todo.isEmpty():
            return
        last, _, _, deltas = self._layout()
        self._merge_wave(reports, todo, last + 1)
        if len(deltas) + 1 >= self.compact_every:
            self.compact()

    def merge_all(self, reports: DataFrame, waves: int = 4) -> DataFrame:
        """Merge every pending batch, oldest landings first, in up to ``waves`` merges.

        Waves are cut from the landing catalogue (one row per landed batch, a
        table bounded by the number of downloads) by landing order.
        """
        order = Window.orderBy("landed_at", "batch")
        pending = self.pending_batches(reports).withColumn("_wave", F.ntile(waves).over(order)).checkpoint()
        # One count per wave: a list bounded by ``waves``.
        sizes = {r["_wave"]: r["count"] for r in pending.groupBy("_wave").count().collect()}
        last, _, _, deltas = self._layout()
        since_base = len(deltas)
        for w in sorted(sizes):
            last += 1
            self._merge_wave(reports, pending.where(F.col("_wave") == w).select("batch"), last)
            since_base += 1
            if since_base >= self.compact_every:
                self.compact()
                since_base = 0
        current = self.current()
        if current is None:
            return self.spark.createDataFrame([], reports.select(*revisions.LATEST_COLUMNS).schema)
        return current
