"""Streaming jobs fed by landed report files.

Reports arrive as Parquet files in a landing folder. Each job reads that
folder as a file stream with the declared schema, keeps its progress in a
checkpoint folder and can be stopped and restarted at any time: a restart
resumes after the last committed micro-batch, and every micro-batch is
written idempotently, so nothing is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timberflow.functions.exprs import period_int
from timberflow.operators import cleaning, discrepancy, mirror, revisions
from timberflow.sources import schemas
from timberflow.storage import path_exists

LATE_AFTER_YEARS = 3


def report_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 8) -> DataFrame:
    """Landed report files as a stream, a few files per micro-batch."""
    return (
        spark.readStream.schema(schemas.CUSTOMS_REPORTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _latest_epoch(spark: SparkSession, root: str) -> DataFrame:
    """The most recent complete epoch folder written under ``root``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    done = [
        s.getPath().getName()
        for s in fs.listStatus(path)
        if s.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    ]
    if not done:
        raise FileNotFoundError(f"no completed epoch under {root}")
    return spark.read.parquet(f"{root}/{max(done)}")


def late_arrivals(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int = 8) -> DataFrame:
    """Per extract and period: all reports, late reports and the last landing time.

    A report is late when it landed on or after 1 January of period + 3 (UTC).
    The running aggregate lives in the stream's state store; each micro-batch
    writes the complete result to its own epoch folder.
    """
    stream = report_stream(spark, landing_dir, files_per_batch)
    due = F.make_timestamp(
        period_int(F.col("period")) + LATE_AFTER_YEARS, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0),
        F.lit("UTC"),
    )
    counts = stream.groupBy("extract", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("landed_at") >= due).alias("late_rows"),
        F.max("landed_at").alias("last_landed"),
    )
    out = f"{work_dir}/result"

    def write(batch: DataFrame, epoch: int) -> None:
        # A replayed epoch writes a second, identical attempt beside the first.
        batch.write.parquet(f"{out}/{epoch:012d}-{uuid.uuid4().hex}")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _latest_epoch(spark, out)


MARKER = T.StructField("marker", T.BooleanType())


def _state_schema():
    by_name = {f.name: f for f in schemas.CUSTOMS_REPORTS.fields}
    return T.StructType([by_name[c] for c in revisions.LATEST_COLUMNS])


class MirrorMaintainer:
    """Keeps the current report versions and their mirror flows up to date.

    Both tables are Parquet partitioned by period. A micro-batch touches only
    the periods its reports belong to: their current versions are merged with
    the new rows (newest landed_at, then batch, wins), and the mirror rows of
    those periods are rebuilt and swapped in with a dynamic partition
    overwrite. Merging the same rows twice changes nothing, so replaying a
    micro-batch after a failure is safe.
    """

    def __init__(self, spark: SparkSession, work_dir: str, extract: str = "due_diligence"):
        self.spark = spark
        self.extract = extract
        self.state = f"{work_dir}/current_reports"
        self.mirror = f"{work_dir}/mirror"
        self.index = f"{work_dir}/index"

    def merge(self, batch: DataFrame, epoch: int) -> None:
        incoming = batch.where(F.col("extract") == self.extract)
        # Periods are years: a bounded list, used for partition pruning.
        periods = [r[0] for r in incoming.select("period").distinct().collect()]
        if not periods:
            return
        fresh = incoming.select(*revisions.LATEST_COLUMNS)
        if path_exists(self.spark, self.state):
            prior = self.spark.read.schema(_state_schema()).parquet(self.state).where(F.col("period").isin(periods))
            fresh = prior.select(*revisions.LATEST_COLUMNS).unionByName(fresh)
        current = revisions.latest_revisions(fresh).checkpoint()
        (
            current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("period").parquet(self.state)
        )
        flows = mirror.mirror_flows_co_partitioned(cleaning.filter_trade(current))
        # A period that a revision empties has a partition to replace too: each
        # touched period gets a marker row, which readers skip.
        touched = self.spark.createDataFrame([(p, True) for p in periods], "period string, marker boolean")
        (
            flows.unionByName(touched, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("period").parquet(self.mirror)
        )
        # Index state: per exporter and period, the sum and count of scores and
        # the number of zero-total rows; only the touched periods are rebuilt.
        scored = discrepancy.with_prefix(flows).select("exporter_iso", "period", discrepancy.score().alias("_s"))
        partial = scored.groupBy("exporter_iso", "period").agg(
            F.sum(F.when(~F.isnan("_s"), F.col("_s"))).alias("score_sum"),
            F.count_if(~F.isnan("_s")).alias("score_count"),
            F.count_if(F.isnan("_s")).alias("nan_count"),
        )
        (
            partial.unionByName(touched, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("period").parquet(self.index)
        )

    def mirror_table(self) -> DataFrame:
        stored = self.spark.read.schema(T.StructType([*schemas.MIRROR.fields, MARKER])).parquet(self.mirror)
        return stored.where("marker is null").select(*mirror.MIRROR_COLUMNS)

    def index_table(self) -> DataFrame:
        """The index from the per-period partial sums: NaN when any score is NaN."""
        parts = self.spark.read.schema(
            "exporter_iso string, score_sum double, score_count long, nan_count long, period string, marker boolean"
        ).parquet(self.index).where("marker is null")
        totals = parts.groupBy("exporter_iso").agg(
            F.sum("score_sum").alias("_sum"), F.sum("score_count").alias("_n"), F.sum("nan_count").alias("_nan")
        )
        value = F.when(F.col("_nan") > 0, F.lit(float("nan"))).otherwise(F.col("_sum") / F.col("_n"))
        return totals.where((F.col("_n") + F.col("_nan")) > 0).select(
            "exporter_iso", value.alias("discrepancies_index")
        )

    def run(self, landing_dir: str, checkpoint: str, files_per_batch: int = 8) -> None:
        query = (
            report_stream(self.spark, landing_dir, files_per_batch)
            .writeStream.foreachBatch(self.merge)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def streaming_mirror_flows(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int = 8) -> DataFrame:
    keeper = MirrorMaintainer(spark, work_dir)
    keeper.run(landing_dir, f"{work_dir}/checkpoint", files_per_batch)
    return keeper.mirror_table()


def streaming_discrepancy_index(
    spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int = 8
) -> DataFrame:
    keeper = MirrorMaintainer(spark, work_dir)
    keeper.run(landing_dir, f"{work_dir}/checkpoint", files_per_batch)
    return keeper.index_table()
