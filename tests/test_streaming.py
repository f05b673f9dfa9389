"""Streaming jobs: restarts resume without double counting; results match batch jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import report, reports_df
from timberflow.operators import cleaning, mirror, revisions
from timberflow.streaming import reports as streams


def _batches():
    first = [
        report("2015", "BRA", "X", "DEU", "440311", 10, 100),
        report("2015", "DEU", "M", "BRA", "440311", 12, 300),
        report("2016", "GHA", "X", "FRA", "440320", 1, 5),
    ]
    second = [
        # A revision of the first export, landed later, and a repeat of an import.
        report("2015", "BRA", "X", "DEU", "440311", 11, 290, batch="due_diligence/X/2015/run-002",
               landed_at=dt.datetime(2021, 6, 1)),
        report("2015", "DEU", "M", "BRA", "440311", 12, 300),
        report("2019", "FRA", "M", "GHA", "440320", 2, 6, landed_at=dt.datetime(2023, 2, 1)),
    ]
    return first, second


def _land(spark, rows, path):
    reports_df(spark, rows).coalesce(1).write.mode("append").parquet(path)


def test_late_arrivals_restart_without_double_counting(spark, tmp_path):
    first, second = _batches()
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, first, landing)
    streams.late_arrivals(spark, landing, work, files_per_batch=1)
    _land(spark, second, landing)
    result = streams.late_arrivals(spark, landing, work, files_per_batch=1)
    expected = (
        reports_df(spark, first + second)
        .groupBy("extract", "period")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("landed_at") >= F.make_timestamp(F.col("period").cast("int") + 3, F.lit(1), F.lit(1),
                                                              F.lit(0), F.lit(0), F.lit(0))).alias("late_rows"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    assert sorted(result.collect()) == sorted(expected.collect())


def test_streaming_mirror_matches_batch_latest(spark, tmp_path):
    first, second = _batches()
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, first, landing)
    streams.streaming_mirror_flows(spark, landing, work, files_per_batch=1)
    _land(spark, second, landing)
    result = streams.streaming_mirror_flows(spark, landing, work, files_per_batch=1)
    latest = revisions.latest_revisions(reports_df(spark, first + second))
    expected = mirror.mirror_flows(cleaning.clean_trade(latest))
    assert sorted(result.collect()) == sorted(expected.collect())
    index = {r[0]: r[1] for r in streams.MirrorMaintainer(spark, work).index_table().collect()}
    assert index["BRA"] == (290 - 300) / (290 + 300)


def test_period_emptied_by_a_revision_disappears(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    sale = ("2015", "BRA", "X", "DEU", "440311", 10, 100)
    _land(spark, [report(*sale), report("2016", "GHA", "X", "FRA", "440320", 1, 5)], landing)
    assert streams.streaming_mirror_flows(spark, landing, work).count() == 2
    # The new version names the same country on both sides, which cleaning leaves out.
    same = report(*sale, names={"BRA": "Brazil", "DEU": "Brazil"}, landed_at=dt.datetime(2021, 6, 1))
    _land(spark, [same], landing)
    left = streams.streaming_mirror_flows(spark, landing, work).collect()
    assert [r.period for r in left] == ["2016"]
    assert {r[0] for r in streams.MirrorMaintainer(spark, work).index_table().collect()} == {"GHA"}
