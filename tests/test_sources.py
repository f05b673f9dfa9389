"""Sinks and landed-batch consolidation keep values exactly."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql.types import StructType


def test_land_trade_extract_reruns_without_duplicates(spark, data_root, tmp_path):
    from timberflow.plans import extracts

    folder = f"{data_root}/sf0.01"
    out = str(tmp_path / "landed")
    first = extracts.land_trade_extract(spark, folder, out_dir=out)
    again = extracts.land_trade_extract(spark, folder, out_dir=out)
    assert first.count() == again.count() == extracts.consolidated_extract(spark, folder, "due_diligence").count()


def test_partitioned_panel_layout(spark, data_root, tmp_path):
    import os

    from timberflow.plans import panels

    folder = f"{data_root}/sf0.001"
    out = str(tmp_path / "panel_out")
    back = panels.partitioned_panel_write(spark, folder, out)
    periods = {r[0] for r in back.select("period").distinct().collect()}
    dirs = {d.split("=", 1)[1] for d in os.listdir(f"{out}/panel") if d.startswith("period=")}
    assert dirs == periods
    for p in sorted(periods)[:3]:
        part = spark.read.parquet(f"{out}/panel/period={p}")
        assert "period" not in part.columns and part.count() == back.where(f"period = '{p}'").count()
