"""Column profiles against values computed by hand."""

from __future__ import annotations

import statistics

from timberflow.operators.profiling import profile_columns


def test_profile_numbers_and_strings(spark):
    rows = [("a", 1.5, 1), ("b", None, 0), ("c", 4.0, 1), (None, 10.25, 1), ("b", 2.0, 0)]
    df = spark.createDataFrame(rows, "name string, v double, flag int")
    got = {r["column_name"]: r.asDict() for r in profile_columns(df).collect()}
    v = [1.5, 4.0, 10.25, 2.0]
    assert got["v"]["count"] == 4 and got["v"]["null_count"] == 1
    assert got["v"]["mean"] == repr(statistics.fmean(v))
    assert got["v"]["std"] == repr(statistics.stdev(v))
    assert (got["v"]["min"], got["v"]["q25"], got["v"]["q50"], got["v"]["q75"], got["v"]["max"]) == (
        "1.5", "2.0", "4.0", "4.0", "10.25",
    )
    assert (got["flag"]["min"], got["flag"]["q50"], got["flag"]["max"]) == ("0", "1", "1")
    assert (got["name"]["min"], got["name"]["max"], got["name"]["mean"]) == ("a", "c", None)
    assert got["name"]["null_count"] == 1
