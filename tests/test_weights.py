"""Filled weights on made-up records and their accuracy on the given ones."""

from __future__ import annotations

import numpy as np
import pytest

from timberflow.operators.weights import fill_weights, weight_accuracy
from timberflow.plans.flows import fill_missing_weights

SCHEMA = "period string, cmd_code string, net_wgt double, primary_value double"


def test_estimates_come_from_other_records(spark):
    rows = [("2010", "440310", 10.0, 20.0), ("2010", "440310", None, 8.0), ("2011", "440710", 0.0, 4.0), ("2011", "440710", 5.0, None), ("2011", "440710", None, None)]
    got = [tuple(r)[2:] for r in fill_weights(spark.createDataFrame(rows, SCHEMA)).orderBy("period", "primary_value").collect()]
    # The only price is 2: its own record has no other to go by.
    assert got[0] == (None, 8.0, pytest.approx(4), pytest.approx(4)) and got[1] == (10.0, 20.0, None, 10.0)
    assert sorted(got[2:], key=str) == sorted([(0.0, 4.0, pytest.approx(2), pytest.approx(2)), (5.0, None, None, 5.0), (None, None, None, None)], key=str)


def test_own_weight_has_no_say_and_medians_leave_it_out(spark):
    rng = np.random.default_rng(5)
    rows = [(str(2000 + i % 3), f"4403{i % 4}0", float(rng.lognormal(3)), float(rng.lognormal(4))) for i in range(41)]
    before = fill_weights(spark.createDataFrame(rows, SCHEMA))
    changed = fill_weights(spark.createDataFrame([(*rows[0][:2], 1e6, rows[0][3]), *rows[1:]], SCHEMA))
    value = f"primary_value = {rows[0][3]!r}D"
    assert before.where(value).first().estimated_wgt == pytest.approx(changed.where(value).first().estimated_wgt)
    errors = []
    for i, (_, code, weight, paid) in enumerate(rows):
        others = [v / w for j, (_, c, w, v) in enumerate(rows) if c == code and j != i]
        errors.append(np.log(paid / weight / np.median(others)) ** 2)
    got = weight_accuracy(before).first()
    assert got.records == 41 and got.median_error == pytest.approx(np.mean(errors))


def test_known_weights_are_met_better_than_by_the_median(spark, data_root, tmp_path):
    filled = fill_missing_weights(spark, f"{data_root}/sf0.01", str(tmp_path / "out"))
    accuracy = spark.read.parquet(str(tmp_path / "out" / "accuracy")).first()
    print(accuracy)
    assert accuracy.estimate_error < accuracy.median_error
    assert filled.where("primary_value > 0 and (estimated_wgt is null or filled_wgt is null or filled_wgt <= 0)").isEmpty()
