"""Trimming cuts kept while batches land, against cuts computed anew after every landing."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.helpers import report, reports_df
from timberflow.functions.ranks import nearest_rank, ranks_of_counts
from timberflow.operators import cleaning, revisions, trimming
from timberflow.operators.kept_cuts import KeptCuts
from timberflow.plans.panels import cuts_by_landing


def anew(reports):
    latest = revisions.latest_revisions(reports)
    return rows(trimming.low_tail_cuts(cleaning.clean_trade(latest, flows=("M",)), 0.3))


def rows(cuts):
    return sorted((r["measure"], r["n"], r["cut"]) for r in cuts.collect())


def test_cuts_follow_inserts_revisions_and_late_batches(spark, tmp_path):
    def landing(batch, day, *lines):
        return [report(period, "FRA", "M", partner, code, w, v, batch=batch, landed_at=dt.datetime(2020, 1, day), **extra)
                for period, partner, code, w, v, extra in lines]

    first = landing("a", 2, ("2010", "BRA", "440310", 5, 10, {}), ("2010", "PER", "440310", 7, None, {}), ("2011", "BRA", "440310", 9, 30, {}))
    # A second report backs the same record; a revision takes one backing away; a null key is a key.
    second = landing("b", 3, ("2010", "BRA", "440310", 5, 10, {"partnerCode": 99}), ("2011", "BRA", "440310", 1, 2, {}), ("2012", "BRA", "440320", 1, 1, {"partnerCode": None}))
    third = landing("c", 4, ("2010", "BRA", "440310", 6, 11, {}), ("2012", "BRA", "440320", 4, 4, {"partnerCode": None}))
    older = landing("d", 1, ("2010", "PER", "440310", 99, 99, {}), ("2013", "FRA", "440310", 1, 1, {}), ("2024", "PER", "440310", 1, 1, {}))
    last = landing("e", 5, ("2010", "BRA", "440310", 8, 12, {"partnerCode": 99}))
    kept, landed = KeptCuts(spark, str(tmp_path / "cuts"), compact_every=2), []
    assert rows(kept.cuts()) == [("net_wgt", 0, None), ("primary_value", 0, None)]
    for batch in (first, second, third, older, last):
        landed += batch
        kept.land(reports_df(spark, landed))
        assert rows(kept.cuts(0.3)) == anew(reports_df(spark, landed))
        kept.land(reports_df(spark, batch))
        assert rows(kept.cuts(0.3)) == anew(reports_df(spark, landed))
    assert kept.ledger().where("whole").count() >= 1


def test_given_landings_end_at_the_cuts_of_all_current_reports(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        got = cuts_by_landing(spark, folder, landings=2)
        reports = spark.read.parquet(f"{folder}/customs_reports.parquet").where("extract = 'due_diligence'")
        clean = cleaning.clean_trade(revisions.latest_revisions(reports), flows=("M",))
        assert rows(got.where("landing = 2")) == rows(trimming.low_tail_cuts(clean))
        assert got.count() == 4


def test_positions_of_counted_values(spark):
    rng = random.Random(3)
    counts = [(k, float(v), rng.choice([1, 1, 2, 50])) for k in ("a", "b") for v in rng.sample(range(1000), 300)] + [("c", 1.0, 1)]
    df = spark.createDataFrame(counts, "g string, value double, times long").repartition(7)
    positions = {"low": nearest_rank(0.1), "middle": nearest_rank(0.5), "top": lambda n: n - F.lit(1)}
    got = {r["g"]: tuple(r)[1:] for r in ranks_of_counts(df, ["g"], positions).collect()}
    for k in "abc":
        values = sorted(v for g, v, n in counts if g == k for _ in range(n))
        n = len(values)
        assert got[k] == (n, values[int((n - 1) * 0.1 + 0.5)], values[int((n - 1) * 0.5 + 0.5)], values[-1])
