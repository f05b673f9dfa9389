"""Hand-worked cases of cleaning, mirroring, indexing, trimming, scope and flags."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import report, reports_df
from timberflow.operators import cleaning, discrepancy, mirror, policy, scope, trimming
from timberflow.sources import schemas


@pytest.fixture(scope="module")
def case_a(spark):
    # Made-up reports for the test.
    rows = [
        report("2015", "BRA", "X", "DEU", "440311", 10, 100),
        report("2015", "DEU", "M", "BRA", "440311", 12, 300),
        report("2015", "BRA", "X", "USA", "440320", 5, 50),
        report("2015", "DEU", "M", "CMR", "440311", None, 80),
        report("2015", "GHA", "X", "FRA", "440311", 1, 0),
        report("2015", "GHA", "X", "DEU", "440311", 2, 40),
        report("2015", "BRA", "X", "DEU", "440710", 3, 30),
        report("2015", "BRA", "X", "DEU", "440311", 10, 100),
        report("2024", "BRA", "X", "DEU", "440311", 1, 10),
        report("2015", "BRA", "X", "W00", "440311", 15, 150),
        report("2015", "FRA", "M", "FRA", "440311", 1, 10),
    ]
    return reports_df(spark, rows)


def test_clean_mirror_index(case_a):
    clean = cleaning.clean_trade(case_a)
    assert clean.count() == 7
    flows = mirror.mirror_flows(clean)
    assert flows.count() == 6
    index = {r[0]: r[1] for r in discrepancy.discrepancy_index(flows).collect()}
    assert math.isnan(index["GHA"])
    assert index["BRA"] == pytest.approx(0.25)
    assert index["CMR"] == pytest.approx(-1.0)
    skip = {r[0]: r[1] for r in discrepancy.discrepancy_index(flows, on_zero="skip").collect()}
    assert skip["GHA"] == pytest.approx(1.0)


def test_cleaning_is_idempotent(case_a):
    once = cleaning.clean_trade(case_a)
    twice = cleaning.clean_trade(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_index_order_puts_nan_first(case_a):
    flows = mirror.mirror_flows(cleaning.clean_trade(case_a))
    ordered = [r[0] for r in discrepancy.discrepancy_index(flows).orderBy(*discrepancy.index_order()).collect()]
    assert ordered == ["GHA", "BRA", "CMR"]
    ranked = discrepancy.rank_exporters(discrepancy.discrepancy_index(flows)).orderBy("rank").collect()
    assert [(r["rank"], r["exporter_iso"]) for r in ranked] == [(1, "GHA"), (2, "BRA"), (3, "CMR")]


def test_one_side_flows_rejects_unknown_flow(case_a):
    with pytest.raises(ValueError):
        mirror.one_side_flows(cleaning.clean_trade(case_a), "R")


def test_mirror_row_law_with_unique_keys(case_a):
    clean = cleaning.clean_trade(case_a)
    exports = mirror.one_side_flows(clean, "X").count()
    imports = mirror.one_side_flows(clean, "M").count()
    sides = mirror.mirror_flows(clean, with_sides=True)
    matched = sides.where(F.col("has_exp") & F.col("has_imp")).count()
    assert sides.count() == exports + imports - matched


def test_trim_case(spark):
    rows = [(float(w), float(10 * w)) for w in range(1, 21)] + [(None, None)]
    clean = spark.createDataFrame(rows, "net_wgt double, primary_value double")
    cuts = {r["measure"]: (r["n"], r["cut"]) for r in trimming.low_tail_cuts(clean).collect()}
    assert cuts == {"net_wgt": (20, 2.0), "primary_value": (20, 20.0)}
    kept = trimming.trim_low_outliers(clean, trimming.low_tail_cuts(clean))
    weights = sorted((r[0] for r in kept.collect()), key=lambda v: (v is not None, v))
    assert weights == [None] + [float(w) for w in range(3, 21)]


def test_trim_without_values_removes_nothing(spark):
    clean = spark.createDataFrame([(None, None), (None, None)], "net_wgt double, primary_value double")
    cuts = trimming.low_tail_cuts(clean).collect()
    assert {(r["measure"], r["n"], r["cut"]) for r in cuts} == {("net_wgt", 0, None), ("primary_value", 0, None)}
    assert trimming.trim_low_outliers(clean, trimming.low_tail_cuts(clean)).count() == 2


@pytest.fixture(scope="module")
def case_c(spark):
    # A made-up catalogue, code list and member list for the test.
    catalogue = spark.createDataFrame(
        [
            ("H4", "440311", "x", "4403", "6"), ("H4", "440320", "x", "4403", "6"),
            ("H5", "440399", "x", "4403", "6"), ("H4", "4403", "x", "44", "4"),
            ("H4", "440710", "x", "4407", "6"),
        ],
        schemas.HS_CATALOGUE,
    )
    codes = spark.createDataFrame(
        [
            ("European Union", "European Union Timber Regulation", "2010", "2013", "H4", "4403", "44", "4"),
            ("USA", "Lacey Act", "2008", "2008", "H4", "440710", "4407", "6"),
        ],
        schemas.POLICY_CODES,
    )
    members = spark.createDataFrame(
        [("Belgium", "BEL"), ("Belgium-Luxembourg", "BEL"), ("Germany", "DEU"), ("USA", "USA")],
        schemas.POLICY_MEMBERS,
    )
    return codes, catalogue, members


def test_scope_case(case_c):
    codes, catalogue, members = case_c
    hs6 = scope.regulated_codes(codes, catalogue)
    assert sorted(r["code"] for r in hs6.collect()) == ["440311", "440320", "440710"]
    table = scope.regulated_scope(codes, catalogue, members, default_policy="European Union Timber Regulation")
    assert table.count() == 7


def test_policy_flag_variants(spark, case_c):
    codes, catalogue, members = case_c
    table = scope.regulated_scope(codes, catalogue, members, default_policy="European Union Timber Regulation")
    rows = spark.createDataFrame(
        [("2013", "DEU", "440311"), ("2014", "DEU", "440311"), ("2013", "BEL", "440311"), ("2008", "USA", "440311")],
        "period string, reporter_iso string, cmd_code string",
    )

    def flags(**kw):
        out = policy.policy_flag(rows, table, **kw).groupBy("period", "reporter_iso").agg(
            F.collect_list("policy").alias("p")
        )
        return {(r[0], r[1]): sorted(r[2]) for r in out.collect()}

    assert flags() == {("2013", "DEU"): [1], ("2014", "DEU"): [0], ("2013", "BEL"): [1, 1], ("2008", "USA"): [0]}
    assert flags(dedupe=True) == {("2013", "DEU"): [1], ("2014", "DEU"): [0], ("2013", "BEL"): [1], ("2008", "USA"): [0]}
    assert flags(match="since") == {("2013", "DEU"): [1], ("2014", "DEU"): [1], ("2013", "BEL"): [1], ("2008", "USA"): [0]}


def test_member_fallback_to_bloc(spark, case_c):
    codes, _, _ = case_c
    members = spark.createDataFrame([("USA", "USA"), ("Germny", "DEU")], schemas.POLICY_MEMBERS)
    out = {r[0]: r[2] for r in scope.member_expand(members, codes, "Bloc Regulation").collect()}
    assert out == {"USA": "Lacey Act", "Germny": "Bloc Regulation"}


def test_exposure_case(spark):
    laws = spark.createDataFrame(
        [("lacey_act", 2008, "USA", "USA"), ("eutr", 2013, "Germany", "DEU")], schemas.LAW_MEMBERS
    )
    rows = spark.createDataFrame([("2013", "DEU", "USA")], "period string, reporter_iso string, partner_iso string")
    out = policy.law_exposure(rows, laws, ["eutr", "lacey_act"]).first().asDict()
    assert (out["reporter_eutr"], out["reporter_lacey_act"], out["partner_eutr"], out["partner_lacey_act"]) == (1, 0, 0, 1)
