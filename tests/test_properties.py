"""Property checks on generated inputs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import report, reports_df
from timberflow.functions.ranks import nearest_rank, rank_select
from timberflow.operators import cleaning, mirror

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=0, max_size=60),
       st.sampled_from([0.0, 0.05, 0.25, 0.5, 1.0]))
def test_rank_select_is_the_sorted_value(spark, values, q):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = rank_select(df, [], "v", nearest_rank(q), max_window_rows=5, buckets=4).first()
    present = sorted(v for v in values if v is not None)
    if not present:
        assert (row["n"], row["v"]) == (0, None)
    else:
        assert (row["n"], row["v"]) == (len(present), present[math.floor((len(present) - 1) * q + 0.5)])


ISO = st.sampled_from(["AAA", "BBB", "CCC", "W00"])


@SLOW
@given(st.lists(st.tuples(ISO, st.sampled_from("XM"), ISO, st.sampled_from(["440311", "440320"]),
                          st.integers(0, 3)), min_size=1, max_size=25))
def test_mirror_pairs_and_cleaning_laws(spark, rows):
    # Made-up reports for the test: random reporters, partners and values.
    reports = reports_df(spark, [report("2015", r, f, p, c, v, v) for r, f, p, c, v in rows])
    clean = cleaning.clean_trade(reports)
    assert sorted(clean.collect()) == sorted(cleaning.clean_trade(clean).collect())
    exports = mirror.one_side_flows(clean, "X").collect()
    imports = mirror.one_side_flows(clean, "M").collect()
    def key(r):
        return tuple(r[:6])

    pairs = sum(1 for e in exports for i in imports if key(e) == key(i))
    unmatched_e = sum(1 for e in exports if not any(key(e) == key(i) for i in imports))
    unmatched_i = sum(1 for i in imports if not any(key(e) == key(i) for e in exports))
    assert mirror.mirror_flows(clean).count() == pairs + unmatched_e + unmatched_i
