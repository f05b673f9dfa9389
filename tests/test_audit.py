"""The cleaning audit agrees with applying the rules one after another."""

from __future__ import annotations

from timberflow.operators import cleaning, trimming
from timberflow.plans import panels
from timberflow.sources.tables import read_reports


def test_audit_matches_stepwise_counts(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r["extract"], r["rule"]): (r["removed"], r["remaining"]) for r in panels.cleaning_audit(spark, folder).collect()}
    extracts = [r[0] for r in read_reports(spark, folder).select("extract").distinct().collect()]
    for extract in extracts:
        current = cleaning.project_trade(read_reports(spark, folder, extract))
        previous = current.count()
        for name, rule in cleaning.clean_rules(flows=("M",)):
            current = current.where(rule)
            remaining = current.count()
            assert got[(extract, name)] == (previous - remaining, remaining)
            previous = remaining
        deduped = current.distinct()
        remaining = deduped.count()
        assert got[(extract, "duplicate")] == (previous - remaining, remaining)
        trimmed = trimming.trim_low_outliers(deduped, trimming.low_tail_cuts(deduped)).count()
        assert got[(extract, "trim")] == (remaining - trimmed, trimmed)
