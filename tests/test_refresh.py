"""The refresh pipeline skips finished targets and reports blocked ones."""

from __future__ import annotations

from timberflow.plans import refresh


def test_rerun_skips_completed_targets(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    out = str(tmp_path / "outputs")
    first = {r["target"]: (r["status"], r["rows"]) for r in refresh.refresh_all(spark, folder, out).collect()}
    assert set(first) == {t[0] for t in refresh.TARGETS}
    blocked = {t for t, (status, _) in first.items() if status == "blocked"}
    for name, _job, deps in refresh.TARGETS:
        if any(d in blocked for d in deps):
            assert name in blocked
    second = {r["target"]: (r["status"], r["rows"]) for r in refresh.refresh_all(spark, folder, out).collect()}
    assert second == first
