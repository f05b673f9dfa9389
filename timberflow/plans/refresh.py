"""Produce every target of the workflow in dependency order, resumably.

Each target writes into its own folder under the output folder and, once
its table is complete, a completion record holding its row count. A rerun
skips targets with a completion record, so after a stop it finishes the
rest with identical outputs. Gated extracts whose coverage check fails are
reported as blocked, together with every target that depends on them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from timberflow.plans import extracts, panels, scopes, trade
from timberflow.plans.inputs import PLACEBO, REGULATED
from timberflow.sources.sinks import CoverageError
from timberflow.storage import finished_folders, job_dir

Job = Callable[[SparkSession, str, str], DataFrame]

# (target, job writing into a folder, targets it depends on), in dependency order.
TARGETS: tuple[tuple[str, Job, tuple[str, ...]], ...] = (
    ("build_regulated_scope", scopes.build_regulated_scope, ()),
    ("build_placebo_scope", scopes.build_placebo_scope, ()),
    (
        f"land_trade_extract:{REGULATED}",
        lambda s, d, o: extracts.land_trade_extract(s, d, REGULATED, o),
        ("build_regulated_scope",),
    ),
    (
        f"land_trade_extract:{PLACEBO}",
        lambda s, d, o: extracts.land_trade_extract(s, d, PLACEBO, o),
        ("build_placebo_scope",),
    ),
    ("land_forestry_extract", lambda s, d, o: extracts.land_forestry_extract(s, d, o, fail=True), ()),
    ("policy_panel", panels.policy_panel, (f"land_trade_extract:{REGULATED}",)),
    ("mirror_flows", trade.mirror_flows, (f"land_trade_extract:{REGULATED}",)),
    ("discrepancy_index", trade.discrepancy_index, ("mirror_flows",)),
)


def _done_path(out: str, target: str) -> str:
    return f"{out}/{target.replace(':', '__')}/_done"


def _read_done(spark: SparkSession, path: str) -> int | None:
    """Row count of a finished target; records left by a stop have no success marker."""
    done = finished_folders(spark, f"{path}/*")
    return int(spark.read.schema("rows long, attempt string").json(done[0]).first()["rows"]) if done else None


def refresh_all(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run all targets into ``out_dir``; one row per target with status and row count.

    Each attempt of a target writes into a fresh folder under the target's
    folder; the completion record names the attempt that finished, so a stop
    mid-write leaves an unreferenced attempt and nothing is ever deleted.
    """
    status: dict[str, tuple[str, int | None]] = {}
    for name, job, deps in TARGETS:
        if any(status[d][0] != "written" for d in deps):
            status[name] = ("blocked", None)
            continue
        done = _read_done(spark, _done_path(out_dir, name))
        if done is not None:
            status[name] = ("written", done)
            continue
        attempt = f"{out_dir}/{name.replace(':', '__')}/attempt-{uuid.uuid4().hex}"
        try:
            table = job(spark, data_dir, attempt)
        except CoverageError:
            status[name] = ("blocked", None)
            continue
        rows = table.count()
        spark.createDataFrame([(rows, attempt)], "rows long, attempt string").coalesce(1).write.json(
            f"{_done_path(out_dir, name)}/{uuid.uuid4().hex}"
        )
        status[name] = ("written", rows)
    result = [(name, st, rows) for name, (st, rows) in status.items()]
    return spark.createDataFrame(result, "target string, status string, rows bigint")


def refresh_all_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return refresh_all(spark, data_dir, out_dir or job_dir(spark, "refresh_all_outputs"))
