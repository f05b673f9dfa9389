"""Output folders live under the session's checkpoint folder and are never reused."""

from __future__ import annotations

import pytest
from timberflow.storage import completed_or_fresh, job_dir, shared_dir


def test_job_dirs_are_fresh_and_shared(spark):
    root = shared_dir(spark)
    a, b = job_dir(spark, "x"), job_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_unfinished_folder_is_left_alone(spark, tmp_path):
    target = tmp_path / "table"
    target.mkdir()
    (target / "part-0").write_text("left by a stopped write")
    done, where = completed_or_fresh(spark, str(target))
    assert not done and where != str(target) and (target / "part-0").exists()


def test_finished_rerun_is_found(spark, tmp_path):
    """After a stopped write the next one goes beside it, and later runs find that one."""
    target = str(tmp_path / "table")
    (tmp_path / "table").mkdir()
    done, second = completed_or_fresh(spark, target)
    assert not done
    spark.range(3).write.parquet(second)
    found, where = completed_or_fresh(spark, target)
    assert found and where.endswith(second)
