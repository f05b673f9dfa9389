"""Where jobs put the tables they write.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
jobs never fall back to a machine-local folder there. Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="timberflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/jobs/{job}/{uuid.uuid4().hex}"


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, for tables that are used several times."""
    folder = job_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob ``pattern`` that hold Spark's success marker, by name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p) or []
    return sorted(f.getPath().getParent().toString() for f in found)


def completed_or_fresh(spark: SparkSession, path: str) -> tuple[bool, str]:
    """(True, folder) of the first finished write for ``path``; else (False, a folder to write).

    A finished write has Spark's ``_SUCCESS`` marker. A folder left by a
    stopped write is kept as it is and the next write goes to a fresh sibling
    ``<path>-<id>``, which later calls find. Nothing is deleted.
    """
    if done := finished_folders(spark, f"{path}{{,-*}}"):
        return True, done[0]
    return False, f"{path}-{uuid.uuid4().hex}" if path_exists(spark, path) else path
