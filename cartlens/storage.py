"""Where jobs write their tables, and how they read them back.

Jobs that persist a result write under the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor and the driver can see it), in a fresh
sub-folder per run so that concurrent or repeated runs never collide.  Reading
the written table back also cuts the lineage of long plans.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When the session has none and runs in local mode (tests, a laptop), a fresh
    local folder is registered as its checkpoint folder.  On a cluster the
    setting must be provided, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlens-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "jobs write their tables there"
    )


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
