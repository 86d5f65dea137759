"""An idempotent sink for streaming aggregates.

A streaming aggregate in update mode emits, per micro-batch, the new value of
every key that changed.  :func:`changelog_writer` appends those rows to a
Parquet table under ``batch_id=<n>``, overwriting that one folder, so when a
micro-batch is replayed after a failure it replaces its own earlier output
instead of adding to it.  :func:`latest_rows` reads the current value of every
key: the row of the largest ``batch_id``.  The state store holds the running
aggregates; the changelog only ever receives changed keys.
:func:`compact_changelog` snapshots the current rows beside the changelog so
that reads of a long-running stream skip the batches the snapshot covers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's rows to the
    changelog at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def read_changelog(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every changelog row with its ``batch_id`` (empty before the first
    micro-batch has been written)."""
    full = StructType([*schema.fields]).add("batch_id", "long")
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:  # the folder does not exist until a batch is written
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """The rows that one micro-batch wrote to the changelog; none before batch 0."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def _snapshot_root(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, path: str, schema: StructType):
    """``(upto, rows)`` of the newest completed snapshot (one whose write
    left its ``_SUCCESS`` marker), or ``(None, None)``."""
    root = _snapshot_root(path)
    try:
        markers = spark.read.format("binaryFile").load(f"{root}/upto=*/_SUCCESS").select("path")
        done = markers.select(
            F.regexp_extract("path", r"/upto=(\d+)/_SUCCESS$", 1).cast("long").alias("upto")
        ).agg(F.max("upto")).first()[0]
    except Exception as err:  # no snapshot folder yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None, None
    if done is None:
        return None, None
    return done, spark.read.schema(schema).parquet(f"{root}/upto={done}")


def _current(log: DataFrame, schema: StructType, keys: list[str]) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in set(keys)]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def _effective_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest snapshot (as one batch) plus the changelog batches after
    it; the whole changelog when there is no snapshot."""
    log = read_changelog(spark, path, schema)
    upto, snapshot = _latest_snapshot(spark, path, schema)
    if snapshot is None:
        return log
    return snapshot.withColumn("batch_id", F.lit(upto).cast("long")).unionByName(
        log.where(F.col("batch_id") > F.lit(upto))
    )


def latest_rows(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The current row of every key: the changelog row with the largest
    ``batch_id``.  NULL keys form a key of their own; with no keys the
    result is the single latest row.

    When :func:`compact_changelog` has written a snapshot, only the snapshot
    and the batches after it are read (the ``batch_id`` filter prunes the
    older folders)."""
    return _current(_effective_log(spark, path, schema), schema, keys)


def compact_changelog(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> int | None:
    """Writes the current row of every key as a snapshot covering every
    batch written so far, so later reads skip the batches it covers.
    Returns the last batch covered (None when nothing was written yet).  The
    changelog itself is left in place; snapshots are written beside it, and
    a snapshot counts only once its write has completed."""
    upto = read_changelog(spark, path, schema).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    covered = _effective_log(spark, path, schema).where(F.col("batch_id") <= F.lit(upto))
    _current(covered, schema, keys).write.mode("overwrite").parquet(f"{_snapshot_root(path)}/upto={upto}")
    return upto
