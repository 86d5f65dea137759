"""Session settings the jobs are written for.

The jobs never call ``getOrCreate`` themselves; callers own the session.  This
helper is for command-line use and tests: adaptive execution with skew-join
splitting, UTC session time, Arrow for Python functions, the RocksDB state
store for streaming state, and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming de-duplication keeps every seen id; RocksDB keeps that state
    # on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "cartlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(
    input_bytes: int,
    executor_cores: int,
    executors: int,
    target_partition_bytes: int = 128 * 1024 * 1024,
) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``executors`` x
    ``executor_cores`` slots.

    * Shuffles start with enough partitions that each holds about
      ``target_partition_bytes`` of the input (at least two waves of tasks);
      adaptive execution then coalesces small ones and splits skewed ones.
    * Parquet scans read splits of the same size, so one scan task's rows
      fit comfortably in an executor slot's memory.
    """
    slots = max(1, executor_cores * executors)
    partitions = max(2 * slots, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
    }
