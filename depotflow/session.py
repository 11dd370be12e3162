"""Spark session configuration and shared scratch storage for jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance and cleanup, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Sorting or aggregating this many narrow rows uses a few hundred MB of memory per task.
ROWS_PER_TASK = 1_000_000


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("depotflow")
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply `settings` session-wide within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_task_count(rows: int) -> int:
    """Return the number of tasks needed to process `rows` rows at up to `ROWS_PER_TASK` each."""
    return math.ceil(rows / ROWS_PER_TASK)


@contextmanager
def sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Scale scan and shuffle partition counts within the block to handle `rows` rows.

    Spark splits files by compressed size and uses a fixed number of shuffle partitions, so a task's
    sort buffer or hash table would otherwise grow with the data. Higher counts are left unchanged.
    """
    num_tasks = get_task_count(rows)
    num_cores = spark.sparkContext.defaultParallelism
    scan_key = "spark.sql.files.minPartitionNum"
    shuffle_key = "spark.sql.shuffle.partitions"
    current = {
        scan_key: spark.conf.get(scan_key, str(num_cores)),
        shuffle_key: spark.conf.get(shuffle_key),
    }
    settings = {
        key: str(num_tasks) for key, value in current.items() if int(value) < num_tasks
    }
    if num_tasks > num_cores:
        # Adaptive query execution would coalesce the partitions again based on compressed size.
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    with temporary_settings(spark, settings):
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="depotflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_by(rows: DataFrame, column: str) -> DataFrame:
    """Materialize `rows` as Parquet partitioned by `column` to enable partition pruning."""
    scratch_path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(scratch_path, partitionBy=column)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so small jobs can use otherwise idle cores.

    Returns their results in argument order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
