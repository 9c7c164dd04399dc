"""Spark session construction with recommended defaults, and accessors for job configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from coachlake.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

TASK_ROWS = "spark.coachlake.taskRows"
BLOCK_ROWS = "spark.coachlake.blockRows"

_CONCURRENT_ACTIONS = 8
_AUTO_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_MAX_FILE_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_ARTIFACT_ISOLATION = "spark.sql.artifact.isolation.enabled"

_RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache and share generated code so that jobs with many stages do not keep recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    _ARTIFACT_ISOLATION: "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("coachlake").config(
        map={**_RECOMMENDED_CONFIG, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_adaptive_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a cloned session that picks broadcast joins from runtime statistics, not file sizes.

    Repetitive data compresses so well that millions of rows can fall under the broadcast threshold,
    and the driver has to decompress whatever is broadcast. The original session is not modified.
    """
    session = _clone_session(spark)
    threshold = spark.conf.get(_ADAPTIVE_BROADCAST_THRESHOLD, None) or spark.conf.get(
        _AUTO_BROADCAST_THRESHOLD
    )
    session.conf.set(_ADAPTIVE_BROADCAST_THRESHOLD, threshold)
    session.conf.set(_AUTO_BROADCAST_THRESHOLD, "-1")
    return session


def with_unsorted_writes(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a cloned session whose tasks write up to `num_partitions` partitions concurrently.

    Otherwise each task buffers all its rows to sort them by output partition. The original session
    is not modified.
    """
    session = _clone_session(spark)
    # Spark falls back to sorting as soon as the limit is reached.
    session.conf.set(_MAX_FILE_WRITERS, num_partitions + 1)
    # With an isolated class loader, each cloned session would recompile all generated code.
    session.conf.set(_ARTIFACT_ISOLATION, "false")
    return session


def can_write_unsorted(spark: SparkSession, num_partitions: int) -> bool:
    """Return whether a task can write `num_partitions` output partitions without sorting."""
    return int(spark.conf.get(_MAX_FILE_WRITERS)) > num_partitions


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows in a dependency chain that a task resolves in one pass."""
    return int(spark.conf.get(TASK_ROWS, "100000"))


def block_rows(spark: SparkSession) -> int:
    """Return the row count below which the blocks of an ordered group are not split further."""
    return int(spark.conf.get(BLOCK_ROWS, "1000"))


def parallelism(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must be accessible to all executors.

    Uses `spark.checkpoint.dir` or the context's checkpoint directory. If neither is set, falls back
    to a temporary directory under `spark.sql.warehouse.dir` that lasts until the application exits.
    Raises if that fallback would be on a local file system when running on a cluster.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = files.qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(files.TemporaryFolder(spark, warehouse_dir).path)
    return sc.getCheckpointDir()


def concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
