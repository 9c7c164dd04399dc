"""Truncate lineage by staging DataFrames in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from coachlake.session import concurrently, shared_folder
from coachlake.sources import files

_STAGING_SCOPE_KEY = "coachlake.stagingScope"


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` in the shared folder and return a DataFrame that reads from it.

    Staged data survives executor loss. Parquet also gives downstream steps column pruning and
    accurate size statistics, which Spark uses to decide whether to broadcast.
    """
    return _write_and_read_back(
        rows, _new_staging_path(rows.sparkSession), partition_by
    )


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute` and delete any intermediate data it staged."""
    path = _new_staging_path(spark)
    with staging_scope(spark):
        return _write_and_read_back(compute(), path)


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return concurrently(dfs[0].sparkSession, stage, dfs)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, rather than at application shutdown."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_STAGING_SCOPE_KEY)
    with closing(files.TemporaryFolder(spark, shared_folder(spark))) as folder:
        sc.setLocalProperty(_STAGING_SCOPE_KEY, folder.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_STAGING_SCOPE_KEY, outer_scope)


def cleans_up(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in a staging scope. The job's result must not depend on any data it staged."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with staging_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def _new_staging_path(spark: SparkSession) -> str:
    scope_path = spark.sparkContext.getLocalProperty(_STAGING_SCOPE_KEY)
    folder = scope_path or files.TemporaryFolder(spark, shared_folder(spark)).path
    return f"{folder}/{files.unique_name('rows')}"


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    staged = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return staged.select(rows.columns) if partition_by else staged
