"""Run streaming queries that commit each micro-batch to a warehouse exactly once.

These jobs accept arbitrarily late data, so a watermark could never evict any state. State is
therefore kept in tables instead of the executors' state store. Each micro-batch then runs as an
ordinary batch job, with partial aggregation and adaptive query execution to handle hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coachlake.operators.staging import staging_scope
from coachlake.sources.database import Database
from coachlake.sources.warehouse import Change, Warehouse

_APPENDS_PER_COMPACTION = 64


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    By default the query processes all available files and stops. Set `every` to a processing-time
    interval, such as "1 minute", to keep it running. `max_files` limits the files per micro-batch.
    """

    every: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    db: Database,
    table_name: str,
    warehouse: Warehouse,
    stream_name: str,
    build_changes: Callable[[DataFrame], Iterable[Change]],
    trigger_config: Pace,
) -> None:
    """Stream a table and commit the changes that `build_changes` produces for each micro-batch.

    The batch ID is stored in the commit to make writes idempotent. If a run stops after committing
    but before Spark checkpoints the batch, the replayed batch is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.progress.get(stream_name, -1):
            with staging_scope(db.spark):
                warehouse.commit(
                    *build_changes(batch_df), progress={stream_name: batch_id}
                )
            warehouse.compact(at_least=_APPENDS_PER_COMPACTION)

    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        db.stream(table_name, trigger_config.max_files)
        .writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.folder}/_streams/{stream_name}")
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
