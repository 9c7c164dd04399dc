"""Export current table snapshots as plain Parquet directories for downstream tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from coachlake.session import concurrently
from coachlake.sources import files
from coachlake.sources.warehouse import Warehouse


def export_tables(
    spark: SparkSession, output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table to `<output_dir>/<name>` and return DataFrames that read the exported data.

    All tables are written to staging paths and then moved into place, so an interrupted run never
    exposes a partially written table. Previous exports are archived in `<output_dir>/_superseded`.
    """
    if conflicting_names := sorted(set(tables) & set(Warehouse(spark, output_dir))):
        raise ValueError(
            f"{output_dir} is a warehouse whose own tables include {conflicting_names}"
        )
    run_id = files.unique_name("export")
    staging_paths = {name: f"{output_dir}/_drafts/{run_id}-{name}" for name in tables}
    concurrently(
        spark, lambda name: tables[name].write.parquet(staging_paths[name]), tables
    )
    for name, staging_path in staging_paths.items():
        if files.is_folder(spark, f"{output_dir}/{name}"):
            files.move(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/_superseded/{run_id}/{name}",
            )
        files.move(spark, staging_path, f"{output_dir}/{name}")
    return {
        name: spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
        for name, df in tables.items()
    }
