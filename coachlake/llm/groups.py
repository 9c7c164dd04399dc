"""Group near duplicates into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlake.operators.components import component_roots
from coachlake.operators.joins import lookup


def with_component_min(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Replace `first` for each `node` with the minimum `first` in its connected component."""
    components_df = lookup(nodes_df, component_roots(edges_df), "node")
    components_df = components_df.withColumn("root", F.coalesce("root", "node"))
    component_min_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    return lookup(components_df.drop("first"), component_min_df, "root").drop("root")
