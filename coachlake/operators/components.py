"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlake.operators.joins import lookup
from coachlake.operators.staging import stage, stage_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest node in it) and component `size`."""
    roots = component_roots(edges)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, components, "root").drop("root")


def component_roots(edges: DataFrame) -> DataFrame:
    """Assign each `node` in columns `a` and `b` a `root` that uniquely identifies its component.

    The edges are read twice, so they should be staged first.

    Applies randomised contraction (Bögeholz, Brand and Todor, 2020) until no edges remain. Each
    pass labels every node with its lowest-ranked neighbour, itself included, and merges nodes with
    the same label. With a fresh random ordering, this removes a constant fraction of the nodes
    regardless of topology, so even long chains need few passes. Each ordering is used for two
    passes, which is enough to merge a hub with all its neighbours.
    """
    return stage_result(
        edges.sparkSession, lambda: _contract_graph(edges.select("a", "b"))
    )


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, ignoring direction."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter("a <> b").select(*endpoints).distinct()


def _contract_graph(edges: DataFrame) -> DataFrame:
    label_maps = []
    while not label_maps or not edges.isEmpty():
        label_maps.append(
            stage(_min_neighbour_labels(edges, order=len(label_maps) // 2))
        )
        edges = stage(deduplicate_edges(_relabel_edges(edges, label_maps[-1])))

    roots = label_maps.pop().toDF("node", "root")
    for labels in reversed(label_maps):
        joined = lookup(labels, roots.toDF("name", "root"), "name")
        roots = joined.select("node", F.coalesce("root", "name").alias("root"))
    return roots


def _min_neighbour_labels(edges: DataFrame, order: int) -> DataFrame:
    """Label each node with its lowest-ranked neighbour, itself included.

    An `order` of 0 ranks by node ID. Any other value seeds a pseudorandom ranking.
    """

    def rank_key(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(order), endpoint) if order else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    candidates = edges.select(
        F.explode(F.array("a", "b")), F.least(rank_key("a"), rank_key("b"))
    )
    return (
        candidates.toDF("node", "best")
        .groupBy("node")
        .agg(F.min("best")["node"].alias("name"))
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            edges.join(labels.toDF(endpoint, "name"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("name", endpoint)
        )
    return edges
