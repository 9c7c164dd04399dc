"""Propagate revised decisions through dependency chains to avoid one pass per dependency.

Revising a decision changes the holder count of every subject it acquires or releases, which may
change the results of later checks, and so on. Turns that share no subject are independent, so they
are partitioned into dependency groups. Groups containing a revision are split into bounded runs
that are replayed in parallel. Most runs are tiny, so each task streams many of them in one call.
This only refines an estimate: the next pass revalidates every decision.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlake.maintenance.holdings import NO_ROW
from coachlake.operators.components import component_roots
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.ordered import order_groups, position
from coachlake.operators.staging import stage
from coachlake.session import task_rows

_DECISION_COLUMNS = [
    "turn",
    "row",
    "taken",
    "given_up",
    "possible",
    "guessed",
    "effective",
]
_PREDICTION_COLUMNS = ["turn", "row", "effective"]
_DECISIONS_PER_BATCH = 10_000


def find_dependency_groups(decisions: DataFrame, check_results: DataFrame) -> DataFrame:
    """Assign a `group` to each hashed turn (`node`), linking a subject's writers and readers."""
    node = F.xxhash64("turn").alias("a")
    writes = decisions.select(
        node, F.explode(F.concat("taken", "given_up")).alias("subject")
    )
    reads = lookup(check_results, decisions.select("turn").distinct(), "turn", "semi")
    reads = reads.select(node, "subject")
    shared_subjects = writes.select("subject").intersect(reads.select("subject"))
    edges = lookup(writes.union(reads), shared_subjects, "subject", "semi")
    edges = stage(edges.select("a", F.xxhash64("subject").alias("b")).distinct())
    return component_roots(edges).toDF("node", "group")


def estimate_downstream_effects(
    decisions: DataFrame, check_results: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the `turn`, `row` and `likely` outcome of decisions affected by earlier revisions."""

    # Nested so that they are serialized by value and executors need not import this package.
    def replay_run(run: Iterator[dict]) -> Iterator[dict]:
        deltas = Counter()
        for _, records in groupby(run, itemgetter("turn")):
            records = list(records)
            checks = [record for record in records if record["subject"]]
            violations = {
                (
                    c["row"],
                    c[
                        (
                            "if_held"
                            if c["holders"] + deltas[c["subject"]] > 0
                            else "if_free"
                        )
                    ],
                )
                for c in checks
            }
            failed = any(violation not in (None, NO_ROW) for _, violation in violations)
            affected = any(deltas[check["subject"]] for check in checks)
            for decision in (record for record in records if record["possible"]):
                if affected:
                    decision["effective"] = (
                        not failed and (decision["row"], NO_ROW) not in violations
                    )
                    yield decision
                delta = decision["effective"] - decision["guessed"]
                deltas.update(dict.fromkeys(decision["taken"], delta))
                deltas.update(dict.fromkeys(decision["given_up"], -delta))

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        records = (
            record
            for batch in chain([first_batch], batches)
            for record in batch.to_pylist()
        )
        runs = groupby(records, itemgetter("group", "run"))
        affected_decisions = (
            decision for _, run in runs for decision in replay_run(run)
        )
        while chunk := list(islice(affected_decisions, _DECISIONS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(
                chunk, first_batch.select(_PREDICTION_COLUMNS).schema
            )

    def join_groups(df: DataFrame, node_groups: DataFrame) -> DataFrame:
        return lookup(
            df.withColumn("node", F.xxhash64("turn")), node_groups, "node", "inner"
        )

    revised_groups = (
        join_groups(decisions.filter("effective <> guessed"), groups)
        .select("group")
        .distinct()
    )
    records = union_all(
        [decisions.select(_DECISION_COLUMNS), check_results.drop("trouble")]
    )
    records = join_groups(records, lookup(groups, revised_groups, "group", "semi"))
    numbered = (
        order_groups(records, ["group"], ["turn", "row", "subject"])
        .scan(place=position())
        .rows
    )
    return (
        numbered.withColumn(
            "run", F.expr(f"place div {task_rows(check_results.sparkSession)}")
        )
        .repartition("group", "run")
        .sortWithinPartitions("group", "place")
        .mapInArrow(replay_partition, numbered.select(_PREDICTION_COLUMNS).schema)
        .withColumnRenamed("effective", "likely")
    )
