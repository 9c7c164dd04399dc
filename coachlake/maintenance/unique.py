"""Find the partial updates that would violate a unique constraint if all were applied in order.

Whether an update may use a value depends on whether an earlier update successfully released it, and
these dependencies form chains. Two rows can conflict only if they can share the last part of the
unique key, such as a post's timestamp. Joining on that part rules out most updates and partitions
the rest into independent groups. The groups are replayed in parallel, one bounded run at a time.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlake.model import Table
from coachlake.operators.components import component_roots
from coachlake.operators.joins import lookup, union_all
from coachlake.operators.ordered import order_groups, position
from coachlake.operators.staging import stage
from coachlake.quality.requests import REQUEST_ORDER, sets, value
from coachlake.session import task_rows


def find_unique_violations(
    table: Table, stored_rows: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the `request_id` of each edit that would duplicate another row's unique key.

    The edits must be valid and target existing rows. A key with a null part never conflicts.
    """
    row_key = F.col(table.key).alias("row")
    current_rows = stored_rows.select(row_key, _key_parts(*map(F.col, table.unique)))
    edits = stage(
        edits.select(
            row_key,
            *REQUEST_ORDER,
            _key_parts(*(value(table, column) for column in table.unique)),
            F.array(*map(sets, table.unique)).alias("is_set"),
        )
    )
    grouped_edits = lookup(
        edits,
        component_roots(_conflict_edges(current_rows, edits)).toDF("row", "group"),
        "row",
    )
    ordered_edits = order_groups(
        grouped_edits.dropna(subset="group"), ["group"], REQUEST_ORDER
    )
    run = F.expr(f"(turn - 1) div {task_rows(stored_rows.sparkSession)}")
    numbered = stage(
        ordered_edits.scan(turn=position()).rows.withColumn("run", run),
        partition_by="run",
    )

    rejected_dfs = [edits.select("request_id").limit(0)]
    for run_index in range(numbered.agg(F.count_distinct("run")).first()[0]):
        run_edits = numbered.filter(F.col("run") == run_index)
        outcomes = stage(
            _replay_edits(
                union_all([_conflict_candidates(current_rows, run_edits), run_edits])
            )
        )
        rejected_dfs.append(outcomes.filter("refused").select("request_id"))
        edited_rows = outcomes.groupBy("row").agg(
            F.max_by("parts", "turn").alias("parts")
        )
        current_rows = current_rows.join(edited_rows, "row", "anti").union(edited_rows)
    return union_all(rejected_dfs)


def _key_parts(*columns: Column) -> Column:
    return F.array(*(part.cast("string") for part in columns)).alias("parts")


def _last_key_part() -> Column:
    return F.element_at("parts", -1).alias("last")


def _conflict_edges(current_rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Return edges between edited rows that could share their last key part with any other row."""
    edited_rows = current_rows.join(edits.select("row").distinct(), "row", "semi")
    candidates = stage(
        union_all([edited_rows, edits])
        .select("row", _last_key_part())
        .dropna()
        .distinct()
    )
    hubs = candidates.groupBy("last").agg(F.min("row").alias("hub"))
    matches = lookup(
        candidates.union(current_rows.select("row", _last_key_part())),
        hubs,
        "last",
        "inner",
    )
    shared_values = matches.filter("row <> hub").select("last", "hub").distinct()
    return stage(
        lookup(candidates, shared_values, "last", "inner").selectExpr(
            "row AS a", "hub AS b"
        )
    )


def _conflict_candidates(current_rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Return, per `group`, the edited rows and any rows they could match on every key part."""
    edited_rows = current_rows.join(edits.select("row", "group").distinct(), "row")
    exploded_parts = F.posexplode(F.reverse("parts")).alias("place", "part")
    group_parts = stage(
        union_all([edited_rows, edits]).select("group", exploded_parts).distinct()
    )
    last_parts = group_parts.filter("place = 0").selectExpr("part AS last", "group")
    candidates = lookup(
        current_rows.select("*", _last_key_part()), last_parts, "last", "inner"
    )
    candidate_parts = candidates.select(*edited_rows.columns, exploded_parts)
    full_matches = (
        lookup(candidate_parts, group_parts, group_parts.columns, "semi")
        .groupBy(edited_rows.columns)
        .count()
        .filter(F.col("count") == F.size("parts"))
    )
    return edited_rows.union(full_matches.drop("count")).distinct()


def _replay_edits(records: DataFrame) -> DataFrame:
    """Replay each group's edits in order. Records with a null `turn` provide the initial state."""

    # Nested so that it is serialized by value and executors need not import this package.
    def replay_group(group: pa.Table) -> pa.Table:
        current_parts, key_counts, outcomes = {}, {}, []
        for record in group.sort_by("turn", null_placement="at_start").to_pylist():
            row_key = record["row"]
            parts = tuple(record["parts"])
            if record["turn"]:
                part_updates = zip(record["is_set"], parts, current_parts[row_key])
                parts = tuple(
                    new if is_set else old for is_set, new, old in part_updates
                )
                key_counts[current_parts[row_key]] -= 1
                is_rejected = None not in parts and key_counts.get(parts, 0) > 0
                parts = current_parts[row_key] if is_rejected else parts
                outcomes.append(record | {"parts": parts, "refused": is_rejected})
            current_parts[row_key], key_counts[parts] = (
                parts,
                key_counts.get(parts, 0) + 1,
            )
        return pa.Table.from_pylist(outcomes, group.schema)

    records = records.select("group", "row", "turn", "request_id", "parts", "is_set")
    records = records.withColumn("refused", F.lit(False))
    return records.groupBy("group").applyInArrow(replay_group, records.schema)
