"""Determine which statements in a long sequence succeed, without executing them sequentially.

This is a fixed-point iteration. Given an estimate of which events take effect, window functions
compute each row's history, and from that each subject's reference count at every statement. This
evaluates all constraint checks at once, and the results become the next estimate. A statement only
depends on earlier ones, so each iteration corrects at least the earliest wrong decision, and the
converged result is identical to sequential execution.

Iterations only process contested rows, meaning those that can affect the result of a check. Between
iterations, `ripples` propagates each revision downstream, so even long dependency chains converge
quickly. See `holdings` for the definitions of subjects, pins and cells.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlake.functions.columns import any_of
from coachlake.maintenance.holdings import (
    CASCADE_PARENT_CELL,
    CONSTRAINT_CELLS,
    NO_ROW,
    PARENT_CELLS,
    UNIQUE_VALUE_CELLS,
    held_subjects,
    is_cascade_child,
    is_unique_value,
    pin_subject,
    pinned_row,
    build_constraint_checks,
    requested_events,
    stored_events,
    unique_value_subject,
)
from coachlake.maintenance.ripples import (
    find_dependency_groups,
    estimate_downstream_effects,
)
from coachlake.maintenance.touched import select_affected_rows
from coachlake.operators.joins import (
    lookup,
    split_by_bloom_filter,
    sparse_lookup,
    union_all,
)
from coachlake.operators.ordered import (
    next_row,
    forward_fill,
    order_groups,
    previous_row,
    running_sum,
)
from coachlake.operators.staging import stage, stage_all
from coachlake.sources.database import Database

# In priority order: if a row has several violations in one statement, the first is reported.
_VIOLATION_TYPES = [NO_ROW, "duplicate", "no_parent", "blocked"]

# The phases of a statement, in order. Uniqueness is checked after the statement's own rows have
# released their values, so that a row never conflicts with itself.
_ASK, _RELEASE, _ASK_VALUE, _ACQUIRE = range(4)

_log = logging.getLogger(__name__)


def find_violations(db: Database, requests: DataFrame) -> DataFrame:
    """Return the constraint violations (`trouble`) by statement (`turn`) and `row`.

    `requests` must have `turn` and `row` columns and no validation errors. Any violation other than
    `no_row` fails the whole statement.
    """
    request_events, checks = stage_all(
        requested_events(requests), build_constraint_checks(requests)
    )
    checks, subjects = (
        checks.withColumn("phase", F.lit(_ASK)),
        checks.select("subject").distinct(),
    )
    stored = stored_events(select_affected_rows(db, requests))
    affected, initial_counts = stage_all(
        _get_affected_rows(stored, request_events),
        _count_stored_holders(stored, subjects),
    )
    events = stage(
        _get_contested_events(union_all([affected, request_events]), subjects)
    )

    # Checks on subjects that no contested row can hold are evaluated once, outside the iteration.
    contested_subjects = events.select(
        F.explode(F.array("row", CASCADE_PARENT_CELL, *PARENT_CELLS)).alias("subject")
    )
    contested_subjects = stage(contested_subjects.distinct()).withColumn(
        "at_stake", F.lit(True)
    )
    entries = sparse_lookup(
        union_all([initial_counts, checks]), contested_subjects, "subject"
    )
    is_dynamic = F.isnotnull("at_stake") | is_unique_value("subject")
    static_checks = entries.filter(~is_dynamic & F.isnull("change")).drop("change")
    static_checks = lookup(
        static_checks, initial_counts.toDF("subject", "holders"), "subject"
    )
    static_violations = _first_violation_per_row(
        static_checks.withColumn("trouble", _trouble())
    )
    return _iterate_to_fixed_point(
        events, *stage_all(entries.filter(is_dynamic), static_violations)
    )


def with_violations(df: DataFrame, violations: DataFrame) -> DataFrame:
    """Add each row's violation (`trouble`) and a `failed` flag, null unless its statement fails."""
    failed_statements = violations.filter(F.col("trouble") != NO_ROW).selectExpr(
        "turn", "true AS failed"
    )
    candidates, valid = split_by_bloom_filter(df, violations, "turn")
    annotated = lookup(
        lookup(candidates, violations, ["turn", "row"]),
        failed_statements.distinct(),
        "turn",
    )
    return union_all([annotated, valid])


def _iterate_to_fixed_point(
    events: DataFrame, dynamic_entries: DataFrame, static_violations: DataFrame
) -> DataFrame:
    estimate = stage(
        _with_effective_flag(events, static_violations).withColumn(
            "possible", F.col("effective")
        )
    )
    dependency_groups = None
    while True:
        histories = stage(_build_histories(estimate))
        check_results = stage(
            _evaluate_checks(
                union_all([dynamic_entries, _build_holder_entries(histories)])
            )
        )
        violations = stage(
            _first_violation_per_row(union_all([static_violations, check_results]))
        )
        previous_estimate = histories.dropna(subset="effective").withColumnRenamed(
            "effective", "guessed"
        )
        evaluated = stage(_with_effective_flag(previous_estimate, violations))
        revised_count = evaluated.filter("effective <> guessed").count()
        _log.info("a pass revised %d decisions", revised_count)
        if not revised_count:
            return violations

        decisions = evaluated.filter("possible AND turn IS NOT NULL")
        dependency_groups = dependency_groups or find_dependency_groups(
            decisions, check_results
        )
        downstream_effects = stage(
            estimate_downstream_effects(decisions, check_results, dependency_groups)
        )
        next_estimate = sparse_lookup(evaluated, downstream_effects, ["turn", "row"])
        next_estimate = next_estimate.withColumn(
            "effective", F.coalesce("likely", "effective")
        )
        estimate = stage(next_estimate.select(estimate.columns))


def _with_effective_flag(events: DataFrame, violations: DataFrame) -> DataFrame:
    effective = F.expr("trouble IS NULL AND failed IS NULL AS effective")
    return with_violations(events, violations).select(*events.columns, effective)


def _count_stored_holders(stored: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return initial reference counts, as `change`, for these subjects and all unique values."""
    references = stored.select(F.explode(held_subjects()).alias("subject")).dropna()
    counts = references.groupBy("subject").agg(F.count("*").alias("change"))
    flagged_counts = counts.join(
        subjects.withColumn("asked", F.lit(True)), "subject", "left"
    )
    return flagged_counts.filter(F.col("asked") | is_unique_value("subject")).drop(
        "asked"
    )


def _get_affected_rows(stored: DataFrame, request_events: DataFrame) -> DataFrame:
    """Return the stored rows that a request targets or that a cascading delete may remove."""
    targeted = sparse_lookup(
        stored, request_events.select("row").distinct(), "row", "semi"
    )
    delete_targets = (
        request_events.filter("verb = 'delete'")
        .select(pin_subject("row").alias(CASCADE_PARENT_CELL))
        .distinct()
    )
    return targeted.unionByName(
        sparse_lookup(stored, delete_targets, CASCADE_PARENT_CELL, "semi")
    ).distinct()


def _get_contested_events(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return events for rows that can affect reference counts of `subjects` or unique values."""
    existence_subject = F.expr("if(turn IS NOT NULL AND verb <> 'update', row, NULL)")
    references = events.select(
        "row",
        F.explode(F.array(existence_subject, CASCADE_PARENT_CELL, *PARENT_CELLS)).alias(
            "subject"
        ),
    )

    def find_referencing_rows(target_subjects: DataFrame) -> DataFrame:
        return (
            sparse_lookup(references.dropna(), target_subjects, "subject", "semi")
            .select("row")
            .distinct()
        )

    direct_rows = stage(find_referencing_rows(subjects))
    blocking_rows = find_referencing_rows(
        direct_rows.filter(is_cascade_child()).select(
            pin_subject("row").alias("subject")
        )
    )
    unique_value_rows = events.filter(
        any_of(map(F.isnotnull, UNIQUE_VALUE_CELLS))
    ).select("row")
    contested_rows = stage(
        union_all([direct_rows, blocking_rows, unique_value_rows]).distinct()
    )
    return sparse_lookup(events, contested_rows, "row", "semi")


def _build_histories(events: DataFrame) -> DataFrame:
    """Build each row's state history. Cascade children go last, as they depend on other rows."""
    non_cascade_states = stage(_with_row_states(events.filter(~is_cascade_child())))
    cascade_child_events = events.filter(is_cascade_child())
    pin_deltas = (
        _build_holder_entries(non_cascade_states)
        .select(pinned_row("subject").alias("row"), "turn", "change")
        .filter(is_cascade_child())
        .groupBy("row", "turn")
        .agg(F.sum("change").alias("pins"))
    )
    parent_deletes = (
        events.filter("effective AND verb = 'delete'")
        .groupBy(pin_subject("row").alias(CASCADE_PARENT_CELL))
        .agg(F.min("turn").alias("turn"), F.lit("cascade").alias("verb"))
    )
    cascade_deletes = lookup(
        cascade_child_events.select("row", CASCADE_PARENT_CELL).distinct(),
        parent_deletes,
        CASCADE_PARENT_CELL,
        "inner",
    )
    return non_cascade_states.unionByName(
        _with_row_states(union_all([cascade_child_events, pin_deltas, cascade_deletes]))
    )


def _with_row_states(events: DataFrame) -> DataFrame:
    """Add the row's state after each event (`alive`, `now_*`, `held`) and its expiry (`until`).

    `taken` and `given_up` are the subjects that the event acquires and releases if it takes effect.
    """
    current_cells = {
        f"now_{cell}": forward_fill(F.expr(f"if(effective, {cell}, NULL)"))
        for cell in CONSTRAINT_CELLS
    }
    row_exists = F.expr("""CASE WHEN effective AND verb <> 'update' THEN verb = 'insert'
                WHEN verb = 'cascade' AND anchor = now_anchor THEN false END""")
    current_subjects = F.when(
        F.col("alive"), held_subjects(lambda cell: F.col(f"now_{cell}"), "now_pins")
    )
    states = (
        order_groups(events, ["row"], ["turn", CASCADE_PARENT_CELL])
        .scan(**current_cells, now_pins=running_sum("pins"), until=next_row("turn"))
        .scan(alive=forward_fill(row_exists))
        .scan(before=previous_row(current_subjects.alias("held")))
        .rows
    )
    old_subjects = F.coalesce("before.held", F.array())
    new_subjects = F.when(
        _would_exist(), held_subjects(_proposed_value, "now_pins")
    ).otherwise(F.array())
    changes = {
        "taken": F.array_except(new_subjects, old_subjects),
        "given_up": F.array_except(old_subjects, new_subjects),
    }
    return states.withColumns({"held": current_subjects, **changes}).drop("before")


def _proposed_value(cell: str) -> Column:
    return F.coalesce(cell, f"now_{cell}")


def _would_exist() -> Column:
    return F.expr("verb = 'insert' OR verb = 'update' AND alive")


def _build_holder_entries(histories: DataFrame) -> DataFrame:
    """Unpivot row histories into reference count deltas (`change`) and uniqueness checks."""
    return (
        histories.withColumn(
            "wanted",
            F.when(_would_exist(), F.array(unique_value_subject(_proposed_value))),
        )
        .selectExpr(
            "row",
            f"""stack(3, held, turn, {_ACQUIRE}, 1L, NULL,
                         held, until.turn, {_RELEASE}, -1L, NULL,
                         wanted, turn, {_ASK_VALUE}, NULL, 'duplicate')
                AS (subject, turn, phase, change, if_held)""",
        )
        .withColumn("subject", F.explode("subject"))
        .dropna(subset=["subject", "turn"])
    )


def _evaluate_checks(entries: DataFrame) -> DataFrame:
    """Compute running reference counts (`holders`) and each check's violation (`trouble`)."""
    is_duplicate_in_statement = F.expr(
        "if_held <=> 'duplicate' AND before <=> (turn, phase)"
    )
    return (
        order_groups(entries, ["subject"], ["turn", "phase", "row", "request_id"])
        .scan(holders=running_sum("change"), before=previous_row("turn", "phase"))
        .rows.filter("change IS NULL")
        .withColumn("holders", F.col("holders") + is_duplicate_in_statement.cast("int"))
        .select("turn", "row", "subject", "holders", "if_held", "if_free")
        .withColumn("trouble", _trouble())
    )


def _trouble() -> Column:
    return F.expr("if(holders > 0, if_held, if_free)")


def _first_violation_per_row(check_results: DataFrame) -> DataFrame:
    first_violation = F.min_by(
        "trouble", F.array_position(F.lit(_VIOLATION_TYPES), F.col("trouble"))
    )
    return (
        check_results.dropna(subset="trouble")
        .groupBy("turn", "row")
        .agg(first_violation.alias("trouble"))
    )
