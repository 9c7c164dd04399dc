"""Tests for physical plan properties that matter at scale but do not show in small results."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from coachlake.catalog import jobs
from coachlake.quality.stored import refuse
from coachlake.session import parallelism, shared_folder
from tests.support import assert_matches_definition, make_request, rows, settings

JOBS = {name: job for name, job in jobs().items() if name != "score_cancellations"}
WRITE_JOBS = [
    name for name, job in JOBS.items() if "target" in inspect.signature(job).parameters
]
FORBIDDEN_OPERATORS = "Cartesian|NestedLoopJoin|BatchEvalPython"
# Disable adaptive query execution so that plans show reused exchanges before they run.
STATIC_PLANS = {"spark.sql.adaptive.enabled": "false"}


def plan_of(frame, mode: str = "formatted") -> str:
    execution = frame._jdf.queryExecution()
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(execution, mode)


def count_column_scans(frame, column: str) -> int:
    """Count the Parquet scans in the plan that read only the given column."""
    return len(
        re.findall(rf"FileScan parquet \[{column}#\w+\]", plan_of(frame, "simple"))
    )


@contextmanager
def written_frames():
    """Capture every DataFrame staged or written as Parquet within the context."""
    dfs, original_write = [], DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        yield dfs


def test_read_jobs_handle_empty_tables_and_avoid_forbidden_operators(spark, database):
    source = database(bulk_load=[])
    names = [name for name in JOBS if name not in WRITE_JOBS]
    with written_frames() as dfs, ThreadPoolExecutor(6) as pool:
        results = dict(
            zip(names, pool.map(lambda name: JOBS[name](spark, source), names))
        )
        row_counts = dict(
            zip(names, pool.map(lambda df: len(df.collect()), results.values()))
        )
    assert {name: count for name, count in row_counts.items() if count} == {
        "discount_impact": 1
    }
    assert not any(
        re.search(FORBIDDEN_OPERATORS, plan_of(df)) for df in [*dfs, *results.values()]
    )


def test_write_jobs_avoid_forbidden_operators_and_clean_up_scratch_dirs(
    spark, database
):
    source = database()
    shared_dir = Path(shared_folder(spark))
    dirs_before = set(shared_dir.glob("scratch-*"))
    with written_frames() as dfs, ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda name: JOBS[name](spark, source).collect(), WRITE_JOBS))
        assert not any(
            re.search(FORBIDDEN_OPERATORS, plan) for plan in pool.map(plan_of, dfs)
        )
    assert set(shared_dir.glob("scratch-*")) == dirs_before


def test_delete_jobs_join_requested_keys_before_aggregating(
    spark, business, as_if_large
):
    def walk_plan(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from walk_plan(plan.children().apply(i))

    def find_unjoined_files(plan) -> list[str]:
        if plan.nodeName() == "LogicalRelation":
            return list(plan.relation().inputFiles())
        child_indices = (
            [] if plan.nodeName() == "Join" else range(plan.children().size())
        )
        return [
            file
            for i in child_indices
            for file in find_unjoined_files(plan.children().apply(i))
        ]

    with written_frames() as dfs:
        dfs.append(JOBS["delete_blockers"](spark, business))
        JOBS["delete_slots_cascade"](spark, business)
    plans = [df._jdf.queryExecution().optimizedPlan() for df in dfs]
    aggregates = [
        node
        for plan in plans
        for node in walk_plan(plan)
        if node.nodeName() == "Aggregate"
    ]
    unjoined_tables = {
        Path(file).stem for node in aggregates for file in find_unjoined_files(node)
    }
    assert len(aggregates) > 6 and unjoined_tables == {"write_request"}


def test_append_scans_requests_once_and_stages_payloads_once(spark, business):
    with written_frames() as dfs:
        JOBS["validated_append"](spark, business)
    assert sum(plan_of(df).count("write_request.parquet") for df in dfs) == 1
    assert sum("fields" in df.columns for df in dfs) == 1


def test_filters_and_projections_are_pushed_down(spark, business):
    plan = plan_of(JOBS["revenue_by_country"](spark, business))
    assert re.search(r"PushedFilters: .*EqualTo\(status,Completed\)", plan)
    assert "ReadSchema: struct<phone:string,country_name:string>" in plan


def test_joins_respect_broadcast_threshold(spark, business, as_if_large):
    for name in ("revenue_by_country", "session_type_summary", "best_valid_discount"):
        assert "BroadcastExchange" not in plan_of(JOBS[name](spark, business))


def test_payment_history_shuffles_and_sorts_rows_once(spark, business, either_path):
    plan = plan_of(JOBS["payment_history"](spark, business), "simple")
    # Payment rows are on the left of each join; the right adds boundaries and carry-over values.
    main_branch = plan.partition("FileScan")[0]
    assert (main_branch.count("Exchange"), main_branch.count("Sort")) == (1, 1)


def test_top_n_applies_partial_limit_before_shuffle(spark, business):
    assert "row_number(), 10, Partial" in plan_of(
        JOBS["top_clients_by_country"](spark, business)
    )


def test_populate_database_does_not_auto_broadcast_tables(spark, database):
    source = database(trainer=[(1,), (2,)], discount=[(1,)])
    conf_before = spark.conf.getAll
    with written_frames() as dfs:
        inventory_df = JOBS["populate_database"](spark, source)
    plans = "".join(map(plan_of, [*dfs, inventory_df]))
    broadcast_columns = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", plans
    )
    assert set(broadcast_columns) == {"_bucket"}
    assert ("client_profile", 200, 0, 0) in rows(inventory_df)
    assert inventory_df.sparkSession is spark and spark.conf.getAll == conf_before


def test_foreign_key_check_sorts_only_key_counts_without_coalescing(spark, database):
    source = database(
        trainer=[(1,)],
        news=[(1, 1), (2, 7), (3, 7)],
        write_request=[make_request(1, "insert", "news", trainer_id=7)] * 2,
    )
    violations_df = JOBS["check_foreign_keys"](spark, source)
    assert violations_df.collect() == [("news", "trainer_id", "7", 2, 1)]
    assert violations_df.rdd.getNumPartitions() >= parallelism(spark)
    sort_inputs = re.findall(r"\) Sort\b.*\nInput .*?: (.*)", plan_of(violations_df))
    assert any("news_stored" in columns for columns in sort_inputs)
    assert not any("table_name" in columns for columns in sort_inputs)


def test_audit_counts_keys_without_coalescing_partitions(spark, database):
    source = database(trainer=[(n % 200,) for n in range(400)])
    violations_df = JOBS["audit_constraints"](spark, source).withColumn(
        "task", F.spark_partition_id()
    )
    violations = violations_df.collect()
    assert sorted(row[:4] for row in violations) == sorted(
        ("trainer", "primary_key", str(n), 2) for n in range(200)
    )
    assert len({row.task for row in violations}) == parallelism(spark)


def test_audit_scans_keys_once_for_duplicate_and_foreign_key_checks(spark, database):
    with settings(spark, STATIC_PLANS):
        assert (
            count_column_scans(JOBS["audit_constraints"](spark, database()), "phone")
            == 1
        )


def test_populate_database_scans_client_keys_once_per_batch_group(spark, database):
    source = database(trainer=[(1,)], discount=[(1,)])
    patcher = mock.patch("coachlake.maintenance.batches.refuse", wraps=refuse)
    with settings(spark, STATIC_PLANS), patcher as spy:
        JOBS["populate_database"](spark, source)
    assert [count_column_scans(*call.args, "phone") for call in spy.call_args_list] == [
        0,
        1,
        1,
        1,
        1,
        1,
    ]


def test_generate_payments_joins_packages_to_clients_once(spark, database):
    source = database(
        client_profile=[("a",), ("a",), (None,)],
        training_package=[(1, "a"), (2, None), (3, "unknown")],
        discount=[(7,)],
    )
    with written_frames() as dfs:
        payments_df = JOBS["generate_payments"](spark, source)
    assert rows(payments_df, "client_phone", "package_id", "discount_id") == [
        ("a", 1, 7)
    ]
    semi_join_columns = [set(df.columns) for df in dfs if "LeftSemi" in plan_of(df)]
    assert semi_join_columns == [{"package_id", "client_phone"}]


def test_archive_history_prunes_partitions_by_state(spark, business):
    conf_before = spark.conf.getAll
    with written_frames() as dfs:
        states_df = JOBS["archive_history"](spark, business)
    plans = "".join(map(plan_of, dfs))
    assert re.search(r"PushedFilters: .*LessThan\(day,2025-01-01\)", plans)
    assert not re.search(r"PushedFilters: .*\((state|old)\b", plans)
    scanned_states = re.findall(r"PartitionFilters: .*, \(state#\d+ = (\w+)\)", plans)
    assert sorted(scanned_states) == ["archived"] * 5 + ["held"] * 2
    assert states_df.sparkSession is spark and spark.conf.getAll == conf_before


def test_client_timeline_rescans_only_hot_keys(spark, database, as_if_large):
    phones = ["busy"] * 30 + ["calm", "unknown", None]
    source = database(
        client_profile=[("busy",), ("calm",), ("calm",), ("idle",), (None,)],
        schedule_trainer=[(1, 1, "2025-01-01", "2025-01-01 09:00:00")] * 2,
        schedule_client=[(n, n % 3 or None, phone) for n, phone in enumerate(phones)],
        training_session=[
            (1, 1, 1),
            (1, 1, 1),
            (2, 30, None),
            (3, None, 1),
            (None, 2, 9),
        ],
        payment=[(7, phone) for phone in phones],
        review=[("busy",), ("calm",)],
    )
    with written_frames() as dfs:
        timelines_df = JOBS["client_timeline"](spark, source)
    assert_matches_definition(timelines_df, "client_timeline", source)
    staged_df, exported_df = dfs
    assert staged_df.columns == ["client_phone", "kind", "record_id", "event_at"]
    assert re.search(
        r"PushedFilters: .*EqualTo\(client_phone,busy\)", plan_of(exported_df)
    )
