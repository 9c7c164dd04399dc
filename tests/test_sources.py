"""Tests for file exports, warehouses and the shared staging directory."""

from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from coachlake import Warehouse, open_database
from coachlake.model import TABLES
from coachlake.operators.staging import stage, stage_all, stage_result, staging_scope
from coachlake.session import shared_folder
from coachlake.sources import files
from coachlake.sources.warehouse import Append, Replace
from coachlake.streaming.changelog import ChangeLog
from tests.support import rows, sorted_rows


def ids(df) -> list[int]:
    return [row_id for (row_id,) in sorted_rows(df, "id")]


@pytest.mark.parametrize("kind", ["parquet", "orc", "json", "csv"])
def test_export_formats_round_trip(spark, odd, tmp_path, kind):
    original = open_database(spark, odd)
    text_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    csv_dialect = {"header": True, "escape": '"', "nullValue": r"\N"}
    options = {
        "json": text_options,
        "csv": text_options | whitespace_options | csv_dialect,
    }
    for name in ("progress", "schedule_trainer"):
        original[name].write.save(
            f"{tmp_path}/{name}.{kind}", kind, **options.get(kind, {})
        )
        assert sorted_rows(open_database(spark, tmp_path)[name]) == sorted_rows(
            original[name]
        )


def test_csv_distinguishes_null_from_empty_string_and_rejects_malformed_values(
    spark, tmp_path
):
    header = "client_phone,rating,text_review,photo_review,created_at\n"
    (tmp_path / "review.csv").write_text(header + '+1,4.5,"",\\N,2025-01-02 03:04:05\n')
    expected = ("+1", 4.5, "", None, datetime(2025, 1, 2, 3, 4, 5))
    assert rows(open_database(spark, tmp_path)["review"]) == [expected]
    (tmp_path / "review.csv").write_text(header + "+1,good,a,b,\\N\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        open_database(spark, tmp_path)["review"].collect()


def test_later_sources_override_earlier_ones_and_missing_inputs_raise(
    spark, database, tmp_path
):
    db = open_database(spark, [database(trainer=[(1,)]), {"news": spark.range(3)}])
    assert (db["trainer"].count(), db["news"].count()) == (1, 3)
    with pytest.raises(KeyError, match="no table country"):
        db["country"]
    with pytest.raises(FileNotFoundError):
        open_database(spark, tmp_path / "nowhere")


def test_input_dataframes_are_cast_to_declared_types(spark):
    raw_df = spark.sql(
        "SELECT 1 AS package_id, CAST(9.995 AS decimal(38,18)) AS price_package"
    )
    packages_df = open_database(spark, {"training_package": raw_df})["training_package"]
    assert packages_df.dtypes == [
        ("package_id", "bigint"),
        ("price_package", "decimal(12,2)"),
    ]
    assert rows(packages_df) == [(1, 10)]


def test_create_preserves_existing_tables(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.commit(Replace("news", spark.range(2)))
    warehouse.create({name: TABLES[name].schema for name in ("news", "payment")})
    reopened = Warehouse(spark, target)
    assert reopened["news"].count() == 2
    assert (
        reopened["payment"].isEmpty()
        and reopened["payment"].schema == TABLES["payment"].schema
    )


def test_commit_is_atomic_when_a_write_fails(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.commit(Replace("a", spark.range(1)))
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("disk full")).cast("long").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(Replace("a", spark.range(5)), Replace("b", failing_df))
    reopened = Warehouse(spark, target)
    assert list(reopened) == ["a"] and ids(reopened["a"]) == [0]
    assert len(reopened.superseded()) == 1


def test_reads_are_snapshot_isolated_and_conflicting_commit_is_rejected(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.commit(Append("a", spark.range(2)))
    snapshot = open_database(spark, target)
    concurrent_writer = Warehouse(spark, target)
    warehouse.commit(Append("a", spark.range(2, 3)))
    assert ids(snapshot["a"]) == ids(Warehouse(spark, target, version=1)["a"]) == [0, 1]
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(Append("a", spark.range(9, 10)))


def test_compaction_merges_only_appends_since_last_compaction(spark, target):
    warehouse = Warehouse(spark, target)
    path_history = []
    for i in range(4):
        warehouse.commit(Append("a", spark.range(i, i + 1)))
        warehouse.compact()
        path_history.append(warehouse.paths("a"))
    assert ids(Warehouse(spark, target)["a"]) == [0, 1, 2, 3]
    assert (
        list(map(len, path_history)) == [1, 1, 2, 2]
        and path_history[1][0] == path_history[3][0]
    )


def test_append_rejects_schema_mismatch(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.commit(Append("a", spark.range(2)))
    with pytest.raises(ValueError, match="columns"):
        warehouse.commit(Append("a", spark.range(2).selectExpr("string(id) AS id")))


def test_changelog_upsert_appends_only_changed_rows(spark, target):
    warehouse = Warehouse(spark, target)
    log = ChangeLog("t", "key long, value string", ("key",))
    initial_df = spark.range(100).selectExpr("nullif(id, 0) AS key", "'old' AS value")
    warehouse.commit(log.upsert(warehouse, initial_df))
    changed_df = initial_df.filter("key IS NULL OR key = 1")
    updates_df = changed_df.filter("key IS NULL").withColumn("value", F.lit("new"))
    warehouse.commit(log.upsert(warehouse, updates_df, retired=changed_df))
    expected = [*((n, "old") for n in range(2, 100)), (None, "new")]
    assert sorted_rows(log.current(warehouse)) == expected
    assert rows(log.current(warehouse, among=changed_df.select("key"))) == [
        (None, "new")
    ]
    assert warehouse.last_appended("t").count() == 3


def test_staging_scope_cleans_up_only_its_own_data(spark):
    def staging_dir_exists(df) -> bool:
        return files.is_folder(spark, df.inputFiles()[0].rpartition("/")[0])

    unscoped_df = stage(spark.range(1))
    with staging_scope(spark):
        scoped_dfs = stage_all(spark.range(1), spark.range(2))
        assert all(map(staging_dir_exists, scoped_dfs))
    result_df = stage_result(
        spark, lambda: scoped_dfs.append(stage(spark.range(3))) or scoped_dfs[-1]
    )
    assert (
        staging_dir_exists(unscoped_df)
        and staging_dir_exists(result_df)
        and not any(map(staging_dir_exists, scoped_dfs))
    )


def test_stage_writes_to_shared_dir(spark):
    shared_dir = Path(files.qualify_path(spark, shared_folder(spark)))
    assert all(
        Path(file).is_relative_to(shared_dir)
        for file in stage(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["local[2]", "yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_falls_back_to_local_disk_only_in_local_mode(
    spark, tmp_path, master
):
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    session = mock.Mock(_jvm=spark._jvm, _jsc=spark._jsc, conf=conf)
    session.sparkContext.configure_mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    if master == "local[2]":
        shared_folder(session)
        assert str(tmp_path) in session.sparkContext.setCheckpointDir.call_args.args[0]
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(session)
