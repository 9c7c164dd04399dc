"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from coachlake import Warehouse
from coachlake.catalog import jobs
from coachlake.cli import main
from tests.support import rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in jobs() if f"| `{name}`" not in readme] == []


def test_prints_or_saves_result(spark, database, tmp_path, capsys):
    source = database(training_package=[(1, "a", 4, "100", "2026-03-01")])
    main(["package_balances", "--source", source])
    assert "100.00" in capsys.readouterr().out
    output_path = str(tmp_path / "saved")
    main(
        [
            "package_balances",
            "--source",
            source,
            "--today",
            "2026-06-01",
            "--output",
            output_path,
        ]
    )
    assert rows(spark.read.parquet(output_path), "expired") == [(True,)]


def test_write_job_requires_target(spark, database, target):
    source = database(payment=[(1, "a", None, None, "2026-01-01")])
    with pytest.raises(SystemExit):
        main(["stream_payment_cadence", "--source", source])
    main(
        [
            "stream_payment_cadence",
            "--source",
            source,
            "--target",
            target,
            "--max-files",
            "1",
        ]
    )
    assert Warehouse(spark, target)["payment_cadence"].count() == 1
