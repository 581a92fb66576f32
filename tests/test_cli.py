"""Tests for the command-line interface."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import shelfcast
from shelfcast.cli import parse_arguments, run_command
from shelfcast.features.queries import oil_gap_fill
from shelfcast.sources.feeds import SALES
from tests.comparison import assert_rows
from tests.samples import NOON, edge_case_tables, write_csv_file, write_feeds

QUICK_FIT = ["--trees", "2", "--max-depth", "2", "--run-time", "2024-04-01T12:00"]


@pytest.fixture
def input_dir(tmp_path):
    return write_feeds(tmp_path / "input", edge_case_tables())


@pytest.fixture
def landing(tmp_path):
    write_csv_file(
        tmp_path / "landing" / "daily_sales_1.csv",
        SALES.columns,
        [(5000, "2024-06-01", 1, "TEA", 3.0, 0)],
    )
    return tmp_path / "landing"


@pytest.fixture
def run(spark):
    return lambda *args: run_command(spark, parse_arguments([str(arg) for arg in args]))


def test_run_time_defaults_to_utc():
    for text in ("2024-04-01T12:00", "2024-04-01T07:00-05:00", "20240401_120000"):
        assert (
            parse_arguments(
                ["train", "--warehouse", "anywhere", "--run-time", text]
            ).run_time
            == NOON
        )


def test_rejects_unknown_report(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["report", "read_feed", "--archive", "anywhere"])
    assert "promotion_lift" in capsys.readouterr().err


def test_reports_read_from_archive(
    spark, run, warehouse, input_dir, landing, awkward_archive, tmp_path
):
    def run_report(name):
        run(
            "report",
            name,
            "--archive",
            tmp_path / "archive",
            "--output",
            tmp_path / name,
        )
        return spark.read.parquet(str(tmp_path / name))

    source_args = (
        "--input",
        input_dir,
        "--landing",
        landing,
        "--warehouse",
        warehouse.location,
    )
    run("archive", *source_args, "--archive", tmp_path / "archive")
    assert_rows(run_report("oil_gap_fill"), oil_gap_fill(spark, awkward_archive))
    assert_rows(run_report("csv_header_check"), [(1, SALES.name, "ok", 6, 1)])
    assert run_report("run_history_integrity").isEmpty()


@pytest.mark.slow
def test_tables_persist_across_processes(input_dir, tmp_path):
    def run_process(*args):
        command = [sys.executable, "-m", "shelfcast", *args, "--warehouse", "tables"]
        environment = os.environ | {
            "PYTHONPATH": str(Path(shelfcast.__file__).parents[1])
        }
        subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
        return {path.name for path in (tmp_path / "tables").iterdir()}

    assert SALES.staging_table in run_process("ingest", "--input", input_dir)
    assert run_process("cleanup") == set()
