"""Tests for the Parquet and SQL database table stores."""

from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from shelfcast.sources.table_store import row_count
from shelfcast.sources.warehouse import Warehouse
from tests.comparison import assert_rows
from tests.inspection import Interrupted, crash_after
from tests.samples import day

SCHEMA = "store_nbr bigint, note string, date date"
ROWS = [
    (1, " a'é ", day(0)),
    (1, " a'é ", day(0)),
    (2**40, None, day(40)),
    (None, None, None),
]


def test_recover_completes_overwrite_interrupted_after_staging(spark, warehouse, frame):
    warehouse.replace("things", frame(ROWS, SCHEMA), ["date"])
    spark.sql(
        f"ALTER TABLE {warehouse.full_name('things')} SET TBLPROPERTIES ('team' = 'planning')"
    )
    with crash_after(Warehouse, "_rename"), pytest.raises(Interrupted):
        warehouse.overwrite("things", frame(ROWS[2:], SCHEMA))
    assert_rows(warehouse.read("things"), ROWS)
    warehouse.recover("things")
    assert_rows(warehouse.read("things"), ROWS[2:])
    assert warehouse.partition_columns("things") == ["date"]
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {warehouse.full_name('things')} ('team')")
        .first()
        .value
        == "planning"
    )


def test_drop_removes_table_files(warehouse, frame, tmp_path):
    warehouse.append("things", frame(ROWS, SCHEMA), ["date"])
    assert list(tmp_path.rglob("*.parquet"))
    warehouse.drop("things")
    assert not list(tmp_path.rglob("*.parquet"))


def test_failed_replace_does_not_leave_empty_table(warehouse, spark):
    with pytest.raises(PySparkException):
        warehouse.replace(
            "things",
            spark.range(3).select(raise_error("broken").cast("int").alias("number")),
        )
    assert not warehouse.exists("things")


def test_overwrite_removes_stale_partitions_in_dynamic_mode(
    warehouse, frame, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse.overwrite("things", frame(ROWS, SCHEMA), ["date"])
    warehouse.overwrite("things", frame(ROWS[:1], SCHEMA))
    assert_rows(warehouse.read("things"), ROWS[:1])


def replace_first_store(warehouse, frame):
    updates_df = frame([(1, "new", None)], SCHEMA)
    warehouse.replace_matching(
        "things", updates_df.select("store_nbr"), updates_df, [str(day(0)), None]
    )


def test_replace_matching_rewrites_only_specified_partitions(warehouse, frame):
    warehouse.append("things", frame(ROWS, SCHEMA), ["date"])
    files_before = set(warehouse.read("things").inputFiles())
    replace_first_store(warehouse, frame)
    assert_rows(warehouse.read("things"), [(1, "new", None), *ROWS[2:]])
    [unchanged_file] = files_before & set(warehouse.read("things").inputFiles())
    assert f"date={day(40)}" in unchanged_file


@pytest.mark.parametrize(
    ("step", "survivors"),
    [("append", ROWS), ("drop_partitions", [(1, "new", None), *ROWS[2:]])],
)
def test_recover_rolls_back_or_completes_interrupted_upsert(
    warehouse, frame, step, survivors
):
    warehouse.append("things", frame(ROWS, SCHEMA), ["date"])
    with crash_after(Warehouse, step), pytest.raises(Interrupted):
        replace_first_store(warehouse, frame)
    warehouse.recover("things")
    assert_rows(warehouse.read("things"), survivors)


@pytest.mark.parametrize(("large_file_rows", "is_shuffled"), [(1, False), (100, True)])
def test_retained_rows_are_shuffled_only_to_compact_small_files(
    warehouse, frame, large_file_rows, is_shuffled
):
    warehouse.replace("things", frame(ROWS, SCHEMA), ["date"])
    dates = [str(day(0)), None]
    new_rows = [(7, "new", day(0))]
    retained_df = warehouse.read_partitions("things", dates).dropna()
    with (
        patch("shelfcast.sources.warehouse._LARGE_FILE_ROWS", large_file_rows),
        patch.object(warehouse, "append", wraps=warehouse.append) as append_spy,
    ):
        warehouse.replace_partitions(
            "things", frame(new_rows, SCHEMA), dates, retained_df
        )
    assert append_spy.call_args.kwargs == {"gathered": not is_shuffled}
    assert_rows(warehouse.read("things"), ROWS[:3] + new_rows)
