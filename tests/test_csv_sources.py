"""Tests for reading bulk CSV files and small CSV deliveries. The malformed data is synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from shelfcast.sources.archive import (
    DELIVERY_TABLE,
    read_deliveries,
    read_raw_feed,
    write_tables,
)
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.deliveries import (
    check_headers,
    data_lines,
    read_landing_folder,
    rejected_files,
    scan_deliveries,
)
from shelfcast.sources.feeds import ALL_FEEDS, SALES, TRANSACTIONS
from shelfcast.sources.table_store import row_count
from tests.comparison import assert_rows
from tests.samples import SALES_HEADER, edge_case_tables, write_csv_file


@pytest.mark.parametrize("feed", ALL_FEEDS, ids=lambda feed: feed.name)
def test_csv_round_trip_preserves_values(spark, awkward_archive, tmp_path, feed):
    raw_df = read_raw_feed(spark, awkward_archive, feed)
    write_csv(raw_df, str(tmp_path))
    assert_rows(
        feed.normalise(read_csv(spark, feed, str(tmp_path))), feed.normalise(raw_df)
    )


def test_malformed_number_nulls_only_its_own_field(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "sales.csv",
        SALES.columns,
        [(1, "soon", "#ERR", 'A "x", B', "12,5", True)],
    )
    assert_rows(
        read_csv(spark, SALES, path), [(1, "soon", None, 'A "x", B', None, None)]
    )


def test_reordered_header_raises_unless_header_check_is_disabled(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "receipts.csv",
        ["date", "transactions", "store_nbr"],
        [("2024-01-01", 500, 1)],
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, TRANSACTIONS, path).collect()
    assert (
        read_csv(spark, TRANSACTIONS, path, check_header=False).first().store_nbr == 500
    )


def test_delivery_parsing_matches_bulk_reader(spark, tmp_path):
    for _, feed, name, _, content in edge_case_tables()["csv_files"]:
        if feed == SALES.name:
            (tmp_path / name).write_bytes(content.encode())
    parsed_df = scan_deliveries(
        read_landing_folder(spark, str(tmp_path)), SALES, check_header=False
    )
    assert_rows(
        parsed_df.select(SALES.columns),
        read_csv(spark, SALES, str(tmp_path), check_header=False),
    )


@pytest.mark.parametrize(("split_bytes", "part_lines"), [("1m", 1), ("200", 3)])
def test_chunked_read_matches_whole_file_read(
    spark, tmp_path, configure, split_bytes, part_lines
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    contents = {
        name: content for _, _, name, _, content in edge_case_tables()["csv_files"]
    }
    sales_lines = [
        f"{row_id},2024-01-01,1,TEA,1.0,0" if row_id % 7 else "" for row_id in range(60)
    ]
    contents["daily_sales_90.csv"] = "\r\n".join(
        ["", " ", "", "", SALES_HEADER, *sales_lines]
    )
    for name, content in contents.items():
        (landing_dir / name).write_bytes(content.encode())
    whole_files = read_landing_folder(spark, str(landing_dir))
    transforms = (
        data_lines,
        check_headers,
        lambda files: rejected_files(files, SALES).drop("content"),
    )
    expected = [transform(whole_files).collect() for transform in transforms]

    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    chunks = read_landing_folder(
        spark, str(landing_dir), whole_bytes=0, part_lines=part_lines
    )
    write_tables(spark, str(tmp_path), {DELIVERY_TABLE: chunks})
    archived_df = read_deliveries(spark, str(tmp_path))
    assert archived_df.filter("file_id = 90").count() > 20
    for transform, rows in zip(transforms, expected, strict=True):
        assert_rows(transform(archived_df), rows)


def test_feed_and_file_id_are_derived_from_file_name(spark, tmp_path):
    for name in ("daily_sales_12.csv", "stores.csv", "notes.txt"):
        (tmp_path / name).write_text(SALES_HEADER)
    files = {
        row.file_name: row
        for row in read_landing_folder(spark, str(tmp_path)).collect()
    }
    assert {name: row.feed for name, row in files.items()} == {
        "daily_sales_12.csv": "daily_sales",
        "stores.csv": "stores",
        "notes.txt": "",
    }
    assert files["daily_sales_12.csv"].file_id == 12
    assert len({row.file_id for row in files.values()}) == 3


def test_header_check_rejects_entire_files(spark, awkward_archive):
    deliveries = read_deliveries(spark, awkward_archive)
    rejected = dict(
        rejected_files(deliveries, SALES).select("file_id", "status").collect()
    )
    assert rejected == {
        6: "reordered",
        7: "mismatch",
        9: "empty",
        10: "empty",
        11: "mismatch",
    }
    assert {row.file_id for row in scan_deliveries(deliveries, SALES).collect()} == {
        1,
        2,
        3,
        4,
        5,
        12,
    }


def test_compressed_write_limits_rows_per_file_and_preserves_data(
    spark, awkward_archive, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.csv_files._COMPRESSED_FILE_ROWS", 200)
    raw_df = read_raw_feed(spark, awkward_archive, SALES)
    write_csv(raw_df, str(tmp_path), compressed=True)
    assert len(list(tmp_path.glob("*.csv.gz"))) >= raw_df.count() / 200 > 1
    assert_rows(
        SALES.normalise(read_csv(spark, SALES, str(tmp_path))), SALES.normalise(raw_df)
    )
