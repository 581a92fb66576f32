"""Reports on the deliveries archived in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.archive import read_deliveries
from shelfcast.sources.deliveries import check_headers, scan_deliveries
from shelfcast.sources.feeds import SALES


def scan_csv_explicit_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the delivered sales files with the declared schema, without header validation."""
    sales = scan_deliveries(read_deliveries(spark, data_dir), SALES, check_header=False)
    return sales.select("file_id", *SALES.columns)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header against its feed's columns."""
    return check_headers(read_deliveries(spark, data_dir))
