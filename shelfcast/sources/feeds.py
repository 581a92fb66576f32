"""The retail chain's five input feeds: their files, declared schemas and normalisation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shelfcast.functions.dates import parse_date

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()


@dataclass(frozen=True)
class Feed:
    """A CSV input feed. Its schema is declared rather than inferred, so types can't drift between daily loads."""

    name: str
    file_name: str
    staging_table: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def is_dated(self) -> bool:
        return "date" in self.columns

    def path_in(self, input_dir: str) -> str:
        """Return the feed's path in `input_dir`, which may be a CSV file or a directory of CSV files."""
        return f"{input_dir}/{self.file_name}"

    def normalise(self, df: DataFrame) -> DataFrame:
        """Parse dates, convert empty strings to null and fill missing promotion counts with 0.

        No rows are dropped, and columns outside the feed's schema pass through unchanged.
        """
        cleaned = {
            field.name: nullif(field.name, lit(""))
            for field in self.schema
            if field.dataType == TEXT
        }
        if self.is_dated:
            cleaned["date"] = parse_date(col("date"))
        if "onpromotion" in self.columns:
            cleaned["onpromotion"] = coalesce("onpromotion", lit(0))
        return df.withColumns(cleaned)


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# File names, staging table names and schemas of the feeds.
SALES = Feed(
    "daily_sales",
    "train.csv",
    "train_staging",
    _schema(
        id=BIGINT,
        date=TEXT,
        store_nbr=BIGINT,
        family=TEXT,
        sales=DOUBLE,
        onpromotion=INT,
    ),
)
TRANSACTIONS = Feed(
    "daily_transactions",
    "transactions.csv",
    "transactions_staging",
    _schema(date=TEXT, store_nbr=BIGINT, transactions=INT),
)
STORES = Feed(
    "stores",
    "stores.csv",
    "stores_staging",
    _schema(store_nbr=BIGINT, city=TEXT, state=TEXT, type=TEXT, cluster=INT),
)
OIL = Feed(
    "oil_prices",
    "oil.csv",
    "oil_staging",
    _schema(date=TEXT, dcoilwtico=DOUBLE),
)
HOLIDAYS = Feed(
    "holidays_events",
    "holidays_events.csv",
    "holidays_events_staging",
    _schema(
        date=TEXT,
        type=TEXT,
        locale=TEXT,
        locale_name=TEXT,
        description=TEXT,
        transferred=TEXT,
    ),
)
ALL_FEEDS = (SALES, TRANSACTIONS, STORES, OIL, HOLIDAYS)
STAGING_TABLES = tuple(feed.staging_table for feed in ALL_FEEDS)


class Feeds(NamedTuple):
    """Normalised DataFrames for all five feeds."""

    sales: DataFrame
    transactions: DataFrame
    stores: DataFrame
    oil: DataFrame
    holidays: DataFrame

    @classmethod
    def load(cls, reader: Callable[[Feed], DataFrame]) -> Feeds:
        """Load all feeds by calling `reader` on each."""
        return cls(*(reader(feed) for feed in ALL_FEEDS))
