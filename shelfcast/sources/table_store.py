"""Table storage interface and helpers for the daily pipeline stages."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import materialize, run_concurrently, small_frame


class TableStore(Protocol):
    """Storage for named tables, backed by Parquet (`Warehouse`) or a SQL database (`Database`).

    `partition_by` sets the partition columns when a table is created; a database manages its own layout.
    """

    spark: SparkSession

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create or replace the table from `rows`. If evaluating `rows` fails, the table is left unchanged."""

    def overwrite(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite all rows, preserving the table definition, or create the table if it doesn't exist.

        If evaluating `rows` fails, the existing rows are kept.
        """

    def declare(
        self,
        table: str,
        schema: str,
        primary_key: str | None = None,
        as_json: Sequence[str] = (),
    ) -> None:
        """Create the table if it doesn't exist, with a primary key and JSON columns where the store supports them."""

    def append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `rows`, creating the table if it doesn't exist."""

    def drop(self, table: str) -> None:
        """Drop the table and its data, if it exists."""


def append_new(
    store: TableStore, table: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Idempotently append the rows whose keys aren't already in the table, and return them."""
    if store.exists(table):
        rows = materialize(
            rows.join(store.read(table), list(keys), "left_anti").select(rows.columns)
        )
    store.append(table, rows)
    return rows


def read_or_empty(store: TableStore, table: str, schema: str) -> DataFrame:
    """Read the table, or return an empty DataFrame with `schema` if it doesn't exist."""
    return (
        store.read(table)
        if store.exists(table)
        else small_frame(store.spark, [], schema)
    )


def row_count(store: TableStore, table: str) -> int:
    """Return the table's row count, or 0 if it doesn't exist."""
    return store.read(table).count() if store.exists(table) else 0


class TableState(NamedTuple):
    """A table's existence and row count."""

    table_name: str
    present: bool
    row_count: int


TABLE_STATE_SCHEMA = "table_name string, present boolean, row_count bigint"


def inventory(store: TableStore, tables: Iterable[str]) -> list[TableState]:
    """Return the current state of each table."""

    def get_table_state(table: str) -> TableState:
        return TableState(table, store.exists(table), row_count(store, table))

    return run_concurrently(store.spark, get_table_state, tables)
