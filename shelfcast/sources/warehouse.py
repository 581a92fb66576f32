"""Managed Parquet tables in one database of the session's catalog."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name

from shelfcast.functions.predicates import is_in_values
from shelfcast.functions.text import sql_literal
from shelfcast.operators.joins import join_null_safe
from shelfcast.session import scratch_folder, small_frame, small_splits

_REPLACES_PROPERTY = "shelfcast.replaces"
_COMPACTED_PROPERTY = "shelfcast.gathered"
_LARGE_FILE_ROWS = 10_000


def _pending(table: str) -> str:
    return f"{table}_pending"


def _complete(table: str) -> str:
    return f"{table}_complete"


def distinct_dates(rows: DataFrame, column: str = "date") -> list[str | None]:
    """Collect the distinct values of a date column as strings. The result has at most one entry per day."""
    return [
        row[0]
        for row in rows.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    ]


class Warehouse:
    """A `TableStore` backed by Parquet tables under `location`, with support for partial updates.

    Table definitions are stored in the session's catalog, so they persist across processes if the
    catalog is a metastore. Each table supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = (
            location.rstrip("/")
            if urlparse(location).scheme
            else os.path.abspath(location)
        )
        self.database = (
            database
            or f"shelfcast_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {sql_literal(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def read(self, table: str) -> DataFrame:
        # Streaming queries write through their own sessions, so this session's cached file listing may be stale.
        self.spark.catalog.refreshTable(self.full_name(table))
        return self.spark.table(self.full_name(table))

    def create(
        self, table: str, template_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table with the schema of `template_df` if it does not exist."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        columns = ", ".join(
            f"`{name}` {data_type}" for name, data_type in template_df.dtypes
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({columns}) USING parquet {partition_clause}"
        )

    def add_columns(self, table: str, template_df: DataFrame) -> None:
        """Add any columns of `template_df` that are missing from the table. They are null in existing rows."""
        existing_cols = self.spark.table(self.full_name(table)).columns
        if missing := [
            f"`{name}` {data_type}"
            for name, data_type in template_df.dtypes
            if name not in existing_cols
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD COLUMNS ({', '.join(missing)})"
            )

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self.recover(table)
        self.append(_pending(table), rows, partition_by)
        self._commit_pending(table, None)

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        gathered: bool = False,
    ) -> None:
        self.recover(table)
        if self.exists(table):
            self.spark.sql(
                f"CREATE TABLE {self.full_name(_pending(table))} LIKE {self.full_name(table)}"
            )
            self._set_properties(_pending(table), self._properties(table))
        self.append(_pending(table), rows, partition_by, gathered)
        self._commit_pending(table, None)

    def declare(
        self,
        table: str,
        schema: str,
        primary_key: str | None = None,
        as_json: Sequence[str] = (),
    ) -> None:
        self.create(table, small_frame(self.spark, [], schema))

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        gathered: bool = False,
    ) -> None:
        """Append rows. Set `gathered` to skip the rebalance if they are already clustered by table partition."""
        self.create(table, rows, partition_by)
        if not gathered and (partition_cols := self.partition_columns(table)):
            # Rebalance to write few files per partition while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", *partition_cols)
        columns = self.spark.table(self.full_name(table)).columns
        rows.select(*columns).write.insertInto(self.full_name(table))

    def drop(self, table: str) -> None:
        self._discard_pending(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")

    def partition_columns(self, table: str) -> list[str]:
        """Return the table's partition columns, outermost first."""
        col_names = [
            row.col_name
            for row in self.spark.sql(
                f"DESCRIBE TABLE {self.full_name(table)}"
            ).collect()
        ]
        return (
            col_names[col_names.index("# col_name") + 1 :]
            if "# col_name" in col_names
            else []
        )

    def drop_partitions(
        self, table: str, partitions: Sequence[dict[str, str | None]]
    ) -> None:
        """Drop the given partitions if they exist. Each spec must include every partition column."""
        specs = [
            ", ".join(
                f"`{name}` = {sql_literal(value)}" for name, value in spec.items()
            )
            for spec in partitions
        ]
        if specs:
            partition_clauses = ", ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} DROP IF EXISTS {partition_clauses}"
            )

    def overwrite_partition(
        self, table: str, rows: DataFrame, column: str, value: int
    ) -> None:
        """Overwrite a single partition with `rows`, without a shuffle."""
        target = f"{self.full_name(table)} PARTITION (`{column}` = {value})"
        rows.sparkSession.sql(
            f"INSERT OVERWRITE {target} BY NAME SELECT * FROM {{rows}}", rows=rows
        )

    def read_partitions(
        self, table: str, partitions: Collection[str | None] | None
    ) -> DataFrame:
        """Read the given partitions, or the whole table if unpartitioned (the same scope as `replace_partitions`)."""
        df = self.read(table)
        part_cols = self.partition_columns(table)
        if part_cols and (len(part_cols) > 1 or partitions is None):
            raise ValueError(
                f"{table} must have one partition column, and its changing values must be named"
            )
        return (
            df.filter(
                is_in_values(part_cols[0], partitions, dict(df.dtypes)[part_cols[0]])
            )
            if part_cols
            else df
        )

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partitions: Collection[str | None] | None,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite `partitions` (given by value) with `rows`, or the whole table if it is unpartitioned.

        The new data is fully written to a staging table first, so no data is lost if the job fails or is
        interrupted: `recover` completes the change. Call `recover` first if `rows` is derived from the table itself.

        `retained_df` holds existing rows, selected without a shuffle, to write alongside `rows`. They are also
        copied without a shuffle, unless the partitions' files are small enough to be worth compacting.
        """
        self.recover(table)
        partition_cols = self.partition_columns(table)
        is_clustered = (
            bool(partition_cols and partitions)
            and retained_df is not None
            and self._has_large_files(table, partitions)
        )
        if retained_df is not None:
            rows = retained_df.unionByName(
                rows.hint("rebalance", *partition_cols) if is_clustered else rows
            )
        if not partition_cols:
            self.overwrite(table, rows)
        elif partitions:
            self.append(_pending(table), rows)
            self._set_properties(
                _pending(table), {_COMPACTED_PROPERTY: "true"} if is_clustered else {}
            )
            self._commit_pending(table, list(partitions))

    def replace_matching(
        self,
        table: str,
        delete_keys: DataFrame,
        rows: DataFrame,
        partitions: Collection[str | None] | None = None,
    ) -> None:
        """Delete existing rows that match `delete_keys` on all of its columns, and insert `rows`.

        This uses `replace_partitions`, so `partitions` must include every partition with deletes or inserts.
        """
        self.recover(table)
        retained_df = join_null_safe(
            self.read_partitions(table, partitions), delete_keys, how="left_anti"
        )
        self.replace_partitions(table, retained_df.unionByName(rows), partitions)

    def recover(self, table: str) -> None:
        """Roll an interrupted write forward if it was fully staged; otherwise discard it."""
        if self.exists(_complete(table)):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")
            self._rename(_complete(table), table)
        if not self.exists(_pending(table)):
            return
        properties = self._properties(_pending(table))
        if partitions_json := properties.get(_REPLACES_PROPERTY):
            column = self.partition_columns(table)[0]
            self.drop_partitions(
                table, [{column: value} for value in json.loads(partitions_json)]
            )
            is_clustered = _COMPACTED_PROPERTY in properties
            with small_splits(self.spark) if is_clustered else nullcontext():
                self.append(table, self.read(_pending(table)), gathered=is_clustered)
        self._discard_pending(table)

    def _has_large_files(self, table: str, partitions: Collection[str | None]) -> bool:
        rows_per_file = (
            self.read_partitions(table, partitions).groupBy(input_file_name()).count()
        )
        n_files, n_rows = rows_per_file.agg(count("*"), F.sum("count")).first()
        return bool(n_files) and n_rows >= n_files * _LARGE_FILE_ROWS

    def _commit_pending(self, table: str, partitions: list[str | None] | None) -> None:
        """Mark the staging table as complete and apply it to `partitions`, or to the whole table if None."""
        if partitions is None:
            self._rename(_pending(table), _complete(table))
        else:
            self._set_properties(
                _pending(table), {_REPLACES_PROPERTY: json.dumps(partitions)}
            )
        self.recover(table)

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.full_name(table)} RENAME TO {self.full_name(new_name)}"
        )

    def _properties(self, table: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(table)}").collect()
        )

    def _set_properties(self, table: str, properties: dict[str, str]) -> None:
        if assignments := ", ".join(
            f"{sql_literal(key)} = {sql_literal(value)}"
            for key, value in properties.items()
        ):
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} SET TBLPROPERTIES ({assignments})"
            )

    def _discard_pending(self, table: str) -> None:
        for staging_table in (_pending(table), _complete(table)):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(staging_table)}")
