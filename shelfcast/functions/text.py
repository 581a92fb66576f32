"""Strict CSV and JSON value parsing, and SQL literal escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_csv,
    lit,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"quote": '"', "escape": '"'}

_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def csv_fields(line: Column, field_names: list[str]) -> Column:
    """Parse a CSV line's leading fields into a struct of unquoted strings; missing and empty fields are null."""
    return from_csv(
        line, ", ".join(f"`{name}` string" for name in field_names), CSV_DIALECT
    )


def csv_field_count(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quoted fields."""
    return regexp_count(regexp_replace(line, _QUOTED_FIELD, ""), lit(",")) + 1


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null unless it strictly matches that type's format."""
    if isinstance(data_type, StringType):
        return text
    pattern = _INTEGER if isinstance(data_type, IntegralType) else _DECIMAL
    return when(text.rlike(pattern), text.try_cast(data_type))


def json_integer(document: Column | str, key: str) -> Column:
    """Extract the integer at a top-level JSON key, returning null for malformed JSON or a non-integer value."""
    value = try_variant_get(try_parse_json(document), f"$.{key}", "variant")
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def sql_literal(text: str | None) -> str:
    """Quote and escape `text` as a Spark SQL string literal; None becomes NULL."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
