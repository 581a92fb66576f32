"""Star joins, salted joins, null-safe joins and as-of joins by date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from shelfcast.session import stored

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
# Use as the broadcast limit to skip the hint and let Spark choose the join strategy by size.
NO_HINT = 0
SALTS = 32
_MAX_HASH_PARTITION_BYTES = 2 * 1024 * 1024
# Without statistics, Spark estimates 8 EiB and only scales that by row width.
_UNKNOWN_BYTES = 2**56


def _fits_size_limit(df: DataFrame, limit_bytes: int) -> bool:
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= limit_bytes
    )


def with_known_size(df: DataFrame) -> DataFrame:
    """Return `df`, or a materialized copy if its source, such as a database, provides no size statistics."""
    return df if _fits_size_limit(df, _UNKNOWN_BYTES) else stored(df)


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to `df` if Spark's size estimate is within the limit; no job is triggered.

    Larger tables, and those of unknown size, fall back to a shuffle join.
    """
    return broadcast(df) if _fits_size_limit(df, limit_bytes) else df


def shuffle_hash_if_small(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a long, narrow `df` if each of its shuffle partitions would be small.

    Narrow rows take about 30 times their on-disk size in memory, yet Spark would broadcast millions of them based on
    the on-disk size. Unlike a sort-merge join, this doesn't sort the other side, and so can't spill it.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_hash_join = not _fits_size_limit(
        df, _MAX_HASH_PARTITION_BYTES
    ) and _fits_size_limit(df, _MAX_HASH_PARTITION_BYTES * n_partitions)
    return df.hint("shuffle_hash") if use_hash_join else df


def join_salted(
    fact: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join with salting: hash the `salt_by` column to spread each key's fact rows over `SALTS` tasks.

    No downstream step can reuse the salted partitioning, so adaptive query execution is free to split
    any partitions that are still skewed.
    """
    salted_fact = fact.withColumn("_salt", pmod(F.hash(salt_by), lit(SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALTS - 1)))
    )
    return salted_fact.join(replicated_lookup, [*keys, "_salt"], "left").drop("_salt")


@dataclass(frozen=True)
class Lookup:
    """A lookup table to join to a fact table on `keys`.

    It is broadcast if small enough and shuffled otherwise; an unknown size is measured first. If the fact
    table may be skewed on the join key, `salt_by` names the fact column used to salt the shuffle join.
    """

    rows: DataFrame
    keys: Sequence[str]
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES
    salt_by: str | None = None


def star_join(fact: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left-join the lookups in order, so a later one may use columns of an earlier one as join keys.

    All fact rows are preserved; duplicate keys in a lookup fan out the matching fact rows.
    """
    for lookup in lookups:
        lookup_df = (
            lookup.rows
            if lookup.broadcast_limit_bytes == NO_HINT
            else with_known_size(lookup.rows)
        )
        if _fits_size_limit(lookup_df, lookup.broadcast_limit_bytes):
            fact = fact.join(broadcast(lookup_df), list(lookup.keys), "left")
        elif lookup.salt_by:
            fact = join_salted(fact, lookup_df, lookup.keys, lookup.salt_by)
        else:
            fact = fact.join(lookup_df, list(lookup.keys), "left")
    return fact


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join on `keys` with null-safe equality; `keys` defaults to all columns of `right`."""
    key_aliases = {key: f"_right_{key}" for key in keys or right.columns}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_as_of(
    fact: DataFrame, quotes: DataFrame, date_col: str, quote_date_col: str
) -> DataFrame:
    """Add to each fact row the latest quote on or before its date, or nulls if there is none.

    `quotes` must have one row per non-null `quote_date_col`. Each quote is exploded over the days until the next,
    which turns the range lookup into an equi-join with one row per calendar day, so the fact table is never sorted.
    """
    day_before_next = date_sub(
        lead(quote_date_col).over(Window.orderBy(quote_date_col)), 1
    )
    daily_quotes = (
        quotes.withColumn("_until", coalesce(day_before_next, quote_date_col))
        .withColumn(
            "_day", explode(sequence(unix_date(quote_date_col), unix_date("_until")))
        )
        .drop("_until")
    )
    max_quote_date = quotes.agg(F.max(quote_date_col)).scalar()
    join_key = when(
        col(date_col).isNotNull(), unix_date(least(date_col, max_quote_date))
    )
    return star_join(
        fact.withColumn("_day", join_key), [Lookup(daily_quotes, ["_day"])]
    ).drop("_day")
