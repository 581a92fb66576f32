"""Receipt counts per store and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lead,
    sequence,
    struct,
    unix_date,
    when,
)

from shelfcast.operators.gap_fill import fill_gaps

STORE_DAY = ["date", "store_nbr"]
# Join key order for full feeds: sorting is much faster when the leading key has high cardinality.
STORE_THEN_DAY = ["store_nbr", "date"]


def get_daily_receipts(transactions: DataFrame) -> DataFrame:
    """Deduplicate to one row per store and reported day, keeping the highest count."""
    return (
        transactions.dropna(subset=STORE_DAY)
        .groupBy(*STORE_DAY)
        .agg(F.max("transactions").alias("transactions"))
    )


def fill_receipt_gaps(transactions: DataFrame) -> DataFrame:
    """Return a receipt count for every day from a store's first report to its last.

    Missing counts are forward-filled, and leading gaps are backward-filled; `source_date` records the
    date of the count used. Reported days are filled first and then exploded over the missing days
    that follow them, which avoids a join to a calendar table.
    """
    day = unix_date("date")
    has_count = col("transactions").isNotNull()
    next_day = lead(day).over(Window.partitionBy("store_nbr").orderBy("date"))
    reports = (
        get_daily_receipts(transactions)
        .withColumn("report", when(has_count, struct("date", "transactions")))
        .withColumn("source", fill_gaps("report", "date", ["store_nbr"]))
        .withColumn("last_day", coalesce(next_day - 1, day))
    )
    return reports.withColumn("day", explode(sequence(day, "last_day"))).select(
        "store_nbr",
        date_from_unix_date("day").alias("date"),
        when(col("day") == day, col("transactions")).alias("reported"),
        col("source.transactions").alias("transactions"),
        col("source.date").alias("source_date"),
    )
