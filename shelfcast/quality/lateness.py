"""Late-arriving data metrics, which show how long a day's figures keep changing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff

from shelfcast.functions.dates import utc_clock
from shelfcast.operators.reshaping import stack_frames
from shelfcast.sources.deliveries import scan_deliveries
from shelfcast.sources.feeds import SALES, TRANSACTIONS, Feed


def _days_late(deliveries: DataFrame, feed: Feed) -> DataFrame:
    df = feed.normalise(scan_deliveries(deliveries, feed))
    return df.select(
        datediff(utc_clock("received_at"), "date").alias("days_late")
    ).dropna()


def lateness_profile(deliveries: DataFrame) -> DataFrame:
    """Return the row count and cumulative share of rows by days late, for sales and transactions.

    Lateness runs from a row's date to the UTC date its file was received. Null dates and rejected files are excluded.
    """
    delays = stack_frames(
        {feed.name: _days_late(deliveries, feed) for feed in (SALES, TRANSACTIONS)},
        "feed",
    )
    feed_window = Window.partitionBy("feed")
    cumulative_share = F.sum("row_count").over(
        feed_window.orderBy("days_late")
    ) / F.sum("row_count").over(feed_window)
    return (
        delays.groupBy("feed", "days_late")
        .agg(count("*").alias("row_count"))
        .withColumn("share_arrived", cumulative_share)
    )
