"""Detection of inconsistently spelled labels.

The mart uses exact string matching. A misspelled family becomes a separate series and one-hot indicator, and a
misspelled location or locale silently fails to match its holidays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collate,
    count,
    desc,
    first,
    length,
    regexp_replace,
)

from shelfcast.operators.reshaping import stack_frames
from shelfcast.sources.feeds import Feeds


def _labels(feeds: Feeds) -> DataFrame:
    """Return every label occurrence; store and holiday locations are unioned, because they must match."""

    def union_locations(column: str, locale: str) -> DataFrame:
        return feeds.stores.select(column).union(
            feeds.holidays.filter(col("locale") == locale).select("locale_name")
        )

    labels_by_kind = {
        "family": feeds.sales.select("family"),
        "city": union_locations("city", "Local"),
        "state": union_locations("state", "Regional"),
        "locale": feeds.holidays.select("locale"),
    }
    return stack_frames(
        {kind: df.toDF("label") for kind, df in labels_by_kind.items()}, "kind"
    ).dropna()


def spelling_variants(feeds: Feeds) -> DataFrame:
    """Return labels that differ from a more frequent one only in case, surrounding whitespace or Unicode form.

    `usual_label` is the most frequent spelling; ties prefer the shorter spelling, then lower case.
    """
    label_counts = (
        _labels(feeds).groupBy("kind", "label").agg(count("*").alias("row_count"))
    )
    trimmed_label = regexp_replace("label", r"(?U)^\s+|\s+\z", "")
    variant_window = Window.partitionBy("kind", collate(trimmed_label, "UNICODE_CI"))
    most_frequent_first = variant_window.orderBy(
        desc("row_count"), length("label"), desc("label")
    )
    return label_counts.withColumns(
        {
            f"usual_{column}": first(column).over(most_frequent_first)
            for column in ("label", "row_count")
        }
    ).filter(col("label") != col("usual_label"))
