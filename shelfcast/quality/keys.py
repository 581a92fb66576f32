"""Uniqueness checks for the feeds' keys, which are assumed but not declared."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.operators.profiling import profile_key
from shelfcast.operators.reshaping import stack_frames
from shelfcast.sources.feeds import Feeds


def audit_keys(feeds: Feeds) -> DataFrame:
    """Return one row per assumed key, distinguishing exact duplicates from conflicting rows."""
    checks = {
        "sales_id": profile_key(feeds.sales, ["id"]),
        "sales_grain": profile_key(feeds.sales, ["date", "store_nbr", "family"]),
        "transactions": profile_key(feeds.transactions, ["date", "store_nbr"]),
        "stores": profile_key(feeds.stores, ["store_nbr"]),
        "oil": profile_key(feeds.oil, ["date"]),
        "holidays": profile_key(feeds.holidays, ["date", "locale", "locale_name"]),
    }
    return stack_frames(checks, "check_name")
