"""Holiday lookups by scope: countrywide (National), state (Regional) or city (Local)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    lit,
    lower,
    sort_array,
    when,
)

from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.reshaping import stack_columns

# Maps each holiday locale to its flag column. Locale values must match exactly.
HOLIDAY_FLAGS = {
    "National": "is_national_holiday",
    "Regional": "is_regional_holiday",
    "Local": "is_local_holiday",
}


def _get_holidays_by_locale(
    holidays: DataFrame, locale: str, group_col: Column
) -> DataFrame:
    locale_holidays = holidays.filter(col("locale") == locale)
    return locale_holidays.groupBy("date", group_col).agg(
        lit(True).alias(HOLIDAY_FLAGS[locale])
    )


def get_national_holidays(holidays: DataFrame) -> DataFrame:
    """Return one row per national holiday date and `holiday_type`. A date with two types has two rows."""
    return _get_holidays_by_locale(
        holidays, "National", col("type").alias("holiday_type")
    )


def get_regional_holidays(holidays: DataFrame) -> DataFrame:
    """Return one row per date and `state` with a regional holiday."""
    return _get_holidays_by_locale(
        holidays, "Regional", col("locale_name").alias("state")
    )


def get_local_holidays(holidays: DataFrame) -> DataFrame:
    """Return one row per date and `city` with a local holiday."""
    return _get_holidays_by_locale(holidays, "Local", col("locale_name").alias("city"))


def build_store_calendar(stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per store and date with at least one applicable holiday.

    The mart flags a holiday even if it was transferred to another date; `all_transferred` marks dates that
    have only transferred holidays. A store with duplicate records gets the holidays of all its locations.
    """
    national_key = lit("")
    location_by_locale = {
        "National": national_key,
        "Regional": col("state"),
        "Local": col("city"),
    }
    valid_stores = stores.filter(col("store_nbr").isNotNull())
    # Repartition by store before the join fans out rows, which also avoids a shuffle after the join.
    store_locations = (
        stack_columns(
            valid_stores, ["store_nbr"], location_by_locale, "locale", "place"
        )
        .distinct()
        .repartition(stores.sparkSession.sparkContext.defaultParallelism, "store_nbr")
    )
    holiday_location = when(col("locale") == "National", national_key).otherwise(
        col("locale_name")
    )
    holiday_dates = (
        holidays.filter(col("date").isNotNull())
        .groupBy("locale", holiday_location.alias("place"), "date", "type")
        .agg(bool_and(lower("transferred").eqNullSafe("true")).alias("transferred"))
    )
    return (
        store_locations.join(broadcast_if_small(holiday_dates), ["locale", "place"])
        .groupBy("store_nbr", "date")
        .agg(
            *[
                bool_or(col("locale") == locale).alias(flag)
                for locale, flag in HOLIDAY_FLAGS.items()
            ],
            sort_array(collect_set("type")).alias("holiday_types"),
            bool_and("transferred").alias("all_transferred"),
        )
    )
