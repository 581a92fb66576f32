"""Safe arithmetic that returns null instead of NaN, infinity or an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, try_divide, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Nulls propagate."""
    return (_to_column(value) > -math.inf) & (_to_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), _to_column(value))


def finite_sum(value: Column | str) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(value)), lit(0.0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null unless the denominator is positive."""
    return when(_to_column(denominator) > 0, try_divide(numerator, denominator))


def has_log_target(sales: Column | str = "sales") -> Column:
    """Check that ln(1 + sales) is defined and finite, which excludes net returns of one unit or more."""
    return (_to_column(sales) > -1) & (_to_column(sales) < math.inf)


def log_sales(sales: Column | str = "sales") -> Column:
    """Return the model target, ln(1 + sales), or null where it is undefined."""
    return when(has_log_target(sales), log1p(sales))


def log_units(total: Column | str) -> Column:
    """Return ln(1 + total), clipping negative daily totals (net returns) to 0. Nulls propagate."""
    return log1p(when(_to_column(total) < 0, 0.0).otherwise(_to_column(total)))
