"""Column expressions for prices and CPMs."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorwright.rules import IMPRESSIONS_PER_CPM


def to_cpm(price: Column) -> Column:
    """Convert dollars per impression to CPM (dollars per thousand impressions)."""
    return price * IMPRESSIONS_PER_CPM


def apply_price_cap(cpm: Column, cap: Column | float, setback: float) -> Column:
    """Replace ``cpm`` with ``cap - setback`` where it exceeds ``cap``."""
    return F.when(cpm > cap, cap - setback).otherwise(cpm)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null ``value`` to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def is_amount(value: Column) -> Column:
    """Check whether ``value`` is positive and finite. Spark orders NaN above infinity, so a range check excludes it."""
    return (value > 0) & (value < math.inf)


def cpm_text(cpm: Column | str) -> Column:
    """Format a CPM to two decimals, rounding the exact binary value half to even: 2.675 becomes ``2.67``.

    ``round``, ``bround`` and ``format_string`` all use the shortest decimal representation and would return ``2.68``.
    An overflowed price is formatted as ``inf``. Above 10**17, only the first 17 digits are exact.
    """
    return F.replace(
        F.call_function("format_number", cpm, F.lit("0.00")), F.lit("∞"), F.lit("inf")
    )


def cpm_number(text: Column) -> Column:
    """Parse a stored CPM string, returning null unless it is digits with an optional minus sign and fractional part."""
    return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def price_bucket(price: Column, buckets_per_doubling: int) -> Column:
    """Assign a positive price to an order-preserving, log-scale bucket."""
    return F.floor(F.log2(price) * buckets_per_doubling)
