"""Column expressions and transformations for the request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwright.functions.prices import is_amount, to_cpm
from floorwright.functions.text import has_text
from floorwright.operators.countries import filter_known_countries
from floorwright.schemas import FEED

YIELD_COLUMNS = ["requests", "paid", "revenue"]


def is_paid() -> Column:
    """Return whether the request has positive, finite revenue. Never null."""
    return F.col("revenue").isNotNull() & is_amount(F.col("revenue"))


def paid_revenue() -> Column:
    """Return the revenue of a paid request, or 0 otherwise."""
    return F.when(is_paid(), F.col("revenue")).otherwise(0.0)


def applied_floor() -> Column:
    """Return the floor that the device applied, or null if the reported value is missing or invalid."""
    return F.when(is_amount(F.col("floor_cpm")), F.col("floor_cpm"))


def sold_below(floor_cpm: Column) -> Column:
    """Return whether a paid request's price is below ``floor_cpm``, so that this floor would have rejected it."""
    return to_cpm(F.col("revenue")) < floor_cpm


def lower_country() -> Column:
    """Lowercase ``country`` to match the format used in floor lists."""
    return F.lower("country").alias("country")


def market_country() -> Column:
    """Lowercase ``country`` and replace null with an empty string, so that every request belongs to a market."""
    return F.coalesce(F.lower("country"), F.lit("")).alias("country")


def yield_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``requests``, ``paid`` and ``revenue``."""
    return [
        F.count("*").alias("requests"),
        F.count_if(is_paid()).alias("paid"),
        F.sum(paid_revenue()).alias("revenue"),
    ]


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``request_id`` and ``columns``, dropping duplicate deliveries of the same request.

    Duplicates are identical in every column, so filter first: only the remaining rows and these columns are shuffled.
    """
    return requests.select("request_id", *columns).distinct()


def sales(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the feed, raw ``country``, ``revenue`` and ``columns`` of each paid request that has a country."""
    return deduplicate_requests(
        requests.filter(is_paid() & has_text("country")),
        *FEED,
        "country",
        "revenue",
        *columns
    )


def get_known_country_requests(
    requests: DataFrame, countries: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the feed, lowercase ``country`` and ``columns`` of each request from a country the ad service accepts."""
    return deduplicate_requests(
        filter_known_countries(requests, countries), *FEED, "country", *columns
    )
