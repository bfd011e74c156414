"""Lookups for the countries supported by the ad service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_COUNTRY_CODES = 26 * 26


def filter_known_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Lowercase ``country``, filter to supported countries, and add ``sales_region``."""
    return df.withColumn("country", F.lower("country")).join(countries, "country")


def collect_country_codes(countries: DataFrame) -> list[str]:
    """Collect the supported country codes as a sorted list. Codes are two letters long, which bounds its size."""
    codes = sorted(
        row.country for row in countries.select("country").take(_MAX_COUNTRY_CODES + 1)
    )
    if len(codes) > _MAX_COUNTRY_CODES:
        raise ValueError(
            "The country table holds more rows than there are two-letter codes"
        )
    return codes
