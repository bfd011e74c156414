"""Operators for the tenants table. Each tenant holds the parameters for one run of the floor job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.operators.skew import salted_join
from floorwright.rules import DEFAULT_AD_TYPE, DEFAULT_PLATFORM
from floorwright.schemas import FEED, TENANTS_SCHEMA

# Identifies a unit pool: the ad units of one account, app and format. Tenants with the same key manage the same units.
UNIT_POOL_KEY = ["customer_id", "package_name", "format"]


def create_single_tenant_df(
    spark: SparkSession,
    customer_id: int,
    app_id: int,
    package_name: str,
    platform: str | None = None,
    ad_type: str | None = None,
) -> DataFrame:
    """Create a tenants DataFrame with a single row."""
    return spark.createDataFrame(
        [(1, customer_id, app_id, package_name, platform, ad_type)], TENANTS_SCHEMA
    )


def with_defaults(tenants: DataFrame) -> DataFrame:
    """Fill null ``platform`` and ``ad_type`` values with their defaults."""
    return tenants.fillna({"platform": DEFAULT_PLATFORM, "ad_type": DEFAULT_AD_TYPE})


def select_tenant_feeds(tenants: DataFrame) -> DataFrame:
    """Select ``tenant_id`` and the feed key columns, with defaults applied."""
    return with_defaults(tenants).select("tenant_id", *FEED)


def with_pool_key(tenants: DataFrame) -> DataFrame:
    """Return ``tenants`` with the unit pool key columns."""
    return with_defaults(tenants).withColumn("format", F.lower("ad_type"))


def get_distinct_feeds(tenants: DataFrame) -> DataFrame:
    """Return the distinct feeds used by ``tenants``.

    Each feed is processed once, however many tenants share it, and `fan_out_to_tenants` joins the results back.
    """
    return select_tenant_feeds(tenants).select(FEED).distinct()


def beside_tenants(
    feed_df: DataFrame, tenants: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join tenants to ``feed_df`` on the feed key. With ``how="left"``, an unmatched tenant gets one row of nulls."""
    return salted_join(
        with_defaults(tenants), feed_df, FEED, how, spread_by="tenant_id"
    )


def fan_out_to_tenants(feed_df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Replicate each feed's rows for its tenants, replacing the feed key columns with ``tenant_id``."""
    return beside_tenants(feed_df, tenants.select("tenant_id", *FEED)).drop(*FEED)
