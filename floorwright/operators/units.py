"""Filter and rank the ad units that each tenant manages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwright.functions.text import name_number
from floorwright.operators.rows import deduplicate_by_key
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.sliced_window import SlicedWindow, count_preceding
from floorwright.operators.tenants import UNIT_POOL_KEY, with_pool_key
from floorwright.rules import DEFAULT_RULES, FloorRules


def has_name_token(rules: FloorRules = DEFAULT_RULES) -> Column:
    """Check whether the unit's name contains the opt-in token, ignoring case."""
    return F.lower("name").contains(rules.name_token.lower())


def has_excluded_suffix(rules: FloorRules = DEFAULT_RULES) -> Column:
    """Check whether the unit's name ends with the suffix of the catch-all unit, which gets no floors."""
    return F.col("name").endswith(rules.excluded_suffix)


def deduplicate_units(units: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate units by ``id``, keeping the row with the lowest ``unit_pos``.

    If ``columns`` are given, return only ``id`` and those columns.
    """
    if not columns:
        return deduplicate_by_key(units, ["id"], ["unit_pos"])
    return deduplicate_by_key(
        units.select("id", "unit_pos", *columns), ["id"], ["unit_pos"]
    ).drop("unit_pos")


def get_distinct_unit_ids(units: DataFrame) -> DataFrame:
    """Return the distinct unit ids as ``ad_unit_id``."""
    return units.select(F.col("id").alias("ad_unit_id")).distinct()


def get_eligible_units(
    units: DataFrame, rules: FloorRules = DEFAULT_RULES
) -> DataFrame:
    """Return the units whose names make them eligible for floors, with their pool key columns."""
    eligible = units.filter(has_name_token(rules) & ~has_excluded_suffix(rules))
    return eligible.withColumn("format", F.lower("ad_format")).dropna(
        subset=UNIT_POOL_KEY
    )


def get_managed_units(
    tenants: DataFrame,
    units: DataFrame,
    *tenant_cols: str,
    rules: FloorRules = DEFAULT_RULES
) -> DataFrame:
    """Return each tenant's eligible units with a zero-based ``unit_idx``.

    Units are ranked once per pool, by the number in their name and then by export order, and joined to every tenant of
    that pool. ``tenant_cols`` are passed through from ``tenants``.
    """
    pool_units = get_eligible_units(units, rules).select(
        *UNIT_POOL_KEY,
        "unit_pos",
        F.col("id").alias("ad_unit_id"),
        F.col("name").alias("ad_unit_name"),
        name_number("name").alias("suffix"),
    )
    hot_keys = HotKeys.of(pool_units, UNIT_POOL_KEY)
    window = SlicedWindow(
        UNIT_POOL_KEY, order_by=[F.length("suffix"), "suffix", "unit_pos"], hot=hot_keys
    )
    ranked = window.add(pool_units, unit_idx=count_preceding())
    # A pool can be skewed in both tenants and units, so both sides of the join are salted.
    pools = with_pool_key(tenants)
    pools, ranked, join_keys = HotKeys.of(pools, UNIT_POOL_KEY).salt(
        pools, ranked, UNIT_POOL_KEY, spread_by="tenant_id"
    )
    return salted_join(
        ranked, pools, join_keys, spread_by="unit_pos", hot=hot_keys
    ).select(
        "tenant_id",
        F.col("unit_idx").cast("int"),
        "unit_pos",
        "ad_unit_id",
        "ad_unit_name",
        "suffix",
        *tenant_cols,
    )


def with_unit_count(
    tenants: DataFrame, units: DataFrame, rules: FloorRules = DEFAULT_RULES
) -> DataFrame:
    """Add each tenant's number of eligible units as ``unit_count``, without sorting the units."""
    pool_counts = get_eligible_units(units, rules).groupBy(UNIT_POOL_KEY).count()
    joined = salted_join(
        with_pool_key(tenants),
        pool_counts,
        UNIT_POOL_KEY,
        "left",
        spread_by="tenant_id",
    )
    return joined.select(*tenants.columns, F.zeroifnull("count").alias("unit_count"))
