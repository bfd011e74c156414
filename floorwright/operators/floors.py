"""Assigning ladder steps to ad units and deriving update payloads, the merged unit table and run statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwright.functions.floor_lists import compare_floors, floors_by_country
from floorwright.functions.prices import cpm_text
from floorwright.operators.ladders import build_floor_lists, limit_steps
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.schemas import DOCUMENT_COLUMNS

CONFIGURATION_COLUMNS = [
    "tenant_id",
    "unit_idx",
    "ad_unit_id",
    "ad_unit_name",
    "bid_floors",
]

OK = "OK"
NO_PERCENTILES = "NO_PERCENTILES"
BAD_PERCENTILES = "BAD_PERCENTILES"
NO_AD_UNITS = "NO_AD_UNITS"
NO_CONFIGURATIONS = "NO_CONFIGURATIONS"
NO_LISTING = "NO_LISTING"
SEND_FAILED = "SEND_FAILED"
NOT_AUDITED = "NOT_AUDITED"


def country_floors(slots: DataFrame, steps: DataFrame, hot_files: HotKeys) -> DataFrame:
    """Assign the n-th step of every ladder in a tenant's file to that tenant's n-th unit.

    Unmatched steps and units are dropped. Returns one row per unit and country, with the unrounded ``price`` and the
    formatted ``cpm`` string to send.

    Args:
        slots: The result of `get_managed_units`, with each tenant's ``obj_key``. Extra columns are preserved.
        steps: The result of `build_snapshot_ladders`.
        hot_files: The result of `find_hot_files`.
    """
    return _join_slots_to_steps(
        slots, _prune_unused_steps(slots, steps), hot_files
    ).withColumn("cpm", cpm_text("price"))


def configure_units(
    slots: DataFrame,
    steps: DataFrame,
    hot_files: HotKeys,
    slots_fit_in_task: bool = False,
) -> DataFrame:
    """Build configurations: like `country_floors`, but one row per unit, with its new ``bid_floors`` list.

    Args:
        slots_fit_in_task: Whether a single task can process all slots of any one file. If so, slots are shuffled to
            the file's partition, which avoids shuffling the much larger floor lists.
    """
    floor_lists = build_floor_lists(_prune_unused_steps(slots, steps))
    if not slots_fit_in_task:
        return _join_slots_to_steps(slots, floor_lists, hot_files)
    # A plain equality would become part of the join key, and Spark would shuffle both sides by it.
    return (
        slots.join(floor_lists, "obj_key")
        .filter(F.col("unit_idx") - F.col("price_idx") == 0)
        .drop("price_idx")
    )


def find_hot_files(tenant_files: DataFrame) -> HotKeys:
    """Find the hot ``obj_key`` values, including null, that are shared by a large number of tenants."""
    return HotKeys.of(tenant_files, ["obj_key"])


def explode_floor_entries(configurations: DataFrame) -> DataFrame:
    """Return one row per ``bid_floors`` entry of each configuration, with its array index as ``floor_pos``."""
    entries = configurations.select(
        "*", F.posexplode("bid_floors").alias("floor_pos", "entry")
    )
    return entries.select(
        "tenant_id",
        "unit_idx",
        "entry.cpm",
        "ad_unit_id",
        "ad_unit_name",
        "floor_pos",
        "entry.country_group_name",
        F.col("entry.countries.values").alias("countries"),
    )


def explode_country_floors(floor_lists: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``ad_unit_id``, ``extra_cols``, ``country`` and ``cpm`` for each country priced in ``bid_floors``."""
    floors = F.explode(floors_by_country(F.col("bid_floors"))).alias("country", "floor")
    return floor_lists.select("ad_unit_id", *extra_cols, floors).select(
        "ad_unit_id", *extra_cols, "country", "floor.cpm"
    )


def compute_floor_changes(configurations: DataFrame, units: DataFrame) -> DataFrame:
    """Return the exported ``old_cpm`` and the ``new_cpm`` per configuration and ``country``. Either may be null."""
    joined = configurations.join(
        units.select("unit_pos", F.col("bid_floors").alias("exported")), "unit_pos"
    )
    cpm_pairs = joined.select(
        "*",
        F.explode(compare_floors(F.col("exported"), F.col("bid_floors"))).alias(
            "country", "cpm"
        ),
    )
    return cpm_pairs.select(
        *configurations.drop("bid_floors").columns, "country", "cpm.*"
    )


def build_update_payloads(
    configurations: DataFrame, units: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the full document to send for each configuration: the exported unit with only its floors replaced.

    If a tenant has duplicates of a unit id, all their payloads are based on the tenant's first occurrence.
    """
    unit_key = ["tenant_id", "ad_unit_id"]
    first_occurrences = configurations.groupBy(unit_key).agg(
        F.min_by("unit_pos", "unit_idx").alias("unit_pos")
    )
    documents = first_occurrences.join(units.drop("bid_floors"), "unit_pos")
    return (
        configurations.drop("unit_pos")
        .join(documents, unit_key)
        .select("tenant_id", "unit_idx", *extra_cols, *DOCUMENT_COLUMNS)
    )


def get_latest_writes(configurations: DataFrame) -> DataFrame:
    """Return the ``tenant_id``, ``unit_idx`` and ``bid_floors`` of the last write sent for each ``ad_unit_id``."""
    latest_write = F.max_by(
        F.struct("tenant_id", "unit_idx", "bid_floors"),
        F.struct("tenant_id", "unit_idx"),
    )
    return (
        configurations.groupBy("ad_unit_id")
        .agg(latest_write.alias("write"))
        .select("ad_unit_id", "write.*")
    )


def merge_floors(units: DataFrame, configurations: DataFrame) -> DataFrame:
    """Merge new floors into the unit table. ``set_by_tenant`` is the tenant that updated a row, or null if none did."""
    writes = get_latest_writes(configurations).select(
        F.col("ad_unit_id").alias("id"),
        F.col("tenant_id").alias("set_by_tenant"),
        F.col("bid_floors").alias("floors"),
    )
    merged = salted_join(
        units.drop("set_by_tenant"), writes, ["id"], "left", spread_by="unit_pos"
    )
    updated = merged.withColumn("bid_floors", F.coalesce("floors", "bid_floors"))
    return updated.select("unit_pos", "customer_id", *DOCUMENT_COLUMNS, "set_by_tenant")


def with_statuses(runs: DataFrame) -> DataFrame:
    """Add each run's ``status`` (the first failed check, or ``OK``) and ``configured_units``.

    ``runs`` must have the tenant's ``obj_key`` and the columns from `with_unit_count` and `compute_ladder_depths`.
    """
    status = (
        F.when(F.col("obj_key").isNull(), NO_PERCENTILES)
        .when(~F.col("sound"), BAD_PERCENTILES)
        .when(F.col("unit_count") == 0, NO_AD_UNITS)
        .when(F.col("depth") == 0, NO_CONFIGURATIONS)
        .otherwise(OK)
    )
    return runs.withColumns(
        {
            "status": status,
            "configured_units": F.least("unit_count", F.zeroifnull("depth")),
        }
    )


def _prune_unused_steps(slots: DataFrame, steps: DataFrame) -> DataFrame:
    """Drop unused steps before shuffling or grouping, since files often have many more steps than there are units."""
    return limit_steps(
        steps, slots.groupBy("obj_key").agg(F.max("unit_idx").alias("last_idx"))
    )


def _join_slots_to_steps(
    slots: DataFrame, steps: DataFrame, hot_files: HotKeys
) -> DataFrame:
    unit_steps = steps.withColumnRenamed("price_idx", "unit_idx")
    return salted_join(
        slots, unit_steps, ["obj_key", "unit_idx"], spread_by="tenant_id", hot=hot_files
    )
