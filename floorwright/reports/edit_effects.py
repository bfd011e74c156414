"""Reports on the effects of ad unit edits: floor compliance, adoption delay and lost updates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.floor_lists import differing_floors
from floorwright.operators.as_of import join_as_of, with_valid_to
from floorwright.operators.edits import (
    has_supplied_document,
    deduplicate_edits,
    unit_versions,
    setting_write,
)
from floorwright.operators.floors import explode_country_floors
from floorwright.operators.requests import (
    deduplicate_requests,
    is_paid,
    lower_country,
    sold_below,
)
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.sliced_window import (
    SlicedWindow,
    max_preceding,
    min_following,
)
from floorwright.operators.units import deduplicate_units, get_distinct_unit_ids
from floorwright.schemas import SETTING_COLUMNS
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize


def floor_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check requests against their unit's floor at request time, counting stale floors and sales below the floor.

    Experiment test groups use different floors and are excluded.
    """
    inputs = InputTables(spark, data_dir)
    hot_keys = HotKeys.of(inputs.updates, ["ad_unit_id"])
    versions = with_valid_to(
        _build_floor_versions(inputs.units, inputs.updates),
        ["ad_unit_id"],
        "update_id",
        hot=hot_keys,
    )
    return (
        _join_requests_to_floors(
            inputs,
            materialize(explode_country_floors(versions, "valid_from", "valid_to")),
        )
        .groupBy("ad_unit_id")
        .agg(
            F.count("*").alias("requests"),
            F.count("cpm").alias("floored"),
            F.count_if(~_matches_configured_floor()).alias("mismatched"),
            F.count_if(is_paid() & sold_below(F.col("cpm"))).alias("sold_below"),
        )
        .join(get_distinct_unit_ids(inputs.units), "ad_unit_id")
    )


def floor_adoption_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long devices take to apply each edit's floors, which limits how often floors are worth changing.

    Returns one row per edit that writes a known unit's floors. ``requests`` counts requests outside test groups while
    those floors are in effect, and only in the ``changed_countries``: elsewhere a stale device would appear up to date.
    Delays are measured from the edit to the first compliant request and to the last non-compliant one.
    """
    inputs = InputTables(spark, data_dir)
    known_unit_updates = salted_join(
        inputs.updates,
        get_distinct_unit_ids(inputs.units),
        ["ad_unit_id"],
        "semi",
        spread_by="update_id",
    )
    version_window = SlicedWindow(
        ["ad_unit_id"],
        ["valid_from", "update_id"],
        HotKeys.of(inputs.updates, ["ad_unit_id"]),
    )
    versions = version_window.add(
        _build_floor_versions(inputs.units, known_unit_updates),
        valid_to=min_following(F.col("valid_from")),
        previous=max_preceding(F.struct("valid_from", "update_id", "bid_floors")),
    )
    changes = differing_floors(F.col("previous.bid_floors"), F.col("bid_floors")).alias(
        "changes"
    )
    edit_columns = ["update_id", "ad_unit_id", "valid_from", "valid_to"]
    edits = materialize(
        versions.dropna(subset="update_id").select(*edit_columns, changes)
    )
    floors = edits.select(
        *edit_columns, F.explode("changes").alias("country", "change")
    ).select(
        *edit_columns,
        "country",
        F.col("change.new_cpm").alias("cpm"),
        F.col("valid_from").alias("edited_at"),
    )
    delay_seconds = (F.col("requested_at") - F.col("edited_at")).cast("bigint")
    adoption_stats = (
        _join_requests_to_floors(inputs, floors)
        .groupBy("update_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(_matches_configured_floor()).alias("complied"),
            F.min(F.when(_matches_configured_floor(), delay_seconds)).alias(
                "seconds_to_first_use"
            ),
            F.max(F.when(~_matches_configured_floor(), delay_seconds)).alias(
                "seconds_to_last_miss"
            ),
        )
    )
    change_counts = edits.select(
        "update_id", "ad_unit_id", F.size("changes").alias("changed_countries")
    )
    return change_counts.join(adoption_stats, "update_id", "left").fillna(
        0, ["requests", "complied"]
    )


def lost_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settings that an edit unintentionally overwrote because it was based on a stale copy of the unit.

    The service replaces whole documents, so such an edit silently reverts any changes made since the copy was read.
    """
    inputs = InputTables(spark, data_dir)
    edits = materialize(deduplicate_edits(inputs.updates))
    versions = materialize(
        unit_versions(deduplicate_units(inputs.units, *SETTING_COLUMNS), edits)
    )
    previous_versions = versions.select(
        "id",
        (F.col("version_no") + 1).alias("version_no"),
        F.struct(*SETTING_COLUMNS).alias("before"),
    )
    overwritten_settings = [
        F.when(
            F.col(setting).isNull()
            & ~F.equal_null(f"supplied.{setting}", f"before.{setting}"),
            setting,
        )
        for setting in SETTING_COLUMNS
    ]
    return (
        edits.filter(has_supplied_document())
        .join(versions.select("update_id", "id", "version_no"), "update_id")
        .join(previous_versions, ["id", "version_no"])
        .select(
            "update_id",
            "id",
            "version_no",
            F.explode(F.array_compact(F.array(*overwritten_settings))).alias("setting"),
        )
    )


def _build_floor_versions(units: DataFrame, updates: DataFrame) -> DataFrame:
    """Union each unit's exported ``bid_floors`` with its edited versions, which carry ``valid_from`` and ``update_id``."""
    exported_floors = deduplicate_units(units, "bid_floors").withColumnRenamed(
        "id", "ad_unit_id"
    )
    floor_writes = updates.select(
        "ad_unit_id", setting_write("bid_floors").alias("write")
    ).dropna()
    edits = deduplicate_edits(floor_writes.select("ad_unit_id", "write.*"))
    edited_floors = edits.withColumnsRenamed(
        {"requested_at": "valid_from", "value": "bid_floors"}
    )
    return edited_floors.unionByName(exported_floors, allowMissingColumns=True)


def _join_requests_to_floors(inputs: InputTables, floors: DataFrame) -> DataFrame:
    """As-of join each request outside a test group to the floor in effect for its unit and country."""
    non_test_requests = inputs.requests.filter(
        F.col("ad_unit_id").isNotNull() & ~F.col("test_group").eqNullSafe("test")
    )
    requests = deduplicate_requests(
        non_test_requests,
        "ad_unit_id",
        "requested_at",
        lower_country(),
        "floor_cpm",
        "revenue",
    )
    return join_as_of(
        requests,
        floors,
        ["ad_unit_id", "country"],
        HotKeys.of(non_test_requests, ["ad_unit_id"]),
    )


def _matches_configured_floor() -> Column:
    return F.zeroifnull(F.nanvl("floor_cpm", F.lit(0.0))) == F.zeroifnull("cpm")
