"""Applying the queue of partial ad unit edits with last-write-wins semantics.

An edit *writes* a setting if it has a value for it, or if it supplies a full unit document, which overwrites all stored
settings, even with nulls. Writes never depend on earlier edits, so replaying the queue reduces to finding each
setting's latest write. That is a ``max`` aggregation, which needs no sort and is independent of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.sliced_window import (
    SlicedWindow,
    max_preceding,
    min_following,
    count_preceding,
)
from floorwright.operators.units import get_distinct_unit_ids
from floorwright.schemas import SETTING_COLUMNS

EDIT_ORDER = ["requested_at", "update_id"]


def has_supplied_document() -> Column:
    """Return whether the edit's ``supplied`` document has any non-null setting."""
    return F.greatest(
        *(F.col("supplied")[setting].isNotNull() for setting in SETTING_COLUMNS)
    )


def setting_write(setting: str) -> Column:
    """Return a ``(requested_at, update_id, value)`` struct if the edit writes ``setting``, otherwise null."""
    value = F.coalesce(setting, F.col("supplied")[setting])
    return F.when(
        F.col(setting).isNotNull() | has_supplied_document(),
        F.struct(*EDIT_ORDER, value.alias("value")),
    )


def deduplicate_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate redelivered edits by ``update_id``."""
    return edits.dropDuplicates(["update_id"])


def find_unknown_unit_edits(edits: DataFrame, units: DataFrame) -> DataFrame:
    """Return the edits whose ``ad_unit_id`` has no match in ``units``."""
    return salted_join(
        edits,
        get_distinct_unit_ids(units),
        ["ad_unit_id"],
        "anti",
        spread_by="update_id",
    )


def compute_net_changes(edits: DataFrame) -> DataFrame:
    """Aggregate deduplicated ``edits`` into one net change per ``id``."""
    per_edit_changes = edits.select(
        F.col("ad_unit_id").alias("id"),
        F.struct(
            *(setting_write(setting).alias(setting) for setting in SETTING_COLUMNS)
        ).alias("writes"),
        F.lit(1).alias("updates_applied"),
        F.struct(*EDIT_ORDER).alias("last_edit"),
    )
    return merge_net_changes(per_edit_changes)


def merge_net_changes(net_changes: DataFrame) -> DataFrame:
    """Merge `compute_net_changes` results from disjoint sets of edits into one row per ``id``."""
    latest_writes = F.struct(
        *(F.max(F.col("writes")[setting]).alias(setting) for setting in SETTING_COLUMNS)
    )
    return net_changes.groupBy("id").agg(
        latest_writes.alias("writes"),
        F.sum("updates_applied").alias("updates_applied"),
        F.max("last_edit").alias("last_edit"),
    )


def apply_net_changes(
    current_units: DataFrame, net_changes: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply the result of `compute_net_changes` to ``current_units``. ``how="inner"`` returns only edited units."""
    edit_metadata = {
        "updates_applied": F.zeroifnull("updates_applied"),
        "last_update_id": F.col("last_edit.update_id"),
    }
    return (
        _overwrite_settings(current_units.join(net_changes, "id", how))
        .withColumns(edit_metadata)
        .drop("last_edit")
    )


def unit_versions(current_units: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each unit's SCD Type 2 history: version 0 as exported, then one version per deduplicated edit."""
    writes = edits.select(
        F.col("ad_unit_id").alias("id"),
        *EDIT_ORDER,
        F.when(has_supplied_document(), "SUPPLIED")
        .otherwise("CURRENT")
        .alias("base_source"),
        *(setting_write(setting).alias(setting) for setting in SETTING_COLUMNS),
    )
    hot_keys = HotKeys.of(writes, ["id"])
    windowed_writes = SlicedWindow(["id"], EDIT_ORDER, hot_keys).add(
        writes,
        earlier_edits=count_preceding(),
        valid_to=min_following(F.col("requested_at")),
        **{
            f"earlier_{setting}": max_preceding(F.col(setting))
            for setting in SETTING_COLUMNS
        },
    )
    cumulative_writes = windowed_writes.select(
        "id",
        (F.col("earlier_edits") + 1).cast("int").alias("version_no"),
        "update_id",
        "base_source",
        F.col("requested_at").alias("valid_from"),
        "valid_to",
        F.struct(
            *(
                F.coalesce(setting, f"earlier_{setting}").alias(setting)
                for setting in SETTING_COLUMNS
            )
        ).alias("writes"),
    )
    settings = current_units.select("id", *SETTING_COLUMNS)
    first_edits = writes.groupBy("id").agg(F.min("requested_at").alias("valid_to"))
    initial_versions = settings.join(first_edits, "id", "left").withColumns(
        {"version_no": F.lit(0), "base_source": F.lit("EXPORT")}
    )
    edited_versions = _overwrite_settings(
        salted_join(
            cumulative_writes, settings, ["id"], spread_by="update_id", hot=hot_keys
        )
    )
    return edited_versions.unionByName(initial_versions, allowMissingColumns=True)


def _overwrite_settings(units: DataFrame) -> DataFrame:
    writes = {setting: F.col("writes")[setting] for setting in SETTING_COLUMNS}
    values = {
        name: F.when(write.isNull(), F.col(name)).otherwise(write["value"])
        for name, write in writes.items()
    }
    return units.withColumns(values).drop("writes")
