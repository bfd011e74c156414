"""Backfill the floor job over historical percentile files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorwright.functions.object_keys import newest_first
from floorwright.functions.prices import cpm_text
from floorwright.operators.listing import list_feed_snapshots
from floorwright.operators.rows import deduplicate_by_key
from floorwright.operators.skew import HotKeys
from floorwright.operators.sliced_window import (
    SlicedWindow,
    min_following,
    count_preceding,
)
from floorwright.operators.tenants import beside_tenants, get_distinct_feeds
from floorwright.schemas import FEED


def select_daily_snapshots(
    tenants: DataFrame, objects: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return ``tenants`` with each ``obj_key`` and the ``run_days`` on which it was the latest snapshot at end of day.

    ``obj_key`` is null for days before the tenant's first snapshot.
    """
    snapshots = list_feed_snapshots(tenants, objects).withColumn(
        "day", F.to_date("last_modified")
    )
    latest_per_day = deduplicate_by_key(snapshots, [*FEED, "day"], newest_first())
    changes = latest_per_day.unionByName(
        get_distinct_feeds(tenants), allowMissingColumns=True
    )
    intervals = changes.withColumn(
        "replaced_on", F.lead("day").over(Window.partitionBy(FEED).orderBy("day"))
    )

    def is_active_on(day: Column) -> Column:
        return ~((day < F.col("day")) | (day >= F.col("replaced_on"))).eqNullSafe(True)

    run_days = F.filter(F.lit(list(days)).cast("array<date>"), is_active_on).alias(
        "run_days"
    )
    return beside_tenants(
        intervals.select(*FEED, "obj_key", run_days).filter(F.size("run_days") > 0),
        tenants,
    )


def build_step_intervals(
    snapshots: DataFrame, steps: DataFrame, hot: HotKeys
) -> DataFrame:
    """Merge consecutive ``snapshots`` with the same ``cpm`` into intervals per feed, ``price_idx`` and ``country``.

    An interval is valid from its first snapshot until the snapshot that ends it. This is a gaps-and-islands grouping:
    within an interval, the snapshot number and the row number among equal prices increase together, so their
    difference identifies the interval.
    """
    feed_window = SlicedWindow(FEED, ["last_modified"], hot)
    numbered = feed_window.add(
        snapshots,
        number=count_preceding(),
        replaced_at=min_following(F.col("last_modified")),
    )
    price_keys = [*FEED, "price_idx", "country", "cpm"]
    snapshot_steps = steps.join(numbered, "obj_key").withColumn(
        "cpm", cpm_text("price")
    )
    prices = snapshot_steps.select(
        *price_keys, "number", "last_modified", "replaced_at"
    )
    ranked_prices = SlicedWindow(price_keys, ["number"], hot).add(
        prices, earlier=count_preceding()
    )
    return ranked_prices.groupBy(
        *price_keys, (F.col("number") - F.col("earlier")).alias("run")
    ).agg(
        F.min("last_modified").alias("valid_from"),
        F.max_by("replaced_at", "number").alias("valid_to"),
        F.count("*").alias("snapshots"),
    )
