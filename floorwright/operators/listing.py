"""Select percentile files by object key and modification time, before reading their content."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorwright.functions.object_keys import feed_file_name, is_snapshot, newest_first
from floorwright.functions.times import moment
from floorwright.operators.rows import (
    estimated_bytes,
    repartition_for_compute,
    estimate_num_partitions,
)
from floorwright.operators.skew import HotKeys, is_large, salted_join
from floorwright.operators.tenants import beside_tenants, get_distinct_feeds
from floorwright.schemas import APP_KEY, FEED

# Parsed files expand to dozens of times their stored size as steps and floor entries, which each task has to sort.
_PARSED_BYTES_PER_TASK = 4 << 20


def max_last_modified(objects: DataFrame) -> Column:
    """Return the maximum ``last_modified`` as a scalar subquery, for use as the object store's current time."""
    return objects.agg(F.max("last_modified")).scalar()


def find_hot_apps(objects: DataFrame) -> HotKeys:
    """Detect hot app keys in a DataFrame of objects or of rows derived from them."""
    return HotKeys.of(objects, APP_KEY)


def with_feeds(
    snapshot_rows: DataFrame, tenants: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join each row to every feed that matches its snapshot, adding the feed's ``platform`` and ``ad_type``."""
    joined = salted_join(
        snapshot_rows,
        get_distinct_feeds(tenants),
        APP_KEY,
        spread_by="obj_key",
        hot=hot,
    )
    return joined.filter(F.col("obj_key").endswith(feed_file_name()))


def list_feed_snapshots(
    tenants: DataFrame, objects: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return the feed, ``obj_key`` and ``last_modified`` for every snapshot of every feed in use."""
    return with_feeds(objects.filter(is_snapshot()), tenants, hot).select(
        *FEED, "obj_key", "last_modified"
    )


def deduplicate_by_modified_time(snapshots: DataFrame) -> DataFrame:
    """Keep one snapshot per feed and ``last_modified``, treating the smallest ``obj_key`` as the latest."""
    return snapshots.groupBy(*FEED, "last_modified").agg(
        F.min("obj_key").alias("obj_key")
    )


def get_latest_snapshots(tenants: DataFrame, objects: DataFrame) -> DataFrame:
    """Return ``tenants`` with a ``snapshots`` count and the latest ``obj_key`` and ``last_modified`` (null if none)."""
    latest = F.min_by(F.struct("obj_key", "last_modified"), F.struct(*newest_first()))
    per_feed = (
        list_feed_snapshots(tenants, objects)
        .groupBy(FEED)
        .agg(F.count("*").alias("found"), latest.alias("newest"))
    )
    joined = beside_tenants(per_feed, tenants, "left")
    return joined.select(
        *tenants.columns, F.zeroifnull("found").alias("snapshots"), "newest.*"
    )


def fetch_bodies(objects: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Return ``obj_key`` and ``body`` for the objects whose key is in ``requested_keys``.

    The result is partitioned by key, so parsing and building ladders and floor lists need no further shuffle.
    """
    bodies = objects.select("obj_key", "body")
    return repartition_for_compute(
        bodies.join(requested_keys, "obj_key", "semi"), "obj_key", scan=bodies
    )


def fetch_latest_bodies(objects: DataFrame, choices: DataFrame) -> DataFrame:
    """Run `fetch_bodies` for ``choices``, which holds materialized rows from `get_latest_snapshots`.

    If ``choices`` is too large to broadcast, the join would shuffle every body in the store. Only an app's latest file
    of each name can have been selected, so a top-1 window filter is added, which Spark applies before the shuffle.
    For a large store, the scan also prunes data older than the earliest selected snapshot.
    """
    if is_large(objects):
        min_modified = choices.agg(F.min("last_modified")).first()[0]
        objects = objects.filter(
            F.col("last_modified") >= moment(min_modified)
            if min_modified
            else F.lit(False)
        )
    if (
        not is_large(choices)
        or not choices.filter(feed_file_name().contains("/")).isEmpty()
    ):
        return fetch_bodies(objects, choices)
    file_name_window = Window.partitionBy(
        *APP_KEY, F.substring_index("obj_key", "/", -1)
    ).orderBy(newest_first())
    ranked = objects.filter(is_snapshot()).withColumn(
        "recency", F.row_number().over(file_name_window)
    )
    return fetch_bodies(
        ranked.filter(F.col("recency") == 1), choices.select("obj_key").distinct()
    )


def repartition_by_file(snapshots: DataFrame) -> DataFrame:
    """Repartition stored snapshots by key, like `fetch_bodies`, while they are still one compact row per file.

    The partition count grows with the input to keep task size bounded, regardless of the shuffle partitions setting.
    """
    return snapshots.repartition(
        max(
            estimate_num_partitions(snapshots),
            estimated_bytes(snapshots) // _PARSED_BYTES_PER_TASK,
        ),
        "obj_key",
    )
