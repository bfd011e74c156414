"""Streaming jobs that monitor percentile feeds for price jumps and outages.

A feed's files should arrive in modification time order, with ties in the same batch. Redelivered or out-of-order files
would trigger false alerts, so they are routed to the ``late`` table instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorwright.functions.object_keys import newest_first
from floorwright.functions.prices import to_cpm
from floorwright.functions.times import hours, whole_hours_between
from floorwright.operators.listing import (
    list_feed_snapshots,
    find_hot_apps,
    max_last_modified,
    deduplicate_by_modified_time,
    with_feeds,
)
from floorwright.operators.records import (
    is_valid_snapshot,
    get_min_medians,
    parse_all_snapshots,
)
from floorwright.operators.rows import deduplicate_by_key
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.sliced_window import (
    SlicedWindow,
    max_preceding,
    min_following,
)
from floorwright.operators.tenants import fan_out_to_tenants, select_tenant_feeds
from floorwright.schemas import FEED, MARKET_KEY
from floorwright.sources.inputs import InputTables
from floorwright.streaming.job import StreamJob, cached
from floorwright.streaming.replay import replay
from floorwright.workspace import new_shared_path

JUMP_FACTOR = 2
SILENCE_HOURS = 48

_FEED_TIME_KEY = [*FEED, "last_modified"]


class PriceJumpAlerts(StreamJob):
    """Appends to ``alerts`` when a valid snapshot more than doubles or halves a country's last known median price."""

    def __init__(self, tenants: DataFrame, output: str, interval: str | None = None):
        super().__init__(tenants.sparkSession, output, interval)
        self.tenants = tenants
        self.last_medians = self._table("last_medians", keys=MARKET_KEY)
        self.alerts = self._table("alerts")
        self.late = self._table("late", keys=_FEED_TIME_KEY)

    def start(self, objects: DataFrame) -> list[StreamingQuery]:
        return [self._each_batch("jumps", objects, self._compare)]

    def result(self) -> DataFrame:
        """Return one alert per tenant, file and country, with the previous file's key and both prices."""
        return self.alerts.read()

    def _compare(self, objects: DataFrame, batch_id: int) -> None:
        hot_keys = find_hot_apps(objects)
        with cached(
            parse_all_snapshots(objects).filter(is_valid_snapshot()).drop("body")
        ) as valid_snapshots:
            files = deduplicate_by_modified_time(
                with_feeds(valid_snapshots, self.tenants, hot_keys)
            )
            medians = get_min_medians(valid_snapshots)
            state = self.last_medians.read(
                before=batch_id, like=files.join(medians, "obj_key")
            )
            on_time_files, late_files = _split_late_files(files, state, hot_keys)
            self.late.upsert(late_files, batch_id)
            with cached(on_time_files.join(medians, "obj_key")) as new_medians:
                history = state.join(
                    new_medians.select(MARKET_KEY).distinct(), MARKET_KEY, "semi"
                ).unionByName(new_medians)
                self.alerts.append(
                    _detect_price_jumps(history, self.tenants, hot_keys), batch_id
                )
                self.last_medians.upsert(
                    deduplicate_by_key(new_medians, MARKET_KEY, newest_first()),
                    batch_id,
                )


class FeedOutages(StreamJob):
    """Maintains ``outages``. An outage opens after two days without a file for a tenant and closes on the next file.

    Event time advances with the objects of all tenants, so an inactive feed is detected without an event of its own.
    """

    def __init__(self, tenants: DataFrame, output: str, interval: str | None = None):
        super().__init__(tenants.sparkSession, output, interval)
        self.tenants = tenants
        self.last_files = self._table("last_files", keys=FEED)
        self.outages = self._table("outages", keys=["tenant_id", "silent_since"])
        self.late = self._table("late", keys=_FEED_TIME_KEY)

    def start(self, objects: DataFrame) -> list[StreamingQuery]:
        return [self._each_batch("outages", objects.drop("body"), self._watch)]

    def result(self) -> DataFrame:
        """Return all outages so far. ``resumed_at`` is null for ongoing outages."""
        return self.outages.read()

    def _watch(self, listing: DataFrame, batch_id: int) -> None:
        last_modified = F.col("last_modified")
        hot_keys = find_hot_apps(listing)
        files = deduplicate_by_modified_time(
            list_feed_snapshots(self.tenants, listing, hot_keys)
        )
        state = self.last_files.read(before=batch_id, like=files.drop("obj_key"))
        on_time_files, late_files = _split_late_files(files, state, hot_keys)
        self.late.upsert(late_files, batch_id)
        with cached(on_time_files.drop("obj_key")) as new_files:
            feed_window = SlicedWindow(FEED, [last_modified], hot_keys)
            gaps = feed_window.add(
                state.unionByName(new_files), resumed_at=min_following(last_modified)
            )
            gap_end = F.coalesce("resumed_at", max_last_modified(listing))
            outages = gaps.filter(
                gap_end > last_modified + hours(SILENCE_HOURS)
            ).select(
                *FEED,
                last_modified.alias("silent_since"),
                "resumed_at",
                whole_hours_between(last_modified, gap_end).alias("silent_hours")
            )
            self.outages.upsert(fan_out_to_tenants(outages, self.tenants), batch_id)
            self.last_files.upsert(
                _get_last_modified_per_feed(new_files, "last_modified"), batch_id
            )


def stream_price_jump_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert as soon as a new percentile file changes a country's median price by more than a factor of two."""
    inputs = InputTables(spark, data_dir)
    job = PriceJumpAlerts(
        inputs.tenants, output or new_shared_path(spark, "price-jumps")
    )
    return replay(job, "last_modified", inputs.objects)


def stream_feed_outages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Open an alert when a tenant's percentile feed stops delivering files, and close it when delivery resumes."""
    inputs = InputTables(spark, data_dir)
    job = FeedOutages(inputs.tenants, output or new_shared_path(spark, "feed-outages"))
    return replay(job, "last_modified", inputs.objects.drop("body"))


def _get_last_modified_per_feed(df: DataFrame, output_column: str) -> DataFrame:
    return df.groupBy(FEED).agg(F.max("last_modified").alias(output_column))


def _split_late_files(
    files: DataFrame, state: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split ``files`` into (on-time, late). Late files are at or before their feed's high-water mark in ``state``."""
    is_late = (F.col("last_modified") <= F.col("seen_until")).eqNullSafe(True)
    joined = salted_join(
        files,
        _get_last_modified_per_feed(state, "seen_until"),
        FEED,
        "left",
        spread_by="last_modified",
        hot=hot_keys,
    )
    return joined.filter(~is_late).drop("seen_until"), joined.filter(is_late)


def _detect_price_jumps(
    medians: DataFrame, tenants: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    market_window = SlicedWindow(MARKET_KEY, ["last_modified"], hot_keys)
    with_previous = market_window.add(
        medians, previous=max_preceding(F.struct("last_modified", "obj_key", "p50"))
    )
    new_p50 = F.col("p50")
    previous_p50 = F.col("previous.p50")
    direction = F.when(new_p50 > previous_p50 * JUMP_FACTOR, "UP").when(
        new_p50 < previous_p50 / JUMP_FACTOR, "DOWN"
    )
    jumps = with_previous.filter(direction.isNotNull())
    return salted_join(
        jumps, select_tenant_feeds(tenants), FEED, spread_by="obj_key", hot=hot_keys
    ).select(
        "tenant_id",
        "obj_key",
        "country",
        F.col("previous.obj_key").alias("previous_key"),
        to_cpm(previous_p50).alias("previous_cpm"),
        to_cpm(new_p50).alias("new_cpm"),
        direction.alias("direction"),
    )
