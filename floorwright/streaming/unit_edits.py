"""Streaming jobs that apply ad unit edits and measure their impact on yield. Neither drops late rows by watermark."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorwright.functions.times import hour_start, hours, moment
from floorwright.operators.edits import (
    apply_net_changes,
    merge_net_changes,
    deduplicate_edits,
    compute_net_changes,
    find_unknown_unit_edits,
)
from floorwright.operators.requests import (
    YIELD_COLUMNS,
    paid_revenue,
    is_paid,
    yield_aggregates,
)
from floorwright.operators.rows import create_empty_df, bloom_prefilter
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.sliced_window import (
    SlicedWindow,
    sum_following,
    sum_preceding,
)
from floorwright.operators.units import deduplicate_units
from floorwright.plans.unit_edits import EDITED_UNIT_COLUMNS
from floorwright.schemas import UNIT_UPDATES_SCHEMA
from floorwright.sources.inputs import InputTables
from floorwright.streaming.job import StreamJob, is_within_max_delay
from floorwright.streaming.replay import replay
from floorwright.workspace import materialize, new_shared_path

_EDIT_COLUMNS = ["update_id", "ad_unit_id", "requested_at"]
_REQUEST_COLUMNS = [
    "request_id",
    "ad_unit_id",
    "requested_at",
    "received_at",
    "revenue",
]
_TRAFFIC_COLUMNS = ["ad_unit_id", "time", *YIELD_COLUMNS]
_HOURS_PER_DAY = 24

# Window boundaries, in days relative to the edit.
_BOUNDARY_DAY_OFFSETS = [-1, 0, 1]
_WINDOW_START_OFFSETS = {"before": -1, "after": 0}


class UnitUpdates(StreamJob):
    """Maintains ``units`` from edits that may be late or duplicated; edits to unknown ids go to ``rejected``.

    An edit's effect doesn't depend on earlier ones, so the state per unit is only the last write of each setting.
    """

    def __init__(self, units: DataFrame, output: str, interval: str | None = None):
        super().__init__(units.sparkSession, output, interval)
        self.exported = materialize(deduplicate_units(units))
        self.seen = self._log("seen_updates", "received_at")
        self.effects = self._table("effects", keys=["id"])
        self.units = self._table("units", keys=["id"])
        self.rejected = self._table("rejected_updates", keys=["update_id"])
        empty_changes = compute_net_changes(
            create_empty_df(self.spark, UNIT_UPDATES_SCHEMA)
        )
        self.units.replace(apply_net_changes(self.exported, empty_changes), version=0)

    def start(self, updates: DataFrame) -> list[StreamingQuery]:
        return [
            self._each_batch("units", updates, self._apply),
            self._each_batch("rejected", updates, self._reject),
        ]

    def result(self) -> DataFrame:
        """Return each unit's settings, number of applied edits and latest edit."""
        return self.units.read().select(EDITED_UNIT_COLUMNS)

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        batch_changes = compute_net_changes(
            self.seen.first_deliveries(updates, batch_id, "update_id")
        )
        existing = self.effects.read(before=batch_id, like=batch_changes).join(
            batch_changes.select("id"), "id", "semi"
        )
        merged = self.effects.upsert(
            merge_net_changes(batch_changes.unionByName(existing)), batch_id
        ).written_in(batch_id)
        self.units.upsert(
            apply_net_changes(self.exported, merged, how="inner"), version=batch_id + 1
        )

    def _reject(self, updates: DataFrame, batch_id: int) -> None:
        self.rejected.upsert(
            deduplicate_edits(find_unknown_unit_edits(updates, self.exported)), batch_id
        )


class UpdateImpact(StreamJob):
    """Maintains ``comparisons``: for each floor edit, its unit's yield in the 24 hours before and after.

    A stream-stream join would put a hot unit's requests in one partition and pair each with every nearby edit.
    Instead, each batch adds its own requests to the totals of the edits whose windows contain them. A new edit is
    backfilled from hourly totals, using individual requests only for the hours that contain a window boundary. The
    two streams can therefore progress independently.
    """

    def __init__(self, spark: SparkSession, output: str, interval: str | None = None):
        super().__init__(spark, output, interval)
        self.requests = self._log("requests", "hour")
        self.hourly_totals = self._log("hourly_totals", "hour")
        self.comparisons = self._table("comparisons", keys=_EDIT_COLUMNS)

    def start(self, requests: DataFrame, updates: DataFrame) -> list[StreamingQuery]:
        traffic = requests.filter(
            is_within_max_delay() & F.col("ad_unit_id").isNotNull()
        ).select(_REQUEST_COLUMNS)
        edits = updates.filter(
            is_within_max_delay() & F.col("bid_floors").isNotNull()
        ).select(_EDIT_COLUMNS)
        return [
            self._each_batch(
                "impact",
                traffic.unionByName(edits, allowMissingColumns=True),
                self._compare,
            )
        ]

    def result(self) -> DataFrame:
        """Return requests, paid requests and revenue before and after each edit."""
        return self.comparisons.read().drop("requested_at")

    def _compare(self, events: DataFrame, batch_id: int) -> None:
        event_time = F.col("requested_at")
        is_edit = F.col("update_id").isNotNull()
        requests = events.filter(~is_edit).select(
            *_REQUEST_COLUMNS, hour_start(event_time).alias("hour")
        )
        traffic = self._log_traffic(requests, batch_id)
        edits = events.filter(is_edit).select(_EDIT_COLUMNS).distinct()
        partial_totals = compute_yield_around_edits(
            create_empty_df(self.spark, edits.schema),
            create_empty_df(self.spark, traffic.schema),
        )
        min_time, max_time = events.agg(F.min(event_time), F.max(event_time)).first()
        if min_time:
            is_in_range = event_time.between(
                moment(min_time - timedelta(1)), moment(max_time + timedelta(1))
            )
            existing = materialize(
                self.comparisons.read(before=batch_id, like=partial_totals).filter(
                    is_in_range
                )
            )
            new_edits = materialize(edits.join(existing, _EDIT_COLUMNS, "anti"))
            deltas = compute_yield_around_edits(
                existing.select(_EDIT_COLUMNS).union(new_edits), traffic
            ).filter("requests_before + requests_after > 0")
            deltas = materialize(
                deltas.union(
                    compute_yield_around_edits(
                        new_edits,
                        self._earlier_traffic(new_edits, batch_id, like=requests),
                    )
                )
            )
            partial_totals = deltas.union(existing.join(deltas, _EDIT_COLUMNS, "semi"))
        aggregates = [
            F.sum(name).alias(name)
            for name in partial_totals.drop(*_EDIT_COLUMNS).columns
        ]
        self.comparisons.upsert(
            partial_totals.groupBy(_EDIT_COLUMNS).agg(*aggregates), batch_id
        )

    def _log_traffic(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Log deduplicated requests and their hourly totals, and return traffic for `compute_yield_around_edits`."""
        new_requests = self.requests.add_first_deliveries(
            requests, batch_id, "request_id", arrival="received_at"
        )
        self.hourly_totals.add(_aggregate_hourly_traffic(new_requests), batch_id)
        return _to_per_request_traffic(new_requests).select(_TRAFFIC_COLUMNS)

    def _earlier_traffic(
        self, edits: DataFrame, batch_id: int, like: DataFrame
    ) -> DataFrame:
        """Read earlier batches' traffic around ``edits``, using hourly totals where possible and deduplicating retries."""
        edit_hours = edits.agg(
            F.collect_set(hour_start(F.col("requested_at")))
        ).first()[0]
        boundary_hours = {
            hour + timedelta(day_offset)
            for hour in edit_hours
            for day_offset in _BOUNDARY_DAY_OFFSETS
        }
        if not boundary_hours or not batch_id:
            return create_empty_df(
                self.spark,
                _to_per_request_traffic(like).select(_TRAFFIC_COLUMNS).schema,
            )
        days = {hour.date() for hour in boundary_hours}
        is_boundary_hour = F.col("hour").isin([*map(moment, boundary_hours)])
        boundary_traffic = _to_per_request_traffic(
            self.requests.read(days, batch_id, like).filter(is_boundary_hour)
        )
        totals = self.hourly_totals.read(
            days, batch_id, _aggregate_hourly_traffic(like)
        ).filter(~is_boundary_hour)
        traffic = boundary_traffic.unionByName(
            totals.withColumnRenamed("hour", "time"), allowMissingColumns=True
        )
        join_keys = ["ad_unit_id"]
        hot_keys = HotKeys.among_many(traffic, join_keys)
        prefiltered = bloom_prefilter(traffic, edits, join_keys)
        matched = salted_join(
            prefiltered,
            edits.select(join_keys).distinct(),
            join_keys,
            "semi",
            spread_by="time",
            hot=hot_keys,
        )
        return materialize(
            matched.dropDuplicates(
                [*join_keys, "time", "request_id", "batch_id"]
            ).select(_TRAFFIC_COLUMNS)
        )


def compute_yield_around_edits(edits: DataFrame, traffic: DataFrame) -> DataFrame:
    """For each edit, sum its unit's ``traffic`` over the 24 hours before it and the 24 hours starting at it.

    A 24-hour window spans the end of one calendar day and the start of the next. Each edit therefore inserts three
    boundary rows, a day apart, into its unit's traffic and uses the daily running totals before and after each one.

    Args:
        traffic: ``requests``, ``paid`` and ``revenue`` by ``ad_unit_id`` and ``time``.
    """
    unit_day_keys = ["ad_unit_id", "day"]
    event_time = F.col("time")
    day_offset = F.col("mark")
    boundaries = (
        edits.withColumn("mark", F.explode(F.lit(_BOUNDARY_DAY_OFFSETS)))
        .withColumn("time", F.col("requested_at") + hours(_HOURS_PER_DAY) * day_offset)
        .withColumn("day", F.to_date(event_time))
    )
    traffic_with_day = traffic.withColumn("day", F.to_date(event_time))
    hot_keys = HotKeys.among_many(
        traffic_with_day.unionByName(boundaries, allowMissingColumns=True),
        unit_day_keys,
    )
    prefiltered = bloom_prefilter(traffic_with_day, boundaries, unit_day_keys)
    matched = salted_join(
        prefiltered,
        boundaries.select(unit_day_keys).distinct(),
        unit_day_keys,
        "semi",
        spread_by=event_time,
        hot=hot_keys,
    )
    if hot_keys.found is not None:
        # A sliced window scans its input several times, so materialize it to avoid recomputing the join.
        matched = materialize(matched)
    timeline = matched.unionByName(boundaries, allowMissingColumns=True)

    # Boundary rows sort before traffic with the same timestamp.
    running_totals = SlicedWindow(
        unit_day_keys, [event_time, day_offset.isNull()], hot_keys
    ).add(
        timeline,
        **{f"{name}_so_far": sum_preceding(F.col(name)) for name in YIELD_COLUMNS},
        **{f"{name}_to_come": sum_following(F.col(name)) for name in YIELD_COLUMNS},
    )

    def sum_window(start_offset: int, name: str) -> Column:
        return F.sum(
            F.when(day_offset == start_offset, F.col(f"{name}_to_come")).when(
                day_offset == start_offset + 1, F.col(f"{name}_so_far")
            )
        )

    aggregates = [
        sum_window(start_offset, name).alias(f"{name}_{window}")
        for window, start_offset in _WINDOW_START_OFFSETS.items()
        for name in YIELD_COLUMNS
    ]
    return (
        running_totals.filter(day_offset.isNotNull())
        .groupBy(_EDIT_COLUMNS)
        .agg(*aggregates)
    )


def stream_unit_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the ad unit table from a stream of partial edits that may be late or duplicated."""
    inputs = InputTables(spark, data_dir)
    return replay(
        UnitUpdates(inputs.units, output or new_shared_path(spark, "unit-stream")),
        "received_at",
        inputs.updates,
    )


def stream_update_impact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine the floor edit and request streams to compare each unit's yield before and after an edit."""
    inputs = InputTables(spark, data_dir)
    job = UpdateImpact(spark, output or new_shared_path(spark, "update-impact"))
    edits = inputs.updates.select(*_EDIT_COLUMNS, "received_at", "bid_floors")
    return replay(job, "received_at", inputs.requests.select(_REQUEST_COLUMNS), edits)


def _to_per_request_traffic(requests: DataFrame) -> DataFrame:
    measures = {
        "requests": F.lit(1).cast("bigint"),
        "paid": is_paid().cast("bigint"),
        "revenue": paid_revenue(),
    }
    return requests.withColumns(measures).withColumnRenamed("requested_at", "time")


def _aggregate_hourly_traffic(requests: DataFrame) -> DataFrame:
    return requests.groupBy("ad_unit_id", "hour").agg(*yield_aggregates())
