"""Run streaming jobs on files as they land in a data directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from floorwright.sources.inputs import InputStreams, InputTables
from floorwright.streaming.feed_alerts import FeedOutages, PriceJumpAlerts
from floorwright.streaming.job import StreamJob, await_all
from floorwright.streaming.no_fill import NoFillAlerts
from floorwright.streaming.percentile_files import FloorRefresh, PercentileIngest
from floorwright.streaming.request_metrics import HourlyUnitYield, RunningPercentiles
from floorwright.streaming.unit_edits import UnitUpdates, UpdateImpact


class _StreamSpec(NamedTuple):
    job: type[StreamJob]
    built_from: Callable[[InputTables], list[SparkSession | DataFrame]]
    follows: Callable[[InputStreams], list[DataFrame]]


STREAMS = {
    "percentile_ingest": _StreamSpec(
        PercentileIngest,
        lambda tables: [tables.spark],
        lambda streams: [streams.objects],
    ),
    "floor_refresh": _StreamSpec(
        FloorRefresh,
        lambda tables: [tables.tenants, tables.units],
        lambda streams: [streams.objects],
    ),
    "price_jump_alerts": _StreamSpec(
        PriceJumpAlerts,
        lambda tables: [tables.tenants],
        lambda streams: [streams.objects],
    ),
    "feed_outages": _StreamSpec(
        FeedOutages, lambda tables: [tables.tenants], lambda streams: [streams.objects]
    ),
    "unit_updates": _StreamSpec(
        UnitUpdates, lambda tables: [tables.units], lambda streams: [streams.updates]
    ),
    "update_impact": _StreamSpec(
        UpdateImpact,
        lambda tables: [tables.spark],
        lambda streams: [streams.requests, streams.updates],
    ),
    "hourly_unit_yield": _StreamSpec(
        HourlyUnitYield,
        lambda tables: [tables.spark],
        lambda streams: [streams.requests],
    ),
    "no_fill_alerts": _StreamSpec(
        NoFillAlerts, lambda tables: [tables.spark], lambda streams: [streams.requests]
    ),
    "running_percentiles": _StreamSpec(
        RunningPercentiles,
        lambda tables: [tables.spark],
        lambda streams: [streams.requests],
    ),
}


def run_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    interval: str | None = None,
) -> StreamJob:
    """Run a job from `STREAMS` until stopped if ``interval`` is set, otherwise until it has caught up."""
    spec = STREAMS[name]
    job = spec.job(*spec.built_from(InputTables(spark, data_dir)), output, interval)
    await_all(job.start(*spec.follows(InputStreams(spark, data_dir))))
    return job
