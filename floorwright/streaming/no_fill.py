"""Alerts on runs of consecutive unfilled requests per ad unit and country, which suggest a floor is set too high.

Runs are ordered by event time, but requests arrive up to a day late, so a delayed fill can still split a recent run.
The job therefore keeps one state row per request for the last day and compacts older requests into at most one row per
unit and country. Both kinds of row are *segments*: zero or more unfilled requests, optionally followed by a fill.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorwright.functions.text import has_text
from floorwright.functions.times import hours
from floorwright.operators.requests import applied_floor, is_paid
from floorwright.operators.skew import HotKeys
from floorwright.operators.sliced_window import (
    SlicedWindow,
    all_rows,
    max_preceding,
    sum_preceding,
)
from floorwright.sources.inputs import InputTables
from floorwright.streaming.job import MAX_DELAY_HOURS, StreamJob, is_within_max_delay
from floorwright.streaming.replay import replay
from floorwright.workspace import new_shared_path

MIN_RUN_LENGTH = 5

_PLACEMENT_KEY = ["ad_unit_id", "country"]
_ALERT_COLUMNS = [
    "first_request_id",
    *_PLACEMENT_KEY,
    "started_at",
    "ended_at",
    "run_length",
    "min_floor",
    "recovered",
]

# Event-time order, with tiebreakers that make duplicates adjacent.
_EVENT_TIME_ORDER = ["started_at", "first_request_id", "recovered", "min_floor"]
_SORT_COLUMNS = [*_EVENT_TIME_ORDER, "received_at"]

# Small enough for a task to sort in memory.
_ROWS_PER_TASK = 500_000


class NoFillAlerts(StreamJob):
    """Appends finalized runs to ``final_alerts`` and upserts runs that can still change into ``open_alerts``.

    Each batch recomputes only the placements it has requests for. A request behind its placement's watermark, because
    its file was out of order or redelivered, is routed to ``late``.
    """

    def __init__(self, spark: SparkSession, output: str, interval: str | None = None):
        super().__init__(spark, output, interval)
        self.stretches = self._table("stretches", keys=_PLACEMENT_KEY)
        self.final_alerts = self._table("final_alerts")
        self.open_alerts = self._table("open_alerts", keys=_PLACEMENT_KEY)
        self.late = self._table("late", keys=["request_id"])

    def start(self, requests: DataFrame) -> list[StreamingQuery]:
        has_placement_and_floor = (
            F.col("ad_unit_id").isNotNull()
            & has_text("country")
            & applied_floor().isNotNull()
        )
        is_unfilled = ~is_paid()
        segments = requests.filter(
            has_placement_and_floor & is_within_max_delay()
        ).select(
            F.col("request_id").alias("first_request_id"),
            "ad_unit_id",
            F.lower("country").alias("country"),
            F.col("requested_at").alias("started_at"),
            F.when(is_unfilled, F.col("requested_at")).alias("ended_at"),
            is_unfilled.cast("bigint").alias("run_length"),
            F.when(is_unfilled, F.col("floor_cpm")).alias("min_floor"),
            is_paid().alias("recovered"),
            "received_at",
        )
        return [self._each_batch("no_fill", segments, self._extend_runs)]

    def result(self) -> DataFrame:
        """Return all final and open alerts. ``recovered`` indicates whether a fill has ended the run."""
        next_batch_id = self.open_alerts.next_version()
        open_alerts = self.open_alerts.read().dropna(subset="first_request_id")
        return self.final_alerts.read(before=next_batch_id).unionByName(open_alerts)

    def _extend_runs(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch of requests into the stored segments and update the alerts.

        Segments carry their placement's watermark in ``horizon``: no request that arrives in order can precede it.
        The request that set the watermark stays open, so the upsert always has a segment to overwrite the placement's
        old ones. In ``open_alerts``, a tombstone (a row with no request ID) does the same for placements that may have
        had an alert.
        """
        is_final = F.col("final")
        schema_template = batch.withColumns(
            {"final": F.lit(False), "horizon": F.col("received_at")}
        )
        open_segments = (
            self.stretches.read_with_replaced(batch_id, schema_template)
            .filter(~is_final)
            .select(*_ALERT_COLUMNS, "horizon", "commit")
        )
        updated_segments = _recompute_segments(
            batch.unionByName(open_segments, allowMissingColumns=True)
        )
        committed = self.stretches.upsert(updated_segments, batch_id).written_in(
            batch_id
        )

        late_requests = committed.dropna(subset="late_at").select(
            *_ALERT_COLUMNS, F.col("late_at").alias("received_at")
        )
        self.late.upsert(
            late_requests.withColumnRenamed("first_request_id", "request_id"), batch_id
        )
        self.final_alerts.append(
            committed.filter(is_final).select(_ALERT_COLUMNS), batch_id
        )
        open_runs = _merge_segments(
            committed.filter(~is_final).groupBy(*_PLACEMENT_KEY, "run")
        )
        alerts = open_runs.filter(F.col("run_length") >= MIN_RUN_LENGTH).select(
            _ALERT_COLUMNS
        )
        tombstones = (
            committed.filter("may_have_alerted").select(_PLACEMENT_KEY).distinct()
        )
        self.open_alerts.upsert(
            alerts.unionByName(tombstones, allowMissingColumns=True), batch_id
        )


def stream_no_fill_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on every run of five or more consecutive unfilled requests for an ad unit and country."""
    job = NoFillAlerts(spark, output or new_shared_path(spark, "no-fill"))
    columns = [
        "request_id",
        "requested_at",
        "received_at",
        *_PLACEMENT_KEY,
        "floor_cpm",
        "revenue",
    ]
    return replay(
        job, "received_at", InputTables(spark, data_dir).requests.select(columns)
    )


def _recompute_segments(df: DataFrame) -> DataFrame:
    """Recompute the segments of each placement that has new requests in ``df``.

    ``df`` contains new requests (with ``received_at``) and stored segments (with ``commit``). Rows of non-skewed
    placements are shuffled once, and all steps reuse that partitioning.
    """
    aggregations = {
        "last_received": F.max("received_at"),
        "folded_until": F.max("horizon"),
        "last_commit": F.max("commit"),
        "unsold_before": F.sum(
            F.when(F.col("commit").isNotNull(), F.col("run_length"))
        ),
    }
    hot_keys = HotKeys.among_many(df, _PLACEMENT_KEY)
    non_skewed_rows = df if hot_keys.found is None else hot_keys.match(df, "anti")
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // _ROWS_PER_TASK
    )
    placement_window = all_rows(Window.partitionBy(_PLACEMENT_KEY), _SORT_COLUMNS)
    repartitioned = non_skewed_rows.repartition(num_partitions, *_PLACEMENT_KEY)
    with_stats = repartitioned.withColumns(
        {name: expr.over(placement_window) for name, expr in aggregations.items()}
    )
    segments = _compact_to_watermark(with_stats, HotKeys(_PLACEMENT_KEY, None))
    if hot_keys.found is None:
        return segments
    skewed_rows = hot_keys.match(df, "semi")
    placement_stats = skewed_rows.groupBy(_PLACEMENT_KEY).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return segments.unionByName(
        _compact_to_watermark(
            skewed_rows.join(F.broadcast(placement_stats), _PLACEMENT_KEY), hot_keys
        )
    )


def _compact_to_watermark(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Drop superseded and duplicate rows, number the runs, and compact segments before each placement's new watermark.

    A late request passes through as a separate row, with its arrival time in ``late_at``. It belongs to no run, so it
    is neither final nor open, and its ``final`` column is null.
    """
    started_at = F.col("started_at")
    commit = F.col("commit")
    late_at = F.col("late_at")
    is_final = F.col("final")
    current_rows = df.filter(
        F.col("last_received").isNotNull()
        & (commit.isNull() | (commit == F.col("last_commit")))
    )
    with_watermark = current_rows.select(
        *_ALERT_COLUMNS,
        "received_at",
        F.when(started_at < F.col("folded_until"), F.col("received_at")).alias(
            "late_at"
        ),
        F.greatest(
            F.col("last_received") - hours(MAX_DELAY_HOURS), "folded_until"
        ).alias("horizon"),
        (F.col("unsold_before") >= MIN_RUN_LENGTH).alias("may_have_alerted"),
    )
    dedup_key = F.struct(*_EVENT_TIME_ORDER, "late_at")
    ends_run = (F.col("recovered") & late_at.isNull()).cast("int")
    numbered = SlicedWindow(_PLACEMENT_KEY, _SORT_COLUMNS, hot_keys).add(
        with_watermark, run=sum_preceding(ends_run), last=max_preceding(dedup_key)
    )
    uncompacted_id = F.when(
        (started_at >= F.col("horizon")) | late_at.isNotNull(),
        F.col("first_request_id"),
    )
    deduplicated = numbered.filter(~dedup_key.eqNullSafe(F.col("last"))).withColumn(
        "own_row", uncompacted_id
    )
    compacted = _merge_segments(
        deduplicated.groupBy(
            *_PLACEMENT_KEY, "run", "own_row", "late_at", "horizon", "may_have_alerted"
        )
    )
    flagged = compacted.withColumn(
        "final",
        F.when(late_at.isNull(), F.col("own_row").isNull() & F.col("recovered")),
    )
    return flagged.filter(
        late_at.isNotNull() | ~is_final | (F.col("run_length") >= MIN_RUN_LENGTH)
    ).drop("own_row")


def _merge_segments(segments: GroupedData) -> DataFrame:
    first_request = F.min(F.struct("started_at", "first_request_id"))
    return segments.agg(
        first_request["first_request_id"].alias("first_request_id"),
        first_request["started_at"].alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("run_length").alias("run_length"),
        F.min("min_floor").alias("min_floor"),
        F.some("recovered").alias("recovered"),
    )
