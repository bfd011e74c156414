"""Streaming tests for late and duplicate records, and for recovery from a mid-batch crash."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from floorwright.expected_sql import expected_sql
from floorwright.schemas import MARKET_KEY
from floorwright.streaming.live import STREAMS, run_stream
from floorwright.streaming.percentile_files import stream_percentile_ingest
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.tables import (
    make_ad_request,
    make_arrow_table,
    at,
    edit,
    read_table,
    record,
    make_snapshot,
    tenant,
    unit,
)

ARRIVAL_TIME_COLUMNS = {
    "store_objects": "last_modified",
    "unit_updates": "received_at",
    "ad_requests": "received_at",
}


class StreamHarness:
    """Writes input files to a source directory and restarts the stream after each delivery."""

    def __init__(self, spark, folder: Path, stream: str, **static_tables):
        self.spark = spark
        self.folder = folder
        self.stream = stream
        self._write(**dict.fromkeys(ARRIVAL_TIME_COLUMNS, []), **static_tables)

    def deliver(self, **tables):
        self._write(**tables)
        return run_stream(
            self.spark, self.stream, str(self.folder / "data"), str(self.folder / "out")
        )

    def crash(self):
        """Simulate a crash just before the last batch commits by deleting each checkpoint's latest commit file."""
        for commits_dir in (self.folder / "out/checkpoints").glob("*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def _write(self, **tables):
        for table, rows in tables.items():
            table_dir = self.folder / "data" / f"{table}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows),
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
            )


@pytest.fixture(scope="module")
def after_a_crash(spark, awkward_dir, tmp_path_factory):
    """Run every stream over three deliveries, with a crash in the second. Return futures keyed by stream name."""
    static_tables = {
        table: read_table(awkward_dir, table) for table in ["tenants", "ad_units"]
    }
    folder = tmp_path_factory.mktemp("crashes")

    def read_arrivals(start_hour, end_hour):
        return {
            table: [
                row
                for row in read_table(awkward_dir, table)
                if at(start_hour) <= row[column] < at(end_hour)
            ]
            for table, column in ARRIVAL_TIME_COLUMNS.items()
        }

    def run_with_crash(stream):
        harness = StreamHarness(
            spark.newSession(), folder / stream, stream, **static_tables
        )
        harness.deliver(**read_arrivals(-100, 60))
        harness.deliver(**read_arrivals(60, 170))
        harness.crash()
        return harness.deliver(**read_arrivals(170, 1000))

    with ThreadPoolExecutor(5) as pool:
        return {stream: pool.submit(run_with_crash, stream) for stream in STREAMS}


def test_running_sample_counts_are_exact_after_crash_recovery(
    after_a_crash, awkward_dir
):
    actual_df = (
        after_a_crash["running_percentiles"]
        .result()
        .result()
        .select(*MARKET_KEY, "samples")
    )
    expected = run_sql(awkward_dir, expected_sql("percentile_files_from_requests"))
    assert_same_rows(actual_df.toArrow(), expected.select(actual_df.columns))


def test_percentile_ingest_rejects_replay_into_same_directory(
    spark, empty_dir, tmp_path
):
    stream_percentile_ingest(spark, empty_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        stream_percentile_ingest(spark, empty_dir, str(tmp_path))


def test_floor_refresh_ignores_malformed_and_stale_snapshots(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        "floor_refresh",
        tenants=[tenant()],
        ad_units=[unit(2, "pilot_2")],
    )
    harness.deliver(
        store_objects=[make_snapshot(5, [record("de", 0.001), record("fr", 0.002)])]
    )
    job = harness.deliver(
        store_objects=[make_snapshot(1, [record("de", 0.009)]), make_snapshot(9, "")]
    )
    assert collect_sorted_rows(job.result(), "country", "cpm") == [
        ("de", "1.00"),
        ("fr", "2.00"),
    ]
    job = harness.deliver(store_objects=[make_snapshot(6, [record("de", 0.003)])])
    assert collect_sorted_rows(job.result(), "country", "cpm") == [("de", "3.00")]
    assert collect_sorted_rows(job.outbox.read(), "batch_id", "bid_floors.cpm") == [
        (0, ["1.00", "2.00"]),
        (2, ["3.00"]),
    ]


def test_outage_opens_while_feed_is_idle_and_closes_on_next_snapshot(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "feed_outages", tenants=[tenant()])
    assert (
        harness.deliver(
            store_objects=[make_snapshot(0, []), make_snapshot(48, [], app_id=9)]
        )
        .result()
        .isEmpty()
    )
    assert collect_sorted_rows(
        harness.deliver(store_objects=[make_snapshot(49, [], app_id=9)]).result()
    ) == [(1, at(0), None, 49)]
    assert collect_sorted_rows(
        harness.deliver(store_objects=[make_snapshot(60, [])]).result()
    ) == [(1, at(0), at(60), 60)]


def test_late_update_is_applied_in_event_time_order(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "unit_updates", ad_units=[unit(1, "exported")]
    )
    newer_update = edit(1, 500, name="newer")
    unmatched_update = edit(3, 500, "unknown")
    harness.deliver(unit_updates=[newer_update, unmatched_update])
    job = harness.deliver(
        unit_updates=[
            newer_update,
            unmatched_update,
            edit(2, 0, name="older", disabled=True, received_at=at(501)),
        ]
    )
    assert collect_sorted_rows(
        job.result(), "name", "disabled", "updates_applied", "last_update_id"
    ) == [("newer", True, 2, 1)]
    assert collect_sorted_rows(job.rejected.read(), "update_id") == [(3,)]


def test_late_filled_request_retracts_open_alert(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "no_fill_alerts")
    job = harness.deliver(
        ad_requests=[make_ad_request(hour, hour, None) for hour in range(6)]
    )
    assert collect_sorted_rows(job.result(), "run_length", "recovered") == [(6, False)]
    assert (
        harness.deliver(
            ad_requests=[make_ad_request(9, 2.5, 0.002, received_at=at(20))]
        )
        .result()
        .isEmpty()
    )


def test_hourly_yield_deduplicates_and_quarantines_invalid_requests(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "hourly_unit_yield")
    initial_requests = [
        make_ad_request(1, 0.5, 0.002),
        make_ad_request(2, 0.5, 0.002, ad_unit_id=None),
    ]
    harness.deliver(ad_requests=initial_requests)
    late_requests = [
        make_ad_request(3, 0, None, received_at=at(24)),
        make_ad_request(4, 0, None, received_at=at(24.001)),
    ]
    job = harness.deliver(ad_requests=initial_requests + late_requests)
    assert collect_sorted_rows(job.result()) == [("u1", at(0), 2, 1, 0.002, 0.5)]
    assert collect_sorted_rows(job.set_aside.read(), "request_id") == [(2,), (4,)]


def test_update_file_four_days_late_is_applied_once(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "unit_updates", ad_units=[unit(1, "exported")]
    )
    harness.deliver(unit_updates=[edit(1, 100, name="newer")])
    for _ in range(2):
        job = harness.deliver(unit_updates=[edit(2, 0, name="older", disabled=True)])
    assert collect_sorted_rows(job.result(), "name", "disabled", "updates_applied") == [
        ("newer", True, 2)
    ]


@pytest.mark.parametrize(
    ("stream", "columns", "expected"),
    [
        ("running_percentiles", ["samples", "p10", "p90"], [(2, 0.001, 0.002)]),
        ("hourly_unit_yield", ["hour_start", "requests"], [(at(0), 1), (at(100), 1)]),
        (
            "update_impact",
            ["update_id", "requests_before", "requests_after"],
            [(1, 1, 0)],
        ),
    ],
)
def test_request_file_four_days_late_is_counted_once(
    spark, tmp_path, stream, columns, expected
):
    harness = StreamHarness(spark, tmp_path, stream)
    harness.deliver(
        ad_requests=[make_ad_request(1, 100, 0.002)],
        unit_updates=[edit(1, 24, bid_floors=[])],
    )
    for _ in range(2):
        job = harness.deliver(ad_requests=[make_ad_request(2, 0, 0.001)])
    assert collect_sorted_rows(job.result(), *columns) == expected


@pytest.mark.parametrize(
    "stream", ["no_fill_alerts", "price_jump_alerts", "feed_outages"]
)
def test_records_four_days_out_of_order_are_routed_to_late_table(
    spark, tmp_path, stream
):
    harness = StreamHarness(spark, tmp_path, stream, tenants=[tenant()])
    for hour in (100, 0):
        snapshot = make_snapshot(hour, [record("de", *[0.001] * 9)])
        job = harness.deliver(
            ad_requests=[make_ad_request(hour, hour, None)], store_objects=[snapshot]
        )
    assert collect_sorted_rows(
        job.late.read(), "started_at" if stream == "no_fill_alerts" else "last_modified"
    ) == [(at(0),)]


@pytest.mark.parametrize("stream", ["update_impact", "no_fill_alerts"])
def test_small_batch_after_large_batches_has_low_write_amplification(
    spark, tmp_path, stream
):
    def count_stored_rows():
        return sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "out").rglob("*.parquet")
        )

    harness = StreamHarness(spark, tmp_path, stream)
    for day in range(3):
        ids = range(6000 * day, 6000 * (day + 1))
        requests = [
            make_ad_request(i, i / 250, None, ad_unit_id=f"u{i % 500}") for i in ids
        ]
        updates = [edit(i, i / 250, f"u{i % 500}", bid_floors=[]) for i in ids[::7]]
        harness.deliver(ad_requests=requests, unit_updates=updates)
    row_count_before = count_stored_rows()
    harness.deliver(
        ad_requests=[make_ad_request(20_000 + i, 72, 0.001) for i in range(10)]
    )
    assert 0 < count_stored_rows() - row_count_before <= 30
