"""Tests for rerunning jobs against the output of a previous run."""

import json

import pytest
from pyspark.sql import functions as F

from floorwright.plans.floor_update import update_from_folder
from floorwright.plans.incremental import IncrementalFloors, incremental_floor_update
from floorwright.plans.ingest import object_retention_plan
from floorwright.plans.percentiles import (
    approx_trailing_percentiles,
    percentile_files_from_requests,
)
from floorwright.sinks.tables import Table
from tests.compare import collect_sorted_rows
from tests.tables import (
    make_ad_request,
    at,
    frame,
    record,
    make_snapshot,
    tenant,
    unit,
    write_tables,
    write_input_tree,
)

TENANTS = [tenant(app, app_id=app) for app in [1, 2, 3]]
UNITS = [unit(2, "pilot_2"), unit(3, "pilot_3")]
INITIAL_SNAPSHOTS = [
    make_snapshot(0, [record("de", 0.001, 0.002), record("fr", 0.003)], app_id=app)
    for app in [1, 2, 3]
]


class SimulatedInterruption(Exception):
    pass


def stop(wave):
    raise SimulatedInterruption


@pytest.fixture
def data(tmp_path_factory):
    def make_data_dir(*new_objects):
        objects = [*INITIAL_SNAPSHOTS, *new_objects]
        return write_tables(
            tmp_path_factory.mktemp("data"),
            tenants=TENANTS,
            ad_units=UNITS,
            store_objects=objects,
        )

    return make_data_dir


def test_incremental_run_reprocesses_only_tenants_with_new_files(spark, data, tmp_path):
    output_dir = str(tmp_path)
    updated_dir = data(
        make_snapshot(1, [record("de", 0.001, 0.005), record("us", 0.004)], app_id=1),
        make_snapshot(1, "", app_id=2),
    )
    assert (
        collect_sorted_rows(
            incremental_floor_update(spark, data(), output_dir), "change_kind"
        )
        == [("INSERT",)] * 9
    )
    assert collect_sorted_rows(
        incremental_floor_update(spark, updated_dir, output_dir)
    ) == [
        (1, 0, "fr", "DELETE", "3.00", None),
        (1, 0, "us", "INSERT", None, "4.00"),
        (1, 1, "de", "UPDATE", "2.00", "5.00"),
    ]
    assert incremental_floor_update(spark, updated_dir, output_dir).isEmpty()
    state = IncrementalFloors(spark, output_dir)
    assert collect_sorted_rows(state.seen.written_in(1), "tenant_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        state.floors.read().filter(F.col("country") == "fr"), "tenant_id"
    ) == [(2,), (3,)]


def test_archiving_is_idempotent(spark, data, tmp_path):
    data_dir = data(make_snapshot(337, [], app_id=1))
    for _ in range(2):
        object_retention_plan(spark, data_dir, str(tmp_path))
    archive_df = Table(spark, str(tmp_path / "archive"), keys=["obj_key"]).read()
    assert collect_sorted_rows(archive_df, "obj_key", "body") == [
        (INITIAL_SNAPSHOTS[0]["obj_key"], INITIAL_SNAPSHOTS[0]["body"])
    ]


def test_trailing_percentiles_update_incrementally_from_daily_requests(spark, tmp_path):
    for day, revenue in [(0, 0.001), (6, 0.002), (7, 0.003)]:
        data_dir = write_tables(
            tmp_path / str(day), ad_requests=[make_ad_request(day, 24 * day, revenue)]
        )
        trailing_df = approx_trailing_percentiles(
            spark, data_dir, str(tmp_path / "out")
        )
    stats = [
        row[1:]
        for row in collect_sorted_rows(trailing_df, "end_day", "samples", "p10", "p90")
    ]
    assert stats == [(1, 0.001, 0.001), (2, 0.001, 0.002), (2, 0.002, 0.003)]


def test_floor_job_reads_percentile_files_generated_from_requests(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        ad_requests=[make_ad_request(cpm, 0, cpm / 1000) for cpm in range(1, 11)],
    )
    root = write_input_tree(tmp_path / "store", [], UNITS)
    for _ in range(2):
        percentile_files_from_requests(spark, data_dir, root)
    (percentile_file,) = (tmp_path / "store/percentile").rglob("*.json")
    assert [row["samples"] for row in json.loads(percentile_file.read_text())] == [10]
    configurations_df = update_from_folder(
        root, str(tmp_path / "out"), frame(spark, "tenants", [tenant()])
    )
    assert collect_sorted_rows(configurations_df, "ad_unit_id", "bid_floors.cpm") == [
        ("u2", ["1.00"]),
        ("u3", ["2.00"]),
    ]
