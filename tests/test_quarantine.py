"""Tests for the side outputs of ingestion jobs. The malformed inputs are synthetic."""

import pytest

from floorwright.plans.ingest import (
    audit_upload_ingest,
    percentile_ingest,
    snapshot_validation,
)
from floorwright.plans.unit_edits import apply_unit_updates, rollback_from_audit
from floorwright.sinks.tables import Table
from tests.compare import collect_sorted_rows
from tests.tables import edit, entry, record, make_snapshot, unit, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    objects = [
        make_snapshot(0, [record("de", 0.001), record(" ", 0.002)]),
        make_snapshot(24, [record("fr", 0.003)]),
        make_snapshot(25, "[{"),
        make_snapshot(
            1, [{"id": "u1", "bid_floors": []}], "readable.json", folder="uploads"
        ),
        make_snapshot(2, '{"id": "u1"}', "lone_object.json", folder="uploads"),
    ]
    units = [unit(1, "pilot_2", bid_floors=[entry("1.00", "de")], extra_json="kept")]
    updates = [edit(1, 0, name="renamed"), edit(2, 0, "unknown"), edit(2, 0, "unknown")]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        store_objects=objects,
        ad_units=units,
        unit_updates=updates,
    )


@pytest.mark.parametrize(
    ("job", "table", "columns", "rows"),
    [
        (
            snapshot_validation,
            "rejected_snapshots",
            ["verdict", "body"],
            [("MALFORMED", "[{")],
        ),
        (
            percentile_ingest,
            "quarantine",
            ["reason", "row_pos"],
            [("BLANK_COUNTRY", 1), ("MALFORMED", None)],
        ),
        (audit_upload_ingest, "rejected_uploads", ["body"], [('{"id": "u1"}',)]),
        (apply_unit_updates, "rejected_updates", ["update_id"], [(2,)]),
        (
            rollback_from_audit,
            "rollback_outbox",
            ["id", "bid_floors", "extra_json"],
            [("u1", [], "kept")],
        ),
    ],
)
def test_job_writes_side_output_table(
    spark, data_dir, tmp_path, job, table, columns, rows
):
    job(spark, data_dir, str(tmp_path))
    assert (
        collect_sorted_rows(Table(spark, str(tmp_path / table)).read(), *columns)
        == rows
    )


def test_daily_percentile_partition_can_be_read_independently(
    spark, data_dir, tmp_path
):
    percentile_ingest(spark, data_dir, str(tmp_path))
    (partition_dir,) = tmp_path.glob("percentiles/*/modified_day=2025-05-21")
    assert collect_sorted_rows(
        spark.read.parquet(str(partition_dir)), "country", "p10"
    ) == [("fr", 3.0)]
