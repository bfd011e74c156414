"""Tests for the command-line interface."""

import pytest

from floorwright.cli import main
from floorwright.jobs import discover_jobs
from floorwright.sinks.tables import Table
from tests.compare import collect_sorted_rows
from tests.tables import (
    PACKAGE,
    frame,
    record,
    make_snapshot,
    tenant,
    unit,
    write_tables,
    write_input_tree,
)

OBJECTS = [make_snapshot(0, [record("de", 0.3)])]
SINGLE_TENANT_ARGS = ["--customer-id", "1", "--app-id", "2", "--package-name", PACKAGE]


@pytest.fixture
def update(spark, tmp_path):
    input_root = write_input_tree(tmp_path / "in", OBJECTS, [unit(2, "pilot_2")])
    return ["update", "--input-root", input_root, "--output", str(tmp_path / "out")]


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )


def test_single_tenant_update_uses_rules_from_cli_options(
    spark, tmp_path, update, capsys
):
    assert main([*update, *SINGLE_TENANT_ARGS, "--cap", "250"]) == 0
    assert capsys.readouterr().out == "status: 1 OK\n"
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "out/outbox")).read(), "id", "bid_floors.cpm"
    ) == [("u2", ["150.00"])]


def test_single_tenant_update_fails_without_percentiles(update, capsys):
    assert main([*update, *SINGLE_TENANT_ARGS, "--platform", "ios"]) == 1
    assert "No percentiles JSON found" in capsys.readouterr().err


def test_multi_tenant_update_reports_failures_and_exits_zero(tmp_path, update, capsys):
    data_dir = write_tables(
        tmp_path / "data", tenants=[tenant(1), tenant(2, platform="ios")]
    )
    assert main([*update, "--tenants", f"{data_dir}/tenants.parquet"]) == 0
    assert capsys.readouterr().out == "status: 1 NO_PERCENTILES, 1 OK\n"


def test_update_from_tables_fails_without_units(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", store_objects=OBJECTS)
    assert (
        main(
            [
                "update",
                "--data-dir",
                data_dir,
                "--output",
                str(tmp_path / "out"),
                *SINGLE_TENANT_ARGS,
            ]
        )
        == 1
    )
    assert "NO_AD_UNITS" in capsys.readouterr().err


def test_update_rejects_incomplete_tenant_options(update):
    with pytest.raises(SystemExit):
        main([*update, "--customer-id", "1"])


@pytest.mark.parametrize("job", ["latest_snapshot", "snapshot_validation"])
def test_run_writes_result_under_job_name(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path / "data", tenants=[tenant()], store_objects=OBJECTS
    )
    assert (
        main(["run", job, "--data-dir", data_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "out" / job)).read(), "obj_key"
    ) == [(OBJECTS[0]["obj_key"],)]


def test_run_passes_options_only_to_jobs_that_accept_them(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        tenants=[tenant()],
        store_objects=OBJECTS,
        ad_units=[unit(2, "pilot_2")],
    )
    options = ["--data-dir", data_dir, "--output", str(tmp_path), "--caps", "250"]
    assert main(["run", "cap_sensitivity", *options]) == 0
    result_df = Table(spark, str(tmp_path / "cap_sensitivity")).read()
    assert collect_sorted_rows(result_df, "cap", "max_price") == [
        (250, 150.0),
        (500, 300.0),
    ]
    with pytest.raises(SystemExit):
        main(["run", "price_ladders", *options])


def test_stream_processes_available_data_and_exits(spark, tmp_path):
    frame(spark, "store_objects", OBJECTS).write.parquet(
        str(tmp_path / "store_objects.parquet")
    )
    assert (
        main(
            [
                "stream",
                "percentile_ingest",
                "--data-dir",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "out/percentiles")).read(), "country", "p10"
    ) == [("de", 300.0)]
