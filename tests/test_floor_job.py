"""Tests for the floor job, using examples small enough to verify by hand."""

import json

import pytest

from floorwright.operators.floors import merge_floors, build_update_payloads
from floorwright.plans.floor_run import FloorRun, TenantRunError
from floorwright.plans.floor_update import update_from_folder
from floorwright.plans.step_limit import step_limited_floor_update
from floorwright.reports.floor_lists import floor_change_plan
from floorwright.rules import DEFAULT_RULES, FloorRules
from floorwright.sinks.tables import Table
from tests.compare import collect_sorted_rows
from tests.tables import (
    document,
    entry,
    frame,
    record,
    make_snapshot,
    tenant,
    unit,
    write_input_tree,
)

AUDIT_FILE = "audit/percentile/1/2/uploads/ad_unit_configurations_android_reward.json"


def make_floor_run(spark, objects, units=(), tenants=(tenant(),), rules=DEFAULT_RULES):
    tables = {"tenants": tenants, "store_objects": objects, "ad_units": units}
    return FloorRun.from_tables(
        *(frame(spark, name, list(rows)) for name, rows in tables.items()), rules
    )


def test_publish_writes_status_payloads_units_and_audit_copy(spark, tmp_path):
    records = [record("us", 0.5, 0.6), record("gb", 0.4)]
    objects = [
        make_snapshot(0, records, folder="2025-05-10"),
        make_snapshot(0, [record("jp", 0.1)], folder="2025-05-11"),
    ]
    units = [
        unit(number, f"pilot_{number}", extra_json='{"a":  1}', bid_floors=[])
        for number in [1, 2, 3, 4]
    ]
    expected_floors = {
        "u2": [entry("500.00", "us", group="US"), entry("400.00", "gb", group="GB")],
        "u3": [entry("400.00", "us", group="US")],
    }

    for _ in range(2):
        make_floor_run(spark, objects, units).publish(str(tmp_path))

    def read_output(table_name, *columns):
        return collect_sorted_rows(
            Table(spark, str(tmp_path / table_name)).read(), *columns
        )

    assert read_output("status") == [(1, "OK", objects[0]["obj_key"], 3, 2)]
    assert read_output("outbox", "id", "bid_floors", "extra_json") == [
        (*item, '{"a":  1}') for item in expected_floors.items()
    ]
    assert read_output("units", "id", "set_by_tenant") == [
        ("u1", None),
        ("u2", 1),
        ("u3", 1),
        ("u4", None),
    ]
    audit_docs = json.loads((tmp_path / AUDIT_FILE).read_text())
    assert [(doc["id"], doc["bid_floors"]) for doc in audit_docs] == [
        *expected_floors.items(),
        ("u4", []),
    ]
    assert audit_docs[0]["disabled"] is None


def test_latest_snapshot_uses_modification_time_and_excludes_audit_copies(spark):
    objects = [
        make_snapshot(1, [], folder="2025-05-30"),
        make_snapshot(2, [], "rerun_android_reward.json", folder="2025-05-01"),
        make_snapshot(
            3, [], "ad_unit_configurations_android_reward.json", folder="uploads"
        ),
        make_snapshot(4, [], "android/reward.json"),
        make_snapshot(5, [], app_id=22),
    ]
    run = make_floor_run(
        spark,
        objects,
        tenants=[tenant(1, platform=None, ad_type=None), tenant(2, ad_type="REWARD")],
    )
    assert collect_sorted_rows(run.tenants, "tenant_id", "obj_key") == [
        (1, objects[1]["obj_key"]),
        (2, None),
    ]


def test_large_object_store_supports_platform_with_path_separator(strained):
    objects = [
        make_snapshot(1, [record("de", 0.001)], folder="tv"),
        make_snapshot(2, [record("de", 0.002)]),
    ]
    run = make_floor_run(
        strained, objects, tenants=[tenant(1), tenant(2, platform="tv/android")]
    )
    assert collect_sorted_rows(run.beside_tenants(run.steps), "tenant_id", "price") == [
        (1, 2.0),
        (2, 1.0),
    ]


def test_ladders_sort_whole_records_after_capping_and_skip_nulls(spark):
    records = [
        record("fr"),
        record("de", None, 0.001),
        record("de", 0.45),
        record("de", 0.9, None, 0.002),
    ]
    steps_df = make_floor_run(
        spark, [make_snapshot(0, [*records, record("fr", 0.003)])]
    ).steps
    assert collect_sorted_rows(
        steps_df, "country", "price_idx", "price", "country_pos"
    ) == [
        ("de", 0, 400.0, 1),
        ("de", 1, 2.0, 1),
        ("de", 2, 450.0, 1),
        ("de", 3, 1.0, 1),
        ("fr", 0, 3.0, 0),
    ]


def test_units_are_sorted_by_numeric_suffix_then_export_order(spark):
    names = [
        "pilot_10",
        "PILOT_9",
        "b_pilot_2",
        "a_pilot_02",
        "pilot_01",
        "pilot",
        "pilot_1",
        "other_3",
        None,
    ]
    ineligible_overrides = [
        {"customer_id": 9},
        {"package_name": None},
        {"ad_format": "inter"},
        {"ad_format": "reward "},
    ]
    units = [unit(position, name) for position, name in enumerate(names)]
    units += [
        unit(position, "pilot_3", **fields)
        for position, fields in enumerate(ineligible_overrides, 100)
    ]
    managed_units = collect_sorted_rows(
        make_floor_run(spark, [], units).managed, "unit_idx", "ad_unit_name"
    )
    assert managed_units == list(
        enumerate(
            ["pilot", "pilot_01", "b_pilot_2", "a_pilot_02", "PILOT_9", "pilot_10"]
        )
    )


def test_countries_are_grouped_by_rounded_price(spark):
    records = [
        record("us", 0.002),
        record("de", 0.001004),
        record("at", 0.001001),
        record("DE", 0.001),
    ]
    run = make_floor_run(spark, [make_snapshot(0, records)], [unit(2, "pilot_2")])
    expected = [
        entry("2.00", "us", group="US"),
        entry("1.00", "de", "at", "de", group="DE"),
    ]
    assert collect_sorted_rows(run.configurations(), "bid_floors") == [(expected,)]


def test_applies_custom_rules(spark):
    rules = FloorRules(
        cap=20.0, cap_setback=5.0, name_token="Auto", excluded_suffix="_0"
    )
    units = [unit(0, "auto_0"), unit(1, "auto_1"), unit(2, "pilot_2")]
    run = make_floor_run(
        spark, [make_snapshot(0, [record("de", 0.03, 0.04)])], units, rules=rules
    )
    assert collect_sorted_rows(run.country_floors(), "ad_unit_id", "cpm") == [
        ("u1", "15.00")
    ]


def test_duplicate_id_builds_payloads_from_first_ranked_unit_and_merges_last_write(
    spark,
):
    units = [unit(1, "pilot_3", id="same"), unit(2, "pilot_2", id="same")]
    run = make_floor_run(
        spark,
        [make_snapshot(0, [record("de", 0.001, 0.002)])],
        units,
        [tenant(1), tenant(2)],
    )
    configurations_df = run.configurations()
    assert (
        collect_sorted_rows(build_update_payloads(configurations_df, run.units), "name")
        == [("pilot_2",)] * 4
    )
    merged_rows = collect_sorted_rows(
        merge_floors(run.units, configurations_df),
        "name",
        "bid_floors.cpm",
        "set_by_tenant",
    )
    assert merged_rows == [("pilot_2", ["2.00"], 2), ("pilot_3", ["2.00"], 2)]


def test_tenant_stops_at_first_failed_validation_without_affecting_others(spark):
    valid_records = [record("de", 0.001)]
    objects = [make_snapshot(0, valid_records, app_id=app_id) for app_id in [2, 3, 5]]
    objects += [
        make_snapshot(1, "[{", app_id=2),
        make_snapshot(0, [record("de"), record(" ", 0.1)], app_id=4),
    ]
    tenants = [
        tenant(app_id, app_id=app_id, package_name="none") for app_id in [1, 2, 3]
    ]
    tenants += [tenant(app_id, app_id=app_id) for app_id in [4, 5]]
    run = make_floor_run(
        spark, objects, [unit(2, "pilot_2"), unit(3, "pilot_3")], tenants
    )
    assert collect_sorted_rows(
        run.statuses(), "tenant_id", "status", "configured_units"
    ) == [
        (1, "NO_PERCENTILES", 0),
        (2, "BAD_PERCENTILES", 0),
        (3, "NO_AD_UNITS", 0),
        (4, "NO_CONFIGURATIONS", 0),
        (5, "OK", 1),
    ]


@pytest.mark.parametrize(
    ("objects", "units", "message"),
    [
        ([], [unit(2, "pilot_2")], "No percentiles JSON found"),
        (
            [make_snapshot(0, "")],
            [unit(2, "pilot_2")],
            "android_reward.json, is broken",
        ),
        ([make_snapshot(0, [record("de", 0.001)])], [], "no eligible ad units"),
        ([make_snapshot(0, [record("de")])], [unit(2, "pilot_2")], "prices no country"),
    ],
)
def test_strict_run_raises_descriptive_error_before_publishing(
    spark, tmp_path, objects, units, message
):
    with pytest.raises(TenantRunError, match=message):
        make_floor_run(spark, objects, units).publish(str(tmp_path), strict=True)
    assert not {"outbox", "units", "audit"} & {path.name for path in tmp_path.iterdir()}


def test_folder_run_reads_latest_file_per_app(spark, tmp_path):
    objects = [
        make_snapshot(1, [record("de", 0.001)]),
        make_snapshot(
            2, json.dumps([record("de", 0.002)], indent=2), folder="a/deep/folder"
        ),
        make_snapshot(3, [record("de", 0.003)], app_id=22),
        make_snapshot(4, "", app_id=22),
    ]
    input_root = write_input_tree(tmp_path / "in put", objects, [unit(2, "pilot_2")])
    tenants_df = frame(
        spark, "tenants", [tenant(1), tenant(2, app_id=22), tenant(3, app_id=3)]
    )
    output_dir = tmp_path / "in put 2"
    assert collect_sorted_rows(
        update_from_folder(input_root, str(output_dir), tenants_df),
        "tenant_id",
        "bid_floors.cpm",
    ) == [(1, ["2.00"])]
    rejected_df = Table(spark, str(output_dir / "rejected_snapshots")).read()
    assert collect_sorted_rows(rejected_df, "obj_key", "verdict") == [
        (objects[3]["obj_key"], "MALFORMED")
    ]
    assert (output_dir / AUDIT_FILE).exists()


def test_folder_run_rejects_output_inside_input_root(spark, tmp_path):
    with pytest.raises(ValueError, match="outside the input root"):
        update_from_folder(
            str(tmp_path), f"file://{tmp_path}/out", frame(spark, "tenants", [])
        )


def test_folder_run_reads_units_from_service_response_arrays(spark, tmp_path):
    objects = [
        make_snapshot(0, [record("de", 0.001, 0.002)], customer_id=customer_id)
        for customer_id in (1, 2)
    ]
    input_root = write_input_tree(tmp_path / "in", objects, [])
    (tmp_path / "in/unit_lists").mkdir()
    (tmp_path / "in/unit_lists/1.json").write_text(
        json.dumps([document(1), document(2, id="z"), document(2)], indent=1)
    )
    tenants_df = frame(spark, "tenants", [tenant(1), tenant(2, customer_id=2)])
    configurations_df = update_from_folder(
        input_root, str(tmp_path / "out"), tenants_df
    )
    assert collect_sorted_rows(
        configurations_df, "unit_idx", "ad_unit_id", "bid_floors.cpm"
    ) == [
        (0, "z", ["1.00"]),
        (1, "u2", ["2.00"]),
    ]
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "out/rejected_listings")).read(), "customer_id"
    ) == [(2,)]


def test_step_limit_keeps_sample_floors_between_half_and_double_current_value(
    spark, sample_dir
):
    entries = collect_sorted_rows(
        step_limited_floor_update(spark, sample_dir),
        "tenant_id",
        "unit_idx",
        "countries",
        "cpm",
    )
    new_cpms = {
        (tenant_id, unit_idx, country): float(cpm)
        for tenant_id, unit_idx, countries, cpm in entries
        for country in countries
    }
    for *floor_key, old_cpm in collect_sorted_rows(
        floor_change_plan(spark, sample_dir),
        "tenant_id",
        "unit_idx",
        "country",
        "old_cpm",
    ):
        if old_cpm is not None and 0.01 <= old_cpm <= 500:
            assert old_cpm / 2 <= new_cpms[*floor_key] <= 2 * old_cpm
        else:
            assert new_cpms.get(tuple(floor_key), 0) <= 1
