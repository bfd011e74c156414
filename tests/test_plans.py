"""Tests for the physical plan properties that determine how jobs scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from floorwright.jobs import discover_jobs
from floorwright.operators.ladders import build_floor_lists, build_snapshot_ladders
from floorwright.operators.listing import repartition_by_file
from floorwright.operators.records import is_usable, parse_snapshots
from floorwright.plans.floor_update import (
    eligible_units,
    latest_snapshot,
    build_latest_run,
)
from floorwright.plans.unit_edits import unit_lookup_batch
from floorwright.sources.inputs import InputTables


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_latest_snapshot_prunes_body_column(large, sample_dir):
    assert "body" not in get_query_plan(latest_snapshot(large, sample_dir))


def test_eligible_units_prunes_document_columns(large, sample_dir):
    assert not re.search(
        "bid_floors|extra_json", get_query_plan(eligible_units(large, sample_dir))
    )


def test_lookup_filter_is_pushed_down_to_scan(large, sample_dir):
    assert "EqualTo(doc_kind,ad_unit)" in get_query_plan(
        unit_lookup_batch(large, sample_dir)
    )


def test_building_floor_lists_from_files_shuffles_once(large, sample_dir):
    floor_lists_df = build_floor_lists(
        build_snapshot_ladders(
            parse_snapshots(repartition_by_file(InputTables(large, sample_dir).objects))
        )
    )
    assert get_plan_operators(floor_lists_df).count("Exchange") == 1


def test_superseded_files_in_large_store_are_dropped_before_shuffle(
    strained, sample_dir
):
    operators = get_plan_operators(build_latest_run(strained, sample_dir).snapshots)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_filtering_parsed_files_does_not_reparse_json(large, sample_dir):
    parsed_df = parse_snapshots(InputTables(large, sample_dir).objects)
    assert get_query_plan(parsed_df.filter(is_usable())).count(
        "from_json"
    ) == get_query_plan(parsed_df).count("from_json")


@pytest.mark.parametrize(
    "name",
    [
        "unit_configurations",
        "floor_compliance",
        "floors_from_requests",
        "cap_sensitivity",
    ],
)
def test_large_tables_avoid_broadcasts_cross_joins_single_partitions_and_python_udfs(
    large, sample_dir, name
):
    plan = get_query_plan(discover_jobs()[name](large, sample_dir))
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|EvalPython", plan)
