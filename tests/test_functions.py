"""Tests for column expressions, covering edge cases where built-in functions differ from what the jobs need."""

from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorwright.functions.floor_lists import differing_floors, floors_by_country
from floorwright.functions.json_text import (
    member_names,
    object_texts,
    to_json_object,
    parse_typed_object_array,
    set_member,
)
from floorwright.functions.object_keys import folder_date, is_snapshot
from floorwright.functions.prices import (
    apply_price_cap,
    cpm_number,
    cpm_text,
    is_amount,
)
from floorwright.functions.text import has_text, name_number
from floorwright.functions.times import hour_start, moment, whole_hours_between
from tests.tables import entry, frame, unit

VALUE_COL = "value"


def assert_expression_results(spark, data_type, build_expr, cases):
    result_df = spark.createDataFrame(
        [(value,) for value in cases], f"{VALUE_COL} {data_type}"
    ).select(build_expr(F.col(VALUE_COL)))
    assert dict(zip(cases, result_df.toArrow()[0].to_pylist())) == cases


def test_cpm_text_rounds_exact_binary_value(spark):
    rng = Random(0)
    near_ties = [rng.randrange(-1000, 500_000) / 1e6 * 1000 for _ in range(5000)]
    values = [
        0.125,
        0.375,
        2.675,
        1.005,
        0.005,
        -0.001,
        1234.5,
        -1e15,
        5e-324,
        float("-inf"),
        *near_ties,
    ]
    assert_expression_results(
        spark, "double", cpm_text, {value: f"{value:.2f}" for value in values}
    )


def test_price_above_cap_becomes_cap_minus_setback(spark):
    cases = {450.0: 450.0, 500.0: 500.0, 500.01: 400.0, -3.0: -3.0, None: None}
    assert_expression_results(
        spark, "double", lambda cpm: apply_price_cap(cpm, 500.0, 100.0), cases
    )


def test_cpm_number_parses_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["1.", ".5", "+1", "1e2", " 1", "1\n", "١", "", "NaN", None]
    )
    assert_expression_results(
        spark,
        "string",
        cpm_number,
        {"1.50": 1.5, "-2": -2.0, "007": 7.0, **invalid_cases},
    )


def test_amounts_are_finite_and_positive(spark):
    assert_expression_results(
        spark,
        "double",
        is_amount,
        {1e-9: True, 0.0: False, float("nan"): False, float("inf"): False},
    )


def test_unicode_whitespace_is_blank(spark):
    blank_cases = dict.fromkeys(
        ["", " ", "\t\n", "\xa0", " ", "\x85", "\x1c\x1f"], False
    )
    assert_expression_results(
        spark, "string", has_text, {" de": True, "​": True, None: None, **blank_cases}
    )


def test_name_number_extracts_numeric_suffix_of_any_length(spark):
    zero_cases = dict.fromkeys(["a", "a_", "a_000", "a_7\n", "a_٧", "a7"], "0")
    assert_expression_results(
        spark,
        "string",
        name_number,
        {"a_3_12": "12", "a_007": "7", "a_" + "9" * 50: "9" * 50, **zero_cases},
    )


def test_is_snapshot_excludes_audit_copies(spark):
    cases = {
        "p/1/2/d/ios_inter.json": True,
        "p/1/2/uploads/ios_inter.json": False,
        "p/1/2/d/ios_inter.JSON": False,
    }
    keys_df = spark.createDataFrame([(key,) for key in cases], "obj_key string")
    assert dict(keys_df.select("obj_key", is_snapshot()).collect()) == cases


def test_folder_date_requires_valid_iso_date(spark):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2025-02-29", "2025-5-1", "2025-05-01T1", "2025"]),
    }
    keys_df = spark.createDataFrame(
        [(folder, f"p/1/2/{folder}/f.json") for folder in cases], ["folder", "obj_key"]
    )
    assert dict(keys_df.select("folder", folder_date()).collect()) == cases


def test_time_functions_ignore_session_timezone_dst(strained):
    start_ts = moment(datetime(2025, 3, 8, 2, 30))
    dst_gap_ts = moment(datetime(2025, 3, 9, 2, 30))
    actual = (
        strained.range(1)
        .select(
            whole_hours_between(start_ts, dst_gap_ts),
            dst_gap_ts,
            hour_start(dst_gap_ts),
        )
        .first()
    )
    assert tuple(actual) == (24, datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2))


def test_floors_by_country_uses_first_parseable_include_entry(spark):
    floors = [
        None,
        entry("9", "de", kind="EXCLUDE"),
        entry("x", "de"),
        entry("3", "DE", None),
        entry("1", "de", " de"),
    ]
    units_df = frame(spark, "ad_units", [unit(1, "a", bid_floors=floors), unit(2, "b")])
    with_floors, without_floors = (
        row[0]
        for row in units_df.select(floors_by_country(F.col("bid_floors"))).collect()
    )
    assert {country: floor[:2] for country, floor in with_floors.items()} == {
        "de": (3, 3.0),
        " de": (4, 1.0),
    }
    assert without_floors == {}


def test_floor_diff_ignores_grouping_and_formatting(spark):
    old_floors = [entry("1.5", "de", "fr", "us")]
    new_floors = [entry("1.50", "FR"), entry("1.500", "de"), entry("2", "jp")]
    updates_df = frame(
        spark,
        "unit_updates",
        [{"supplied": {"bid_floors": old_floors}, "bid_floors": new_floors}],
    )
    floor_diff = updates_df.select(
        differing_floors(F.col("supplied.bid_floors"), F.col("bid_floors"))
    ).first()[0]
    assert floor_diff == {"us": (1.5, None), "jp": (None, 2.0)}


@pytest.mark.parametrize(
    ("fields", "cases"),
    [
        (
            "a string",
            {
                "2.50": "2.50",
                "1e3": "1e3",
                "12": "12",
                '"x: 1.0,"': "x: 1.0,",
                "true": None,
                "[1]": None,
            },
        ),
        (
            "a string",
            {
                "-0": "-0",
                '"true"': "true",
                '"s"': "s",
                '"{}"': "{}",
                '1, "a": "last"': "last",
            },
        ),
        (
            "a struct<b int>",
            {'{"b": 1, "b": 2, "c": {"d": 1, "d": 1}}': {"b": 2}, '"{}"': None},
        ),
        ("a int", {"-0": 0, "3": 3, '"3"': None, "3.5": None, "99999999999": None}),
        ("a boolean", {"false": False, '"true"': None, "1": None, "null": None}),
        (
            "a array<string>",
            {'["x", {}, 1, null]': ["x", None, "1", None], "[]": [], '"x"': None},
        ),
        (
            "a struct<b int>",
            {'{"b": 1, "c": 2}': {"b": 1}, "{}": {"b": None}, "[]": None},
        ),
    ],
)
def test_json_type_mismatch_parses_as_null(spark, fields, cases):
    json_cases = {
        f'[{{"a": {value}, "other": 1}}]': [{"a": expected}]
        for value, expected in cases.items()
    }
    assert_expression_results(
        spark,
        "string",
        lambda json_col: parse_typed_object_array(json_col, StructType.fromDDL(fields)),
        json_cases,
    )


def test_json_serialization_preserves_nulls(spark):
    assert_expression_results(
        spark,
        "string",
        to_json_object,
        {None: '{"value":null}', "é\n": '{"value":"é\\n"}'},
    )


def test_json_functions_preserve_values_verbatim(spark):
    other_members = (
        r'"n":[1.10,-0,1e999,90071992547409931],"s":"s \"12\" \\","12":"12",'
    )
    other_members += '"Floors":{"a.b":null},"t":true,"z":null'
    document = f'{{"floors":1,{other_members},"floors":2}}'
    assert_expression_results(
        spark,
        "string",
        object_texts,
        {f"[ {document} ,\n{{}}]": [document, "{}"], "[{}, 1]": None, "[]": []},
    )
    set_member_cases = {
        document: f'{{{other_members},"floors":[3]}}',
        "{}": '{"floors":[3]}',
    }
    assert_expression_results(
        spark,
        "string",
        lambda json_col: set_member(json_col, "floors", F.lit([3])),
        set_member_cases,
    )
    assert_expression_results(
        spark,
        "string",
        member_names,
        {document: ["12", "Floors", "floors", "n", "s", "t", "z"]},
    )
