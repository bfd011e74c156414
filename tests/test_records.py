"""Tests for validation and cleaning of percentile files. The malformed inputs are synthetic."""

import json

import pytest

from floorwright.operators.ingest import clean_records, rejects
from floorwright.operators.records import parse_snapshots
from floorwright.schemas import COUNTRY_FIELD, PRICE_COLUMNS
from tests.compare import collect_sorted_rows
from tests.tables import frame, record, make_snapshot

VALID_RECORD_JSON = json.dumps(record("de", *[0.5] * 9))
MALFORMED = ("MALFORMED", None, None)


def make_body_with_price(price_json: str) -> str:
    return f'[{VALID_RECORD_JSON}, {{"p50": {price_json}}}]'


CASES = {
    f"[{VALID_RECORD_JSON}]": ("OK", 1, None),
    f" \n[\r\n{VALID_RECORD_JSON}\t,{{}} ]\n": ("OK", 2, None),
    json.dumps([record(None)]): ("OK", 1, None),
    json.dumps([{name: None} for name in record(None)]): ("OK", 10, None),
    f'[{VALID_RECORD_JSON}, {{"extra": {{"p10": "word"}}, "P10": "word"}}]': (
        "OK",
        2,
        None,
    ),
    **{
        make_body_with_price(text): ("OK", 2, None)
        for text in ["NaN", '"NaN"', '"0.25"', '"-1e-3"', "null", "0", "1e300"]
    },
    **{
        make_body_with_price(text): ("BAD_PRICE", 2, None)
        for text in [
            '"n/a"',
            '""',
            '"1,5"',
            '"1d"',
            '"0x1p3"',
            "true",
            "[1]",
            "{}",
            "1e999",
            '"Infinity"',
            '"-INF"',
        ]
    },
    make_body_with_price(r'"\"NaN\""'): ("BAD_PRICE", 2, None),
    make_body_with_price('NaN, "p60": "0.5"'): ("OK", 2, None),
    **dict.fromkeys(
        [
            f"[{VALID_RECORD_JSON}], null]}} junk",
            f'[], []], "values": [[], [{VALID_RECORD_JSON}]',
        ],
        MALFORMED,
    ),
    "[]": ("MISSING_FIELD", 0, ",".join([COUNTRY_FIELD, *PRICE_COLUMNS])),
    f"[{VALID_RECORD_JSON.replace('p30', 'P30').replace('user.country', 'country')}]": (
        "MISSING_FIELD",
        1,
        "user.country,p30",
    ),
    make_body_with_price('"n/a"').replace("p90", "p99"): ("MISSING_FIELD", 2, "p90"),
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "7",
            VALID_RECORD_JSON,
            f"{VALID_RECORD_JSON}\n{VALID_RECORD_JSON}",
            f"[{VALID_RECORD_JSON}",
            f"[{VALID_RECORD_JSON},]",
        ],
        MALFORMED,
    ),
    **dict.fromkeys(
        [
            f"[{VALID_RECORD_JSON}] x",
            f"[{VALID_RECORD_JSON}][]",
            f"[{VALID_RECORD_JSON}],[]",
            f"[{VALID_RECORD_JSON}]]",
            f"[[{VALID_RECORD_JSON}]]",
        ],
        MALFORMED,
    ),
    **dict.fromkeys(
        [
            f"[{VALID_RECORD_JSON}, null]",
            f"[{VALID_RECORD_JSON}, 1]",
            f'[{VALID_RECORD_JSON}, ""]',
            f"[{VALID_RECORD_JSON}]".replace('"', "'"),
        ],
        MALFORMED,
    ),
}


@pytest.fixture(scope="module")
def findings(spark):
    parsed_df = parse_snapshots(
        frame(spark, "store_objects", [make_snapshot(0, body) for body in CASES])
    )
    return {row.body: row for row in parsed_df.collect()}


@pytest.mark.parametrize("body", CASES, ids=range(len(CASES)))
def test_snapshot_validation_returns_expected_verdict(findings, body):
    actual = findings[body]
    assert (actual.verdict, actual.record_count, actual.missing_fields) == CASES[body]
    assert (actual.records is not None) == (actual.verdict == "OK")


def test_records_keep_their_position_or_are_rejected_with_reason(spark):
    records = [
        record(None, 1),
        record(" De", "0.002", float("nan"), 0.6),
        record("\xa0", 1),
        record(7, 0.5),
    ]
    parsed_df = parse_snapshots(
        frame(
            spark, "store_objects", [make_snapshot(0, records), make_snapshot(1, "[{")]
        )
    )
    valid_rows = collect_sorted_rows(
        clean_records(parsed_df), "row_pos", "country", "p10", "p20", "p30"
    )
    assert valid_rows == [(1, " De", 2.0, None, 400.0), (3, "7", 500.0, None, None)]
    rejected_rows = collect_sorted_rows(rejects(parsed_df), "row_pos", "reason")
    assert rejected_rows == [
        (None, "MALFORMED"),
        (0, "NO_COUNTRY"),
        (2, "BLANK_COUNTRY"),
    ]
