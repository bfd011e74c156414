"""Test jobs on recorded service responses against hand-computed and pure Python results. Malformed pages are synthetic."""

import json
import re
from pathlib import Path

import pyarrow as pa
import pytest

from floorwright.expected_sql import expected_sql
from floorwright.plans.delivery import (
    deliver_updates_to_service,
    floor_update_via_service,
)
from floorwright.plans.service_listings import (
    audit_from_fresh_listing,
    service_floor_reconciliation,
    unit_listing_ingest,
)
from floorwright.schemas import KNOWN_FIELDS
from floorwright.sinks.tables import Table
from tests import plain
from tests.compare import collect_sorted_rows, run_sql
from tests.tables import (
    TABLE_SCHEMAS,
    document,
    edit,
    entry,
    make_listing_page,
    read_table,
    record,
    make_snapshot,
    tenant,
    unit,
    write_tables,
)

PAYLOAD_KEY = ["tenant_id", "unit_idx"]


class RawJsonNumber(str):
    """An unquoted JSON number, preserved as its source text."""


def coerce_to_type(value, data_type):
    if pa.types.is_struct(data_type):
        return (
            {
                field.name: coerce_to_type(value.get(field.name), field.type)
                for field in data_type
            }
            if type(value) is dict
            else None
        )
    if pa.types.is_list(data_type):
        return (
            [coerce_to_type(item, data_type.value_type) for item in value]
            if type(value) is list
            else None
        )
    if pa.types.is_integer(data_type):
        return (
            int(value)
            if type(value) is RawJsonNumber and re.fullmatch(r"-?\d{1,9}", value)
            else None
        )
    return (
        value if isinstance(value, str if data_type == pa.string() else bool) else None
    )


def succeeded(status_code):
    return status_code is not None and not 400 <= status_code <= 599


def get_complete_listings(data_dir, **json_options):
    def parse_page(row):
        try:
            content = json.loads(row["body"] or "", **json_options)
        except ValueError:
            return None
        is_object_array = type(content) is list and all(
            type(item) is dict for item in content
        )
        return content if is_object_array and succeeded(row["status_code"]) else None

    sorted_pages = sorted(
        read_table(data_dir, "service_listings"), key=lambda row: row["page_id"]
    )
    pages_by_listing = {
        key: [*map(parse_page, rows)]
        for key, rows in plain.group_rows(
            sorted_pages, ["customer_id", "stage"]
        ).items()
    }
    return {
        key: sum(pages, [])
        for key, pages in pages_by_listing.items()
        if None not in pages
    }


def listed_units(data_dir):
    unit_type = pa.struct(
        {name: TABLE_SCHEMAS["ad_units"][name] for name in KNOWN_FIELDS}
    )
    rows = [
        {
            "customer_id": customer_id,
            "stage": stage,
            "doc_pos": position,
            **coerce_to_type(doc, unit_type),
        }
        for (customer_id, stage), docs in get_complete_listings(
            data_dir, parse_int=RawJsonNumber, parse_float=RawJsonNumber
        ).items()
        for position, doc in enumerate(docs)
    ]
    return [row for row in rows if row["id"] is not None]


def run_sql_on_listed_units(data_dir, stage, query_name, staging_dir):
    """Run a reference query with one stage's units as ``ad_units``; return the sorted rows and those units."""
    units = [
        row | {"unit_pos": position}
        for position, row in enumerate(
            row for row in listed_units(data_dir) if row["stage"] == stage
        )
    ]
    tables = {name: read_table(data_dir, name) for name in ["tenants", "store_objects"]}
    rows = run_sql(
        write_tables(staging_dir, ad_units=units, **tables), expected_sql(query_name)
    ).to_pylist()
    return sorted(rows, key=lambda row: plain.get_row_key(row, PAYLOAD_KEY)), units


def extract_floor_prices(bid_floors):
    prices = {}
    for floor in filter(None, bid_floors or []):
        countries = floor["countries"] or {}
        if countries.get("type") == "INCLUDE" and re.fullmatch(
            r"-?[0-9]+(\.[0-9]+)?", floor["cpm"] or ""
        ):
            country_codes = [
                code.lower() for code in countries["values"] or [] if code is not None
            ]
            prices = dict.fromkeys(country_codes, float(floor["cpm"])) | prices
    return prices


def replies(unit_id, *statuses):
    return [
        {
            "reply_id": -attempt,
            "ad_unit_id": unit_id,
            "attempt": attempt,
            "status_code": code,
        }
        for attempt, code in enumerate(statuses)
    ]


def read_stored_rows(spark, table_path, *columns):
    return collect_sorted_rows(Table(spark, str(table_path)).read(), *columns)


def test_listing_type_coercion_matches_python_reference(strained, sample_dir):
    key_columns = ["customer_id", "stage", "doc_pos"]
    listings = get_complete_listings(sample_dir)
    actual = plain.collect_by_key(
        unit_listing_ingest(strained, sample_dir), key_columns
    )
    expected = listed_units(sample_dir)
    assert len(actual) == len(expected) > 0
    for row in expected:
        actual_row, doc = (
            actual[plain.get_row_key(row, key_columns)],
            listings[row["customer_id"], row["stage"]][row["doc_pos"]],
        )
        extra_fields = {
            name: value for name, value in doc.items() if name not in KNOWN_FIELDS
        }
        assert actual_row.pop("extra_fields") == sorted(extra_fields)
        assert json.loads(actual_row.pop("extra_json") or "null") == (
            extra_fields or None
        )
        assert actual_row == row


def test_bad_page_invalidates_only_its_listing(spark, tmp_path):
    pages = [
        make_listing_page(7, [{"id": 12}]),
        make_listing_page(3, [{"id": None}, document(2)]),
        make_listing_page(5, []),
    ]
    pages += [
        make_listing_page(8, [document(2)], "after"),
        make_listing_page(9, "[{}, null]", "after"),
        make_listing_page(10, [], "after", status_code=503),
    ]
    units_df = unit_listing_ingest(
        spark, write_tables(tmp_path / "in", service_listings=pages), str(tmp_path)
    )
    assert collect_sorted_rows(units_df, "stage", "doc_pos", "id") == [
        ("before", 1, "u2"),
        ("before", 2, "12"),
    ]
    reasons = read_stored_rows(
        spark, tmp_path / "rejected_listings", "page_id", "reason"
    )
    assert reasons == [
        (3, "NO_ID"),
        (8, "OTHER_PAGE_BAD"),
        (9, "MALFORMED"),
        (10, "REFUSED"),
    ]


def test_audit_files_preserve_listed_documents(spark, sample_dir, tmp_path):
    listings = get_complete_listings(sample_dir)
    tenant_by_upload_key = {}
    for row in sorted(
        read_table(sample_dir, "tenants"), key=lambda row: row["tenant_id"]
    ):
        filename = f"ad_unit_configurations_{row['platform'] or 'android'}_{row['ad_type'] or 'reward'}.json"
        if (row["customer_id"], "after") in listings:
            tenant_by_upload_key[
                f"percentile/{row['customer_id']}/{row['app_id']}/uploads/{filename}"
            ] = row["tenant_id"]
    eligible, units = run_sql_on_listed_units(
        sample_dir, "after", "eligible_units", tmp_path / "in"
    )
    eligible_by_tenant = plain.group_rows(eligible, ["tenant_id"])
    checked_count = 0

    actual = plain.collect_by_key(
        audit_from_fresh_listing(spark, sample_dir, str(tmp_path)),
        ["upload_key", "unit_idx"],
    )

    assert len(list(tmp_path.glob("audit/**/*.json"))) == len(tenant_by_upload_key)
    assert any(
        not eligible_by_tenant[tenant_id,]
        for tenant_id in tenant_by_upload_key.values()
    )
    for upload_key, tenant_id in tenant_by_upload_key.items():
        tenant_units = [
            units[eligible_unit["unit_pos"]]
            for eligible_unit in eligible_by_tenant[tenant_id,]
        ]
        expected_docs = [
            listings[row["customer_id"], "after"][row["doc_pos"]]
            for row in tenant_units
        ]
        assert (
            json.loads(Path(tmp_path, "audit", upload_key).read_bytes())
            == expected_docs
        )
        for position, (listed_unit, doc) in enumerate(zip(tenant_units, expected_docs)):
            row, checked_count = actual[upload_key, position], checked_count + 1
            assert (row["tenant_id"], row["id"], row["field_names"]) == (
                tenant_id,
                listed_unit["id"],
                sorted(doc),
            )
            assert json.loads(row["document"]) == doc
    assert checked_count == len(actual) > 0


def test_payload_delivery_matches_sequential_reference(spark, sample_dir, tmp_path):
    configurations, units = run_sql_on_listed_units(
        sample_dir, "before", "unit_configurations", tmp_path / "in"
    )
    customer_by_tenant = {
        row["tenant_id"]: row["customer_id"]
        for row in read_table(sample_dir, "tenants")
    }
    listed_floors = {
        (row["customer_id"], row["id"]): extract_floor_prices(row["bid_floors"])
        for row in reversed(units)
    }
    sorted_replies = sorted(
        read_table(sample_dir, "service_replies"),
        key=lambda row: (row["attempt"], row["reply_id"]),
    )
    pending_replies = plain.group_rows(sorted_replies, ["ad_unit_id"])
    accepted_floors = {}
    failed_tenants = set()
    expected = []
    for row in configurations:
        tenant_id, unit_id, floors, statuses = (
            row["tenant_id"],
            row["ad_unit_id"],
            extract_floor_prices(row["bid_floors"]),
            [],
        )
        outcome = "SKIPPED" if tenant_id in failed_tenants else "UNCHANGED"
        if tenant_id not in failed_tenants and floors != accepted_floors.get(
            unit_id, listed_floors[customer_by_tenant[tenant_id], unit_id]
        ):
            while len(statuses) < 3 and all(
                status in (None, 429, *range(500, 600)) for status in statuses
            ):
                statuses.append(
                    pending_replies[unit_id,].pop(0)["status_code"]
                    if pending_replies[unit_id,]
                    else None
                )
            if succeeded(statuses[-1]):
                outcome, accepted_floors[unit_id] = "ACCEPTED", floors
            else:
                outcome = "FAILED"
                failed_tenants = failed_tenants | {tenant_id}
        expected.append(
            (
                tenant_id,
                row["unit_idx"],
                unit_id,
                row["bid_floors"],
                outcome,
                len(statuses),
                [None, *statuses][-1],
            )
        )
    complete_listings = get_complete_listings(sample_dir)
    audited_tenants = {
        tenant_id
        for tenant_id, customer_id in customer_by_tenant.items()
        if (customer_id, "after") in complete_listings
    } - failed_tenants

    actual = collect_sorted_rows(
        floor_update_via_service(spark, sample_dir, str(tmp_path))
    )

    assert actual == [(*row, row[0] in audited_tenants) for row in expected]
    assert (
        len(read_stored_rows(spark, tmp_path / "attempts", "attempt"))
        == sum(row[5] for row in expected)
        > 0
    )


def test_earlier_write_is_preserved_when_later_write_is_rejected(strained, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        tenants=[
            tenant(tenant_id, app_id=2 + (tenant_id == 12))
            for tenant_id in range(1, 13)
        ],
        store_objects=[
            make_snapshot(0, [record("de", price, price)], app_id=app_id)
            for app_id, price in [(2, 0.001), (3, 0.002)]
        ],
        ad_units=[
            unit(2, "pilot_2", extra_json='{"size": [1, null], "id": "x"}'),
            unit(3, "pilot_3", extra_json="?"),
        ],
        service_replies=[
            *replies("u2", None, 503, 202, *[200] * 10, 400),
            *replies("u3", *[200] * 10, 429, 500),
        ],
        service_listings=[make_listing_page(1, [document(2)], "after")],
    )
    outcomes_df = deliver_updates_to_service(strained, data_dir, str(tmp_path)).filter(
        "tenant_id IN (1, 11, 12)"
    )
    assert collect_sorted_rows(
        outcomes_df, *PAYLOAD_KEY, "outcome", "attempts", "status_code", "audited"
    ) == [
        (1, 0, "ACCEPTED", 3, 202, True),
        (1, 1, "ACCEPTED", 1, 200, True),
        (11, 0, "ACCEPTED", 1, 200, False),
        (11, 1, "FAILED", 3, None, False),
        (12, 0, "FAILED", 1, 400, False),
        (12, 1, "SKIPPED", 0, None, False),
    ]
    sent_docs = {
        row[:2]: json.loads(row[2])
        for row in read_stored_rows(
            strained, tmp_path / "attempts", *PAYLOAD_KEY, "document"
        )
    }
    floors = [entry("1.00", "de", group="DE")]
    assert sent_docs[11, 0] == document(2, bid_floors=floors, size=[1, None])
    assert sent_docs[11, 1] == document(3, bid_floors=floors, extra_json="?")
    assert [path.parents[1].name for path in tmp_path.glob("audit/**/*.json")] == ["2"]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_reconciliation_requeues_only_lost_updates(request, session, tmp_path):
    spark, (old_floors, new_floors) = request.getfixturevalue(session), (
        [entry(cpm, "de", "fr")] for cpm in ("1", "2")
    )
    regrouped_floors = [entry("2.00", "FR"), entry("2.0", "de")]
    service_floors = {
        1: regrouped_floors,
        2: old_floors,
        3: [entry("3", "de")],
        5: old_floors,
        6: None,
        9: old_floors,
    }
    data_dir = write_tables(
        tmp_path / "in",
        ad_units=[
            *(unit(number, "a", bid_floors=old_floors) for number in range(1, 7)),
            unit(9, "a", customer_id=2, bid_floors=old_floors),
        ],
        unit_updates=[
            *(
                edit(number, 0, f"u{number}", bid_floors=new_floors)
                for number in (1, 2, 2, 3, 4)
            ),
            *(
                edit(number, 0, f"u{number}", supplied={"name": "b"})
                for number in (5, 6)
            ),
            *(edit(number, -1, "u2", name="c") for number in range(10, 20)),
        ],
        service_listings=[
            make_listing_page(
                1,
                [
                    *(
                        document(number, bid_floors=floors, big=2**70)
                        for number, floors in service_floors.items()
                    ),
                    document(1),
                ],
                "after",
            ),
            make_listing_page(2, None, "after", customer_id=2),
        ],
    )
    assert collect_sorted_rows(
        service_floor_reconciliation(spark, data_dir, str(tmp_path))
    ) == [
        (1, "u1", "IN_SYNC", 1, 1, None),
        (1, "u2", "BEHIND", 11, 10, new_floors),
        (1, "u3", "CHANGED_ELSEWHERE", 1, None, None),
        (1, "u4", "NOT_LISTED", 1, None, None),
        (1, "u5", "BEHIND", 1, 0, []),
        (1, "u6", "IN_SYNC", 1, 1, None),
        (1, "u9", "UNTRACKED", None, None, None),
    ]
    requeued_docs = [
        json.loads(text)
        for _, text in read_stored_rows(
            spark, tmp_path / "resend_outbox", "id", "document"
        )
    ]
    assert requeued_docs == [
        document(2, bid_floors=new_floors, big=2**70),
        document(5, bid_floors=[], big=2**70),
    ]
