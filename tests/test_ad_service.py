"""Tests for the HTTP client and live updates, using test doubles. The URL and API keys are fake."""

import io
import json
from dataclasses import dataclass
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from floorwright import cli
from floorwright.plans.delivery import update_service
from floorwright.plans.floor_run import TenantRunError
from floorwright.sinks.tables import Table
from floorwright.sources.ad_service import (
    HttpAdService,
    ServiceError,
    fetch_experiments,
    fetch_units,
    key_from_environment,
)
from tests.compare import collect_sorted_rows
from tests.tables import entry, frame, record, make_snapshot, tenant, write_input_tree


def over(send):
    return HttpAdService(
        "https://ads.example/v1/",
        "key-{}".format,
        connections=2,
        first_pause_seconds=0,
        send=send,
    )


def make_http_response(content):
    return addinfourl(io.BytesIO(json.dumps(content).encode()), {}, "", 200)


def make_http_error(code):
    return HTTPError("", code, "", {}, io.BytesIO(b"the reason"))


def make_stub_client(*responses):
    """Return a client stubbed with a sequence of ``responses``, and a list that records its requests."""
    pending_responses, requests = list(responses), []

    def send(request, timeout):
        requests.append(request)
        response = pending_responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return make_http_response(response)

    return over(send), requests


def test_requests_include_customer_api_key_field_list_and_url_encoded_id():
    client, requests = make_stub_client({}, {}, {})
    client.get_unit(2, "a/b", [])
    client.get_experiment(3, "c", ["bid_floors", "segments"])
    next(
        client.update_unit(
            {"customer_id": 4, "ad_unit_id": "d", "document": '{"id": "d"}'}
        )
    )
    assert [
        (request.get_method(), request.full_url, request.get_header("Api-key"))
        for request in requests
    ] == [
        ("GET", "https://ads.example/v1/ad_unit/a%2Fb", "key-2"),
        (
            "GET",
            "https://ads.example/v1/ad_unit_experiment/c?fields=bid_floors%2Csegments",
            "key-3",
        ),
        ("POST", "https://ads.example/v1/ad_unit/d", "key-4"),
    ]
    assert json.loads(requests[-1].data) == {"id": "d"}


def test_retries_transient_errors():
    client, _ = make_stub_client(
        make_http_error(429), TimeoutError(), make_http_error(503), {"id": "a"}
    )
    assert client.get_unit(1, "a") == '{"id": "a"}'


@pytest.mark.parametrize(("code", "calls"), [(400, 1), (500, 4)])
def test_http_error_raises_service_error_with_response_body(code, calls):
    client, requests = make_stub_client(*(make_http_error(code) for _ in range(calls)))
    with pytest.raises(ServiceError, match=f"HTTP {code}: the reason"):
        client.get_unit(1, "a")
    assert len(requests) == calls


def test_client_works_inside_spark_tasks(spark):
    def send(request, timeout):
        if request.full_url.partition("?")[0].endswith("gone"):
            raise make_http_error(404)
        return make_http_response(
            {
                "experiment_name": request.get_header("Api-key"),
                "banner_refresh_settings": {"interval_seconds": 30},
            }
        )

    unit_keys_df = spark.createDataFrame(
        [(7, "gone"), (7, "here"), (7, "here")], ["customer_id", "ad_unit_id"]
    )
    assert collect_sorted_rows(
        fetch_units(unit_keys_df, over(send)).selectExpr(
            "ad_unit_id", "contains(json, 'key-7')", "error"
        )
    ) == [
        ("gone", None, "GET /ad_unit/gone failed with HTTP 404: the reason"),
        ("here", True, None),
    ]
    experiments_df = fetch_experiments(unit_keys_df, over(send))
    interval_col = "banner_refresh_settings.interval_seconds"
    assert collect_sorted_rows(
        experiments_df, "ad_unit_id", "experiment_name", interval_col, "error"
    ) == [
        (
            "gone",
            None,
            None,
            "GET /ad_unit_experiment/gone failed with HTTP 404: the reason",
        ),
        ("here", "key-7", 30, None),
    ]


def test_customer_api_key_takes_precedence_over_shared_key(monkeypatch):
    monkeypatch.delenv("FLOORWRIGHT_API_KEY", raising=False)
    with pytest.raises(ServiceError, match="FLOORWRIGHT_API_KEY_8"):
        key_from_environment(8)
    monkeypatch.setenv("FLOORWRIGHT_API_KEY", "shared")
    monkeypatch.setenv("FLOORWRIGHT_API_KEY_7", "own")
    assert [key_from_environment(7), key_from_environment(8)] == ["own", "shared"]


@dataclass(frozen=True)
class FileBackedAdService:
    """Fake service for customer 1. Stores one file per unit, logs update order and rejects ``locked`` units."""

    folder: Path

    def __call__(self, request, timeout):
        if request.get_header("Api-key") != "key-1":
            raise make_http_error(403)
        if request.full_url.endswith(
            "/ad_units?fields=bid_floors%2Cad_network_settings%2Cfrequency_capping_settings"
        ):
            return make_http_response(
                [self.get(path.stem) for path in sorted(self.folder.glob("*.json"))]
            )
        document = json.loads(request.data)
        if document["locked"]:
            raise make_http_error(409)
        self.put(document | {"revision": 2})
        with (self.folder / f"{document['package_name']}.log").open("a") as log:
            print(document["id"], file=log)
        return make_http_response({"ok": True})

    def get(self, unit_id):
        return json.loads((self.folder / f"{unit_id}.json").read_text())

    def put(self, document):
        (self.folder / f"{document['id']}.json").write_text(json.dumps(document))


@pytest.fixture
def service(tmp_path):
    fake_service = FileBackedAdService(tmp_path)
    for package in "ab":
        for number in [2, 3, 4]:
            identifiers = {
                "id": f"{package}{number}",
                "name": f"pilot_{number}",
                "package_name": package,
            }
            networks = [{"ad_network": "n1", "bidding": {"app_key": "made-up"}}]
            settings = {
                "ad_format": "REWARD",
                "ad_network_settings": networks,
                "locked": identifiers["id"] == "b3",
            }
            fake_service.put(identifiers | settings)
    return fake_service


def test_live_update_sends_in_order_isolates_failures_and_audits_service_state(
    spark, tmp_path, service
):
    objects = [
        make_snapshot(0, [record("de", 0.001 * app_id, 0.02, 0.03)], app_id=app_id)
        for app_id in [1, 2, 3]
    ]
    tenants = [
        tenant(app_id, app_id=app_id, package_name=package)
        for app_id, package in enumerate("aab", 1)
    ]
    tenants.append(tenant(4, customer_id=2))
    input_root = write_input_tree(tmp_path / "in", objects, [])
    output_dir = tmp_path / "out"
    original_unit = service.get("a2")

    outcomes_df = update_service(
        input_root, str(output_dir), frame(spark, "tenants", tenants), over(service)
    )

    assert collect_sorted_rows(
        outcomes_df, "tenant_id", "ad_unit_id", "outcome", "status_code", "audited"
    ) == [
        (1, "a2", "ACCEPTED", 200, True),
        (1, "a3", "ACCEPTED", 200, True),
        (1, "a4", "ACCEPTED", 200, True),
        (2, "a2", "ACCEPTED", 200, True),
        (2, "a3", "UNCHANGED", None, True),
        (2, "a4", "UNCHANGED", None, True),
        (3, "b2", "ACCEPTED", 200, False),
        (3, "b3", "FAILED", 409, False),
        (3, "b4", "SKIPPED", None, False),
    ]
    assert (tmp_path / "a.log").read_text().split() == ["a2", "a3", "a4", "a2"]
    assert service.get("a2") == original_unit | {
        "bid_floors": [entry("2.00", "de", group="DE")],
        "revision": 2,
    }
    assert set(
        collect_sorted_rows(Table(spark, str(output_dir / "attempts")).read(), "body")
    ) == {('{"ok": true}',), ("the reason",)}
    statuses = collect_sorted_rows(
        Table(spark, str(output_dir / "status")).read(), "tenant_id", "status"
    )
    assert statuses == [(1, "OK"), (2, "OK"), (3, "SEND_FAILED"), (4, "NO_LISTING")]
    audits_by_app = {
        path.parents[1].name: json.loads(path.read_text())
        for path in (output_dir / "audit").rglob("*.json")
    }
    assert audits_by_app == dict.fromkeys(
        "12", [service.get(unit_id) for unit_id in ["a2", "a3", "a4"]]
    )


@pytest.mark.parametrize(
    ("customer_id", "status"), [(1, "NO_PERCENTILES"), (2, "NO_LISTING")]
)
def test_strict_live_update_sends_nothing_when_validation_fails(
    spark, tmp_path, service, customer_id, status
):
    input_root = write_input_tree(tmp_path / "in", [], [])
    tenants_df = frame(
        spark, "tenants", [tenant(package_name="a", customer_id=customer_id)]
    )
    with pytest.raises(TenantRunError) as exc_info:
        update_service(
            input_root, str(tmp_path / "out"), tenants_df, over(service), strict=True
        )
    assert exc_info.value.status == status and not list(tmp_path.glob("*.log"))


def test_cli_fails_when_payload_is_rejected(
    spark, tmp_path, service, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "HttpAdService", lambda *args: over(service))
    input_root = write_input_tree(
        tmp_path / "in", [make_snapshot(0, [record("de", 0.01, 0.02, 0.03)])], []
    )
    io_args = [
        "--input-root",
        input_root,
        "--output",
        str(tmp_path / "out"),
        "--service-url",
        "https://ads.example",
    ]
    assert (
        cli.main(
            [
                "update",
                *io_args,
                "--customer-id",
                "1",
                "--app-id",
                "2",
                "--package-name",
                "b",
            ]
        )
        == 1
    )
    assert (
        capsys.readouterr().out
        == "outcome: 1 ACCEPTED, 1 FAILED, 1 SKIPPED\nstatus: 1 SEND_FAILED\n"
    )
