"""Builders for small test input tables. All names, keys and prices are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from floorwright.schemas import COUNTRY_FIELD, PRICE_COLUMNS

FEED = {"customer_id": 1, "app_id": 2, "platform": "android", "ad_type": "reward"}
PACKAGE = "com.example.puzzle"

_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us")
_FLAG = pa.bool_()
_COUNTRIES_TYPE = pa.struct({"type": _TEXT, "values": pa.list_(_TEXT)})
_AD_NETWORKS_TYPE = pa.list_(
    pa.struct({"ad_network": _TEXT, "placement": _TEXT, "disabled": _FLAG})
)
_FREQUENCY_CAP_TYPE = pa.struct(
    {"cap_type": _TEXT, "max_ads": pa.int32(), "minute_gap": pa.int32()}
)
_ARRAY_SETTING_FIELDS = {
    "bid_floors": pa.list_(
        pa.struct(
            {"country_group_name": _TEXT, "cpm": _TEXT, "countries": _COUNTRIES_TYPE}
        )
    ),
    "ad_network_settings": _AD_NETWORKS_TYPE,
    "frequency_capping_settings": pa.list_(_FREQUENCY_CAP_TYPE),
}
_SETTING_FIELDS = {"name": _TEXT, "disabled": _FLAG, **_ARRAY_SETTING_FIELDS}
_FEED_FIELDS = {"customer_id": _ID, "app_id": _ID, "platform": _TEXT, "ad_type": _TEXT}
_EVENT_FIELDS = {"ad_unit_id": _TEXT, "requested_at": _TIME, "received_at": _TIME}
_REFRESH_TYPE = pa.struct({"interval_seconds": pa.int32()})
_RESPONSE_FIELDS = {"status_code": pa.int32(), "body": _TEXT}

TABLE_SCHEMAS = {
    "tenants": {"tenant_id": _ID, "package_name": _TEXT, **_FEED_FIELDS},
    "store_objects": {
        "obj_key": _TEXT,
        "customer_id": _ID,
        "app_id": _ID,
        "last_modified": _TIME,
        "body": _TEXT,
    },
    "ad_units": {
        "unit_pos": _ID,
        "customer_id": _ID,
        **dict.fromkeys(
            ["id", "platform", "ad_format", "package_name", "extra_json"], _TEXT
        ),
        **_SETTING_FIELDS,
    },
    "unit_experiments": {
        "ad_unit_id": _TEXT,
        "experiment_name": _TEXT,
        "disabled": _FLAG,
        **_ARRAY_SETTING_FIELDS,
        "disabled_ad_network_settings": _AD_NETWORKS_TYPE,
        "segments": pa.list_(pa.struct({"segment_name": _TEXT, "device_type": _TEXT})),
        "banner_refresh_settings": _REFRESH_TYPE,
        "mrec_refresh_settings": _REFRESH_TYPE,
    },
    "unit_updates": {
        "update_id": _ID,
        **_EVENT_FIELDS,
        "supplied": pa.struct(_SETTING_FIELDS),
        **_SETTING_FIELDS,
    },
    "unit_lookups": {
        "lookup_id": _ID,
        "doc_kind": _TEXT,
        "ad_unit_id": _TEXT,
        "field_list": pa.list_(_TEXT),
    },
    "ad_requests": {
        "request_id": _ID,
        **_EVENT_FIELDS,
        **_FEED_FIELDS,
        "user_id": _ID,
        **dict.fromkeys(["country", "test_group", "ad_network"], _TEXT),
        **dict.fromkeys(["floor_cpm", "revenue"], pa.float64()),
    },
    "country_codes": {"country": _TEXT, "sales_region": _TEXT},
    "service_listings": {
        "page_id": _ID,
        "customer_id": _ID,
        "stage": _TEXT,
        **_RESPONSE_FIELDS,
    },
    "service_replies": {
        "reply_id": _ID,
        "ad_unit_id": _TEXT,
        "attempt": pa.int32(),
        **_RESPONSE_FIELDS,
        "delay_ms": pa.int32(),
    },
}


def at(hour: float) -> datetime:
    return datetime(2025, 5, 20) + timedelta(hours=hour)


def tenant(tenant_id: int = 1, **fields) -> dict:
    return {"tenant_id": tenant_id, "package_name": PACKAGE, **FEED, **fields}


def unit(unit_pos: int, name: str | None, **fields) -> dict:
    defaults = {
        "customer_id": FEED["customer_id"],
        "package_name": PACKAGE,
        "ad_format": "REWARD",
    }
    return {
        "unit_pos": unit_pos,
        "id": f"u{unit_pos}",
        "name": name,
        **defaults,
        **fields,
    }


def entry(
    cpm: str | None,
    *countries: str | None,
    kind: str | None = "INCLUDE",
    group: str | None = None,
) -> dict:
    return {
        "country_group_name": group,
        "cpm": cpm,
        "countries": {"type": kind, "values": list(countries)},
    }


def record(country: str | None, *prices: float | str | None) -> dict:
    """Build a percentile record, filling unspecified prices with null."""
    return {COUNTRY_FIELD: country, **dict(zip_longest(PRICE_COLUMNS, prices))}


def make_snapshot(
    hour: float, content: list | str | None, name: str = "android_reward.json", **fields
) -> dict:
    """Build a snapshot object for the default feed. The folder name is derived from ``hour`` unless given."""
    app_fields = {
        field: fields.get(field, FEED[field]) for field in ["customer_id", "app_id"]
    }
    obj_key = f"percentile/{app_fields['customer_id']}/{app_fields['app_id']}/{fields.get('folder', f'h{hour}')}/{name}"
    body = json.dumps(content) if isinstance(content, list) else content
    return {"obj_key": obj_key, **app_fields, "last_modified": at(hour), "body": body}


def edit(update_id: int, hour: float, ad_unit_id: str = "u1", **fields) -> dict:
    timestamps = {"requested_at": at(hour), "received_at": at(hour)}
    return {"update_id": update_id, "ad_unit_id": ad_unit_id, **timestamps, **fields}


def make_ad_request(
    request_id: int, hour: float, revenue: float | None, **fields
) -> dict:
    timestamps = {"requested_at": at(hour), "received_at": at(hour)}
    placement = {"ad_unit_id": "u1", "country": "de", "floor_cpm": 1.0}
    return {
        "request_id": request_id,
        **timestamps,
        **FEED,
        **placement,
        "revenue": revenue,
        **fields,
    }


def make_listing_page(
    page_id: int, content: list | str | None, stage: str = "before", **fields
) -> dict:
    body = json.dumps(content) if isinstance(content, list) else content
    listing_fields = {"customer_id": FEED["customer_id"], "stage": stage}
    return {
        "page_id": page_id,
        **listing_fields,
        "status_code": 200,
        "body": body,
        **fields,
    }


def document(unit_number: int, **fields) -> dict:
    """Build an ad unit document in the format of the service's list response."""
    return {
        "id": f"u{unit_number}",
        "name": f"pilot_{unit_number}",
        "package_name": PACKAGE,
        "ad_format": "REWARD",
        **fields,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_input_tree(root: Path, objects: list[dict], units: list[dict]) -> str:
    """Write the objects as files with their modification times, and the units as JSON Lines, under ``root``."""
    for obj in objects:
        path = root / obj["obj_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(obj["body"] or "", encoding="utf-8")
        os.utime(path, (obj["last_modified"].replace(tzinfo=UTC).timestamp(),) * 2)
    (root / "ad_units").mkdir(parents=True)
    (root / "ad_units" / "export.json").write_text("\n".join(map(json.dumps, units)))
    return str(root)
