"""Helpers that load the request log as plain Python rows for brute-force checks of estimates and models."""

import math
from collections import defaultdict
from collections.abc import Iterable

from floorwright.expected_sql import expected_sql
from floorwright.schemas import MARKET_KEY
from tests.compare import run_sql
from tests.tables import read_table


def is_positive_finite(value: float | None) -> bool:
    return value is not None and 0 < value < math.inf


def requests(data_dir: str) -> list[dict]:
    """Return requests deduplicated by ``request_id``, with a ``paid`` flag added."""
    requests_by_id = {
        row["request_id"]: row for row in read_table(data_dir, "ad_requests")
    }
    return [
        row | {"paid": is_positive_finite(row["revenue"])}
        for row in requests_by_id.values()
    ]


def sales(data_dir: str) -> list[dict]:
    return [
        row
        for row in requests(data_dir)
        if row["paid"] and (row["country"] or "").strip()
    ]


def filter_known_countries(data_dir: str, rows: Iterable[dict]) -> list[dict]:
    country_codes = {row["country"] for row in read_table(data_dir, "country_codes")}
    return [
        row | {"country": row["country"].lower()}
        for row in rows
        if (row["country"] or "").lower() in country_codes
    ]


def get_latest_tenant_records(data_dir: str) -> list[dict]:
    """Return the records that have a country from each tenant's latest file, provided that file is valid."""
    records_sql = expected_sql("sound_records")
    snapshots_sql = expected_sql("tenant_snapshots")
    return run_sql(
        data_dir,
        f"FROM ({records_sql}) JOIN ({snapshots_sql}) USING (obj_key) WHERE kept AND newer = 0",
    ).to_pylist()


def get_row_key(row: dict, columns: Iterable[str] = MARKET_KEY) -> tuple:
    return tuple(row[name] for name in columns)


def group_rows(
    rows: Iterable[dict], columns: Iterable[str] = MARKET_KEY
) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[get_row_key(row, columns)].append(row)
    return groups


def collect_by_key(df, columns: Iterable[str] = MARKET_KEY) -> dict[tuple, dict]:
    """Collect a DataFrame into a dict keyed by ``columns``, which must uniquely identify each row."""
    groups = group_rows(df.toArrow().to_pylist(), columns)
    assert all(len(rows) == 1 for rows in groups.values())
    return {key: rows[0] for key, rows in groups.items()}
