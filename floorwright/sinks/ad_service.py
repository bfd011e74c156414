"""Send payloads to the ad service in parallel across tenants, with the same outcome as sending them sequentially."""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from floorwright.operators.components import connected_components, link_to_min_node
from floorwright.operators.skew import salted_join
from floorwright.sources.ad_service import (
    MAX_UPDATE_ATTEMPTS,
    AdService,
    Connection,
    retry_transient_errors,
)

ACCEPTED = "ACCEPTED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
UNCHANGED = "UNCHANGED"

_RECEIPT_SCHEMA = pa.schema(
    {
        "tenant_id": pa.int64(),
        "unit_idx": pa.int32(),
        "outcome": pa.string(),
        "replies": pa.list_(
            pa.struct(
                {"status_code": pa.int32(), "body": pa.string(), "delay_ms": pa.int32()}
            )
        ),
    }
)
_RECEIPTS_PER_BATCH = 1000


def send_payloads(payloads: DataFrame, service: AdService) -> DataFrame:
    """Lazily send payloads and return a receipt per ``tenant_id`` and ``unit_idx``, with ``outcome`` and ``replies``.

    A payload is ``UNCHANGED`` and not sent if its ad unit already has the same floors, ``ACCEPTED`` if any attempt
    succeeds, and otherwise ``FAILED``. After a failure, the tenant's remaining payloads are ``SKIPPED``; nothing is
    rolled back. Requests are sent whenever the returned DataFrame is evaluated.

    Tenants that share an ad unit id, directly or transitively, form a group whose payloads one task sends in order.
    Groups are independent. A retried task only resends complete documents, in the same order.

    Args:
        payloads: Must also have ``customer_id``, ``ad_unit_id``, the JSON ``document``, and two strings compared to
            detect changes: ``new_floors``, and ``held_floors`` from before the run. Null ``new_floors`` always counts
            as changed.
    """
    connect = service.connector()

    def send_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (payload for batch in batches for payload in batch.to_pylist()),
            itemgetter("group_id"),
        )
        receipts = (
            receipt for _, group in groups for receipt in _send_group(group, connect())
        )
        while chunk := list(islice(receipts, _RECEIPTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _RECEIPT_SCHEMA)

    components = connected_components(
        link_to_min_node(
            payloads.select("ad_unit_id", "tenant_id"), ["ad_unit_id"], "tenant_id"
        )
    )
    tenant_groups = components.withColumnRenamed("node", "tenant_id")
    grouped = salted_join(
        payloads, tenant_groups, ["tenant_id"], "left", spread_by="unit_idx"
    )
    routed = service.route(
        grouped.withColumn("group_id", F.coalesce("root", "tenant_id"))
    )
    sorted_payloads = routed.sortWithinPartitions("group_id", "tenant_id", "unit_idx")
    return sorted_payloads.mapInArrow(send_groups, from_arrow_schema(_RECEIPT_SCHEMA))


def _send_group(payloads: Iterable[dict], connection: Connection) -> Iterator[dict]:
    accepted_floors, failed_tenant_id = {}, None
    for payload in payloads:
        unit_id = payload["ad_unit_id"]
        floors = payload["new_floors"]
        attempts = connection(payload)
        replies = []
        if payload["tenant_id"] == failed_tenant_id:
            outcome = SKIPPED
        elif floors is not None and floors == accepted_floors.get(
            unit_id, payload["held_floors"]
        ):
            outcome = UNCHANGED
        elif (replies := retry_transient_errors(attempts, MAX_UPDATE_ATTEMPTS))[
            -1
        ].succeeded:
            outcome, accepted_floors[unit_id] = ACCEPTED, floors
        else:
            outcome = FAILED
            failed_tenant_id = payload["tenant_id"]
        yield dict(
            tenant_id=payload["tenant_id"],
            unit_idx=payload["unit_idx"],
            outcome=outcome,
            replies=replies,
        )
