"""Building and parsing audit copies: the JSON files in which a run records its tenant's ad units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorwright.functions.json_text import to_json_object, parse_typed_object_array
from floorwright.functions.object_keys import audit_key, is_upload, newest_first
from floorwright.operators.rows import (
    deduplicate_by_key,
    ensure_min_partitions,
    with_columns_evaluated_once,
)
from floorwright.operators.skew import salted_join
from floorwright.operators.tenants import select_tenant_feeds
from floorwright.operators.units import deduplicate_units
from floorwright.schemas import DOCUMENT_COLUMNS, UNIT_DOCUMENT_SCHEMA


def select_audit_writers(tenants: DataFrame) -> DataFrame:
    """Return each audit copy's ``obj_key`` and the tenant that writes it. For a shared key, this is the last to run."""
    return (
        select_tenant_feeds(tenants)
        .groupBy(audit_key().alias("obj_key"))
        .agg(F.max("tenant_id").alias("tenant_id"))
    )


def select_audit_slots(tenants: DataFrame, managed_units: DataFrame) -> DataFrame:
    """Return the ``managed_units`` included in the audit copies of ``tenants``, each with its file's ``obj_key``."""
    slots = managed_units.select("tenant_id", "unit_idx", "unit_pos")
    return salted_join(
        slots, select_audit_writers(tenants), ["tenant_id"], spread_by="unit_idx"
    )


def build_audit_elements(
    tenants: DataFrame, managed_units: DataFrame, units: DataFrame
) -> DataFrame:
    """Serialize all units in the audit copies of ``tenants`` as ordered JSON elements for `write_json_arrays`."""
    documents = select_audit_slots(tenants, managed_units).join(units, "unit_pos")
    return documents.select(
        "obj_key",
        F.col("unit_idx").alias("position"),
        to_json_object(*DOCUMENT_COLUMNS).alias("json"),
    )


def parse_uploads(
    objects: DataFrame, fields: Sequence[str] = tuple(DOCUMENT_COLUMNS)
) -> DataFrame:
    """Parse the audit copies in an object store scan, adding ``documents`` with the given ``fields`` of each ad unit.

    ``documents`` is null unless the body is exactly one JSON array of objects.
    """
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(UNIT_DOCUMENT_SCHEMA)
            if field.name in fields
        ]
    )
    uploads = ensure_min_partitions(objects.filter(is_upload()))
    return with_columns_evaluated_once(
        uploads, documents=parse_typed_object_array(F.col("body"), schema)
    )


def explode_upload_documents(parsed_uploads: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document: ``obj_key``, ``doc_pos``, the upload's ``extra_cols`` and the document's fields."""
    documents = parsed_uploads.select(
        "obj_key", *extra_cols, F.posexplode("documents").alias("doc_pos", "document")
    )
    return documents.select("obj_key", "doc_pos", *extra_cols, "document.*")


def build_rollback_payloads(parsed_uploads: DataFrame, units: DataFrame) -> DataFrame:
    """Return current documents with floors reverted to their customer's latest audited values, where those differ.

    ``obj_key`` identifies the source audit copy.
    """
    audited_floors = (
        explode_upload_documents(parsed_uploads, "customer_id", "last_modified")
        .filter(F.col("bid_floors").isNotNull())
        .select(
            "customer_id",
            "id",
            "last_modified",
            "obj_key",
            "doc_pos",
            F.col("bid_floors").alias("recorded"),
        )
    )
    latest_floors = deduplicate_by_key(
        audited_floors, ["customer_id", "id"], [*newest_first(), "doc_pos"]
    )
    return (
        deduplicate_units(units)
        .join(latest_floors, ["customer_id", "id"])
        .filter(~F.col("recorded").eqNullSafe(F.col("bid_floors")))
        .withColumn("bid_floors", F.col("recorded"))
        .select("customer_id", "obj_key", *DOCUMENT_COLUMNS)
    )
