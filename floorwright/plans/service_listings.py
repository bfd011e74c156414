"""Jobs that process the ad service's unit listings for each account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.floor_lists import floors_digest
from floorwright.functions.json_text import member_names, object_texts, set_member
from floorwright.operators.audit import select_audit_slots, select_audit_writers
from floorwright.operators.edits import deduplicate_edits, unit_versions
from floorwright.operators.rows import deduplicate_by_key
from floorwright.operators.service_listings import (
    AFTER,
    ORIGINAL_JSON_COL,
    Listings,
    parse_unit_json,
)
from floorwright.operators.units import deduplicate_units, get_managed_units
from floorwright.plans.floor_run import (
    AUDIT_FOLDER,
    validate_output_outside_input,
    write_audit_files,
)
from floorwright.rules import DEFAULT_RULES, FloorRules
from floorwright.schemas import KNOWN_FIELDS, SETTING_COLUMNS
from floorwright.sinks.tables import store
from floorwright.sources.folder import read_objects
from floorwright.sources.inputs import InputTables
from floorwright.workspace import (
    materialize,
    materialize_all,
    new_shared_path,
    run_concurrently,
)

_UNIT_KEY = ["customer_id", "id"]


def unit_listing_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the service's listings into a typed table of ad units, and quarantine invalid records."""
    output = output or new_shared_path(spark, "listed-units")
    listings = Listings.of(InputTables(spark, data_dir).listings)
    parsed_units = listings.units().drop("page_id", ORIGINAL_JSON_COL)
    rejected_listings = listings.rejects()
    units, _ = run_concurrently(
        spark,
        lambda: store(parsed_units, f"{output}/listed_units"),
        lambda: store(rejected_listings, f"{output}/rejected_listings"),
    )
    return units.select(
        "customer_id", "stage", "doc_pos", *KNOWN_FIELDS, "extra_fields", "extra_json"
    )


def audit_from_fresh_listing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each tenant's audit file from its account's latest listing, and return the documents in those files."""
    output = output or new_shared_path(spark, "listed-audit")
    validate_output_outside_input(spark, data_dir, output)
    inputs = InputTables(spark, data_dir)
    listings = _get_latest_listings(inputs)
    tenants = materialize(listings.covering(inputs.tenants, "tenant_id"))
    audit_files = write_listed_audits(tenants, listings.units(), output)
    bodies = read_objects(
        audit_files.filter("written"), f"{output}/{AUDIT_FOLDER}"
    ).join(select_audit_writers(tenants), "obj_key")
    document = F.col("document")
    return bodies.select(
        "*", F.posexplode(object_texts(F.col("body"))).alias("unit_idx", "document")
    ).select(
        F.col("obj_key").alias("upload_key"),
        "unit_idx",
        "tenant_id",
        parse_unit_json(document, "id")["id"].alias("id"),
        member_names(document).alias("field_names"),
        document,
    )


def service_floor_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the service's floors with the edits sent, and requeue the floors of lost edits.

    A unit is ``BEHIND`` if its floors match an earlier version, and ``CHANGED_ELSEWHERE`` if they match no version.
    Only ``BEHIND`` units are resent, to avoid overwriting external changes. Accounts with incomplete listings are
    excluded.
    """
    output = output or new_shared_path(spark, "reconciliation")
    inputs = InputTables(spark, data_dir)
    listings = _get_latest_listings(inputs)
    current_units, edits = materialize_all(
        deduplicate_units(inputs.units, "customer_id", *SETTING_COLUMNS),
        deduplicate_edits(inputs.updates),
    )
    digest = floors_digest(F.col("bid_floors")).alias("meaning")
    versions = materialize(
        unit_versions(current_units, edits).select(
            "id", "version_no", "bid_floors", digest
        )
    )
    expected = versions.groupBy("id").agg(
        F.max("version_no").alias("expected_version"),
        F.max_by("bid_floors", "version_no").alias("expected_floors"),
    )
    covered_unit_keys = listings.covering(current_units.select(_UNIT_KEY), "id")
    version_by_digest = versions.groupBy("id", "meaning").agg(
        F.max("version_no").alias("match")
    )
    deduplicated_units = deduplicate_by_key(
        listings.units().select(*_UNIT_KEY, "doc_pos", "bid_floors", ORIGINAL_JSON_COL),
        _UNIT_KEY,
        ["doc_pos"],
    )
    listed_units = deduplicated_units.select(
        *_UNIT_KEY, ORIGINAL_JSON_COL, digest
    ).join(version_by_digest, ["id", "meaning"], "left")

    sync_state = (
        F.when(F.col("expected_version").isNull(), "UNTRACKED")
        .when(F.col(ORIGINAL_JSON_COL).isNull(), "NOT_LISTED")
        .when(F.col("match") == F.col("expected_version"), "IN_SYNC")
        .when(F.col("match").isNotNull(), "BEHIND")
        .otherwise("CHANGED_ELSEWHERE")
    )
    resend_floors = F.when(
        sync_state == "BEHIND", F.coalesce("expected_floors", F.array())
    )
    reconciled = materialize(
        listed_units.join(
            covered_unit_keys.join(expected, "id"), _UNIT_KEY, "full"
        ).select(
            *_UNIT_KEY,
            sync_state.alias("sync_state"),
            "expected_version",
            F.when(F.col("expected_version").isNotNull(), F.col("match")).alias(
                "held_version"
            ),
            resend_floors.alias("resend_floors"),
            F.when(
                resend_floors.isNotNull(),
                set_member(F.col(ORIGINAL_JSON_COL), "bid_floors", resend_floors),
            ).alias("document"),
        )
    )
    store(reconciled.select(*_UNIT_KEY, "document").dropna(), f"{output}/resend_outbox")
    return reconciled.drop("document")


def write_listed_audits(
    tenants: DataFrame, units: DataFrame, output: str, rules: FloorRules = DEFAULT_RULES
) -> DataFrame:
    """Write the original JSON of each tenant's eligible ``units`` to audit files, and return the files' keys.

    A tenant with no eligible units gets an empty array.
    """
    managed_units = get_managed_units(tenants, units, rules=rules)
    slots = select_audit_slots(tenants, managed_units).join(
        units.select("unit_pos", ORIGINAL_JSON_COL), "unit_pos"
    )
    elements = slots.select(
        "obj_key",
        F.col("unit_idx").alias("position"),
        F.col(ORIGINAL_JSON_COL).alias("json"),
    )
    return write_audit_files(
        elements.unionByName(select_audit_writers(tenants).select("obj_key"), True),
        output,
    )


def _get_latest_listings(inputs: InputTables) -> Listings:
    return Listings.of(inputs.listings.filter(F.col("stage") == AFTER))
