"""The end-to-end floor job, plus a standalone job for each of its stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.filesystems import glob_paths
from floorwright.functions.json_text import parse_object_array
from floorwright.functions.object_keys import app_prefix
from floorwright.operators.floors import (
    CONFIGURATION_COLUMNS,
    explode_floor_entries,
    merge_floors,
    build_update_payloads,
)
from floorwright.operators.listing import get_latest_snapshots
from floorwright.operators.service_listings import Listings
from floorwright.operators.units import get_managed_units
from floorwright.plans.floor_run import (
    AUDIT_FOLDER,
    FloorRun,
    validate_output_outside_input,
    write_audit_copies,
    write_outbox,
)
from floorwright.rules import DEFAULT_RULES, FloorRules
from floorwright.schemas import SETTING_COLUMNS, UNIT_DOCUMENT_SCHEMA
from floorwright.sinks.tables import store
from floorwright.sources.folder import (
    read_objects,
    read_unit_documents,
    read_unit_lists,
)
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize, new_shared_path

UNITS_FOLDER = "ad_units"
UNIT_LISTS_FOLDER = "unit_lists"


def build_latest_run(spark: SparkSession, data_dir: str) -> FloorRun:
    """Build a `FloorRun` for all tenants in ``data_dir`` from their latest snapshots."""
    inputs = InputTables(spark, data_dir)
    return FloorRun.from_tables(inputs.tenants, inputs.objects, inputs.units)


def floor_update_all_tenants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full floor job for every tenant and return the resulting floor entries.

    Writes a status per tenant, the payloads to send, the updated unit table and the audit copies.
    """
    output = output or new_shared_path(spark, "floor-update")
    return explode_floor_entries(
        update_from_tables(data_dir, output, InputTables(spark, data_dir).tenants)
    )


def update_from_tables(
    data_dir: str,
    output_root: str,
    tenants: DataFrame,
    rules: FloorRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Run the full floor job on the object and unit tables in ``data_dir`` and return the stored configurations.

    For a single tenant, use `create_single_tenant_df` and set ``strict`` so that a failed check raises `TenantRunError`.
    """
    inputs = InputTables(tenants.sparkSession, data_dir)
    run = FloorRun.from_tables(tenants, inputs.objects, inputs.units, rules)
    return run.publish(output_root, strict).select(CONFIGURATION_COLUMNS)


def update_from_folder(
    input_root: str,
    output_root: str,
    tenants: DataFrame,
    rules: FloorRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Run the full floor job on a directory tree and return the stored configurations.

    ``input_root`` contains the percentile files under ``percentile`` and the units in one of two formats. If present,
    ``unit_lists`` holds one ``<customer_id>.json`` array per account, as returned by the service. Otherwise ``ad_units``
    holds a JSON Lines export. Missing or malformed arrays are recorded in the ``rejected_listings`` table.
    """
    spark = tenants.sparkSession
    validate_output_outside_input(spark, input_root, output_root)
    if glob_paths(spark, input_root, UNIT_LISTS_FOLDER):
        listings = Listings.of(
            materialize(read_unit_lists(tenants, f"{input_root}/{UNIT_LISTS_FOLDER}"))
        )
        store(listings.rejects(), f"{output_root}/rejected_listings")
        units = listings.units()
    else:
        units = materialize(read_unit_documents(spark, f"{input_root}/{UNITS_FOLDER}"))
    run = FloorRun.from_folder(tenants, input_root, units, rules)
    return run.publish(output_root, strict).select(CONFIGURATION_COLUMNS)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tenant's latest percentile snapshot by modification time, not by the date in its key."""
    inputs = InputTables(spark, data_dir)
    latest = get_latest_snapshots(inputs.tenants, inputs.objects)
    return latest.select(
        "tenant_id",
        app_prefix().alias("key_prefix"),
        "snapshots",
        "obj_key",
        "last_modified",
    )


def eligible_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ad units that each tenant manages, ranked in the order that ladder steps are assigned."""
    inputs = InputTables(spark, data_dir)
    return get_managed_units(inputs.tenants, inputs.units)


def price_ladders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price ladder per country from each tenant's latest percentiles."""
    run = build_latest_run(spark, data_dir)
    return run.beside_tenants(run.steps).select(
        "tenant_id", "country", "price_idx", "price", "country_pos"
    )


def unit_country_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the n-th step of each country's ladder to the tenant's n-th unit and return a flat table."""
    floors = build_latest_run(spark, data_dir).country_floors()
    return floors.select(
        "tenant_id", "unit_idx", "country", "ad_unit_id", "price", "cpm"
    )


def unit_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's floor list, grouping countries by price, without writing any output."""
    return (
        build_latest_run(spark, data_dir).configurations().select(CONFIGURATION_COLUMNS)
    )


def tenant_run_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each tenant's run status: either success or the first failed check."""
    output = output or new_shared_path(spark, "run-status")
    return store(build_latest_run(spark, data_dir).statuses(), f"{output}/status")


def update_payload_outbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the outbox with one payload per configured unit: its full document with the new floors."""
    run = build_latest_run(spark, data_dir)
    payloads = build_update_payloads(materialize(run.configurations()), run.units)
    return write_outbox(payloads, output or new_shared_path(spark, "outbox"))


def merge_floors_into_units(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the unit table with the new floors merged in. Conflicts are resolved last-write-wins, in send order."""
    output = output or new_shared_path(spark, "merged-units")
    run = build_latest_run(spark, data_dir)
    merged_units = store(
        merge_floors(run.units, run.configurations()), f"{output}/units"
    )
    return merged_units.select("unit_pos", "id", "name", "bid_floors", "set_by_tenant")


def audit_snapshot_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each successful tenant's updated units as one JSON file, and return the documents in those files."""
    output = output or new_shared_path(spark, "audit-export")
    run = build_latest_run(spark, data_dir)
    configurations = materialize(run.configurations())
    merged_units = merge_floors(run.units, configurations)
    audit_files = write_audit_copies(
        run.tenants, configurations, run.managed, merged_units, output
    )
    bodies = read_objects(audit_files.filter("written"), f"{output}/{AUDIT_FOLDER}")
    documents = bodies.select(
        "obj_key", F.posexplode(parse_object_array(F.col("body"), UNIT_DOCUMENT_SCHEMA))
    )
    setting_cols = [F.col("col")[name].alias(name) for name in ["id", *SETTING_COLUMNS]]
    return documents.select(
        F.col("obj_key").alias("upload_key"),
        F.col("pos").alias("doc_pos"),
        *setting_cols,
    )
