"""Jobs that read and edit ad units outside the floor job."""

from pyspark.sql import DataFrame, SparkSession

from floorwright.operators.audit import parse_uploads, build_rollback_payloads
from floorwright.operators.edits import (
    apply_net_changes,
    deduplicate_edits,
    compute_net_changes,
    unit_versions,
    find_unknown_unit_edits,
)
from floorwright.operators.lookups import look_up_experiments, look_up_units
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.units import deduplicate_units
from floorwright.schemas import DOCUMENT_COLUMNS, SETTING_COLUMNS
from floorwright.sinks.tables import store
from floorwright.sources.inputs import InputTables
from floorwright.workspace import (
    materialize,
    materialize_all,
    new_shared_path,
    run_concurrently,
)

EDITED_UNIT_COLUMNS = ["id", *SETTING_COLUMNS, "updates_applied", "last_update_id"]


def unit_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all ad unit lookups by id, including only the optional fields that each lookup requested."""
    inputs = InputTables(spark, data_dir)
    return look_up_units(inputs.lookups, inputs.units)


def experiment_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all experiment lookups by unit id, including only the optional fields that each lookup requested."""
    inputs = InputTables(spark, data_dir)
    return look_up_experiments(inputs.lookups, inputs.experiments)


def apply_unit_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all queued edits, write the updated unit table, and quarantine edits of unknown units."""
    output = output or new_shared_path(spark, "unit-updates")
    inputs = InputTables(spark, data_dir)
    updated_units = apply_net_changes(
        deduplicate_units(inputs.units),
        compute_net_changes(deduplicate_edits(inputs.updates)),
    )
    rejected_edits = deduplicate_edits(
        find_unknown_unit_edits(inputs.updates, inputs.units)
    )
    units, _ = run_concurrently(
        spark,
        lambda: store(updated_units, f"{output}/units"),
        lambda: store(rejected_edits, f"{output}/rejected_updates"),
    )
    return units.select(EDITED_UNIT_COLUMNS)


def edit_payload_outbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the outbox with a full document for each queued edit, and quarantine edits of unknown units.

    The service doesn't support partial updates, so each edit is merged into its base document. A unit's documents are
    stored together, sorted by ``send_no``.
    """
    output = output or new_shared_path(spark, "edit-outbox")
    inputs = InputTables(spark, data_dir)
    current_units, edits = materialize_all(
        deduplicate_units(inputs.units), deduplicate_edits(inputs.updates)
    )
    edited_versions = (
        unit_versions(current_units, edits)
        .filter("version_no > 0")
        .withColumnRenamed("version_no", "send_no")
    )
    hot_keys = HotKeys.of(edits.withColumnRenamed("ad_unit_id", "id"), ["id"])
    documents = salted_join(
        edited_versions,
        current_units.drop(*SETTING_COLUMNS),
        ["id"],
        spread_by="update_id",
        hot=hot_keys,
    )
    payloads = documents.select(
        "update_id", "send_no", "customer_id", *DOCUMENT_COLUMNS
    )
    outbox, _ = run_concurrently(
        spark,
        lambda: store(
            payloads.hint("rebalance", "id").sortWithinPartitions("id", "send_no"),
            f"{output}/edit_outbox",
        ),
        lambda: store(
            find_unknown_unit_edits(edits, inputs.units), f"{output}/rejected_updates"
        ),
    )
    return outbox


def unit_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each unit's version history from the edit queue, with a validity interval for each version."""
    output = output or new_shared_path(spark, "unit-versions")
    inputs = InputTables(spark, data_dir)
    versions = unit_versions(
        deduplicate_units(inputs.units, *SETTING_COLUMNS),
        materialize(deduplicate_edits(inputs.updates)),
    )
    return store(versions, f"{output}/unit_versions")


def rollback_from_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an outbox of payloads that roll units back to the floors in their latest audit file."""
    output = output or new_shared_path(spark, "rollback")
    inputs = InputTables(spark, data_dir)
    uploads = parse_uploads(inputs.objects, ["id", "bid_floors"])
    outbox = store(
        build_rollback_payloads(uploads, inputs.units), f"{output}/rollback_outbox"
    )
    return outbox.select("id", "obj_key", "name", "disabled", "bid_floors")
