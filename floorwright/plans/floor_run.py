"""Orchestrate a single run of the floor job for any number of tenants."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.filesystems import FileRoot
from floorwright.operators import floors
from floorwright.operators.audit import build_audit_elements
from floorwright.operators.ladders import compute_ladder_depths, build_snapshot_ladders
from floorwright.operators.listing import (
    repartition_by_file,
    fetch_latest_bodies,
    get_latest_snapshots,
)
from floorwright.operators.records import is_valid_snapshot, parse_snapshots
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.units import get_managed_units, with_unit_count
from floorwright.rules import DEFAULT_RULES, FloorRules
from floorwright.sinks.json_files import write_json_arrays
from floorwright.sinks.tables import store
from floorwright.sources.folder import list_objects, read_objects
from floorwright.workspace import materialize, run_concurrently

AUDIT_FOLDER = "audit"
STATUS_COLUMNS = ["tenant_id", "status", "obj_key", "unit_count", "configured_units"]

_FAILURE_MESSAGES = {
    floors.NO_LISTING: "The ad service gave no complete list of the account's ad units",
    floors.NO_PERCENTILES: "No percentiles JSON found for the tenant's platform and ad type",
    floors.BAD_PERCENTILES: "The newest percentile file, {obj_key}, is broken",
    floors.NO_AD_UNITS: "The tenant has no eligible ad units",
    floors.NO_CONFIGURATIONS: "The newest percentile file, {obj_key}, prices no country",
}


class TenantRunError(RuntimeError):
    """Raised when a tenant fails validation in strict mode. ``status`` identifies the failed check."""

    def __init__(self, status: str, obj_key: str | None):
        super().__init__(_FAILURE_MESSAGES[status].format(obj_key=obj_key))
        self.status = status


@dataclass(frozen=True)
class FloorRun:
    """A run's tenants, ad units and selected percentile snapshots, and the DataFrames derived from them.

    Attributes:
        tenants: Materialized tenants with their snapshot's ``obj_key`` and ``last_modified``, null if there is none.
        snapshots: The parsed snapshots selected for those tenants.
    """

    tenants: DataFrame
    units: DataFrame
    snapshots: DataFrame
    rules: FloorRules = DEFAULT_RULES

    @classmethod
    def from_tables(
        cls,
        tenants: DataFrame,
        objects: DataFrame,
        units: DataFrame,
        rules: FloorRules = DEFAULT_RULES,
    ) -> "FloorRun":
        """Create a run from an object table, parsing only each tenant's latest snapshot."""
        latest_snapshots = materialize(get_latest_snapshots(tenants, objects))
        return cls(
            latest_snapshots,
            units,
            parse_snapshots(fetch_latest_bodies(objects, latest_snapshots)),
            rules,
        )

    @classmethod
    def from_folder(
        cls,
        tenants: DataFrame,
        folder: str,
        units: DataFrame,
        rules: FloorRules = DEFAULT_RULES,
    ) -> "FloorRun":
        """Create a run from a directory tree, reading only each tenant's latest snapshot."""
        latest_snapshots = materialize(
            get_latest_snapshots(tenants, materialize(list_objects(tenants, folder)))
        )
        return cls(
            latest_snapshots,
            units,
            parse_snapshots(read_objects(latest_snapshots, folder)),
            rules,
        )

    @cached_property
    def managed(self) -> DataFrame:
        """Each tenant's ranked eligible units with its snapshot metadata, materialized."""
        return materialize(
            get_managed_units(
                self.tenants, self.units, "obj_key", "last_modified", rules=self.rules
            )
        )

    @cached_property
    def steps(self) -> DataFrame:
        """The price ladder steps of the selected snapshots."""
        return build_snapshot_ladders(self.snapshots, self.rules)

    @cached_property
    def _shared_files(self) -> HotKeys:
        return floors.find_hot_files(self.tenants)

    def beside_tenants(self, snapshot_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join tenants to ``snapshot_df`` on ``obj_key``."""
        return salted_join(
            self.tenants,
            snapshot_df,
            ["obj_key"],
            how,
            spread_by="tenant_id",
            hot=self._shared_files,
        )

    def beside_unit_counts(
        self, snapshot_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join like `beside_tenants`, also including each tenant's ``unit_count``."""
        unit_counts = with_unit_count(self.tenants, self.units, self.rules)
        return salted_join(
            unit_counts,
            snapshot_df,
            ["obj_key"],
            how,
            spread_by="tenant_id",
            hot=self._shared_files,
        )

    def country_floors(self) -> DataFrame:
        """Return one floor per tenant, unit and country."""
        return floors.country_floors(self.managed, self.steps, self._shared_files)

    def configurations(self) -> DataFrame:
        """Return one floor list per tenant and unit."""
        return floors.configure_units(self.managed, self.steps, self._shared_files)

    def statuses(self) -> DataFrame:
        """Return each tenant's run status."""
        return floors.with_statuses(
            self.beside_unit_counts(compute_ladder_depths(self.snapshots), "left")
        ).select(STATUS_COLUMNS)

    def prepare(self, output: str, strict: bool = False) -> DataFrame:
        """Write the ``status``, ``rejected_snapshots`` and ``configurations`` tables and return the configurations.

        Tenant failures are only recorded in ``status``. With ``strict``, they also raise `TenantRunError`.
        """
        spark = self.tenants.sparkSession
        snapshots, managed_units = run_concurrently(
            spark,
            lambda: materialize(self.snapshots.drop("body")),
            lambda: self.managed,
        )
        run = replace(self, snapshots=repartition_by_file(snapshots))
        configurations, statuses, _ = run_concurrently(
            spark,
            lambda: store(
                floors.configure_units(managed_units, run.steps, self._shared_files),
                f"{output}/configurations",
            ),
            lambda: store(run.statuses(), f"{output}/status"),
            lambda: store(
                snapshots.filter(~is_valid_snapshot()).drop("records"),
                f"{output}/rejected_snapshots",
            ),
        )
        if strict and (
            failed_tenant := statuses.filter(F.col("status") != floors.OK).first()
        ):
            raise TenantRunError(failed_tenant.status, failed_tenant.obj_key)
        return configurations

    def publish(self, output: str, strict: bool = False) -> DataFrame:
        """Run `prepare`, write the ``outbox`` and ``units`` tables and ``audit`` files, and return configurations."""
        configurations = self.prepare(output, strict)

        def merge_and_audit() -> None:
            merged_units = store(
                floors.merge_floors(self.units, configurations), f"{output}/units"
            )
            write_audit_copies(
                self.tenants, configurations, self.managed, merged_units, output
            )

        def write_payloads() -> None:
            write_outbox(
                floors.build_update_payloads(configurations, self.units), output
            )

        run_concurrently(self.tenants.sparkSession, merge_and_audit, write_payloads)
        return configurations


def write_outbox(payloads: DataFrame, output: str) -> DataFrame:
    """Overwrite the outbox table and return it as read back from storage.

    Rows are clustered by tenant and sorted, so reading one tenant skips the other tenants' row groups. Rebalancing
    splits a tenant that is too large for one file.
    """
    sorted_payloads = payloads.hint("rebalance", "tenant_id").sortWithinPartitions(
        "tenant_id", "unit_idx"
    )
    return store(sorted_payloads, f"{output}/outbox")


def write_audit_copies(
    tenants: DataFrame,
    configurations: DataFrame,
    managed_units: DataFrame,
    merged_units: DataFrame,
    output: str,
) -> DataFrame:
    """Write an audit copy for each tenant with at least one configuration and return the object keys."""
    successful_tenants = tenants.join(
        configurations.filter(F.col("unit_idx") == 0), "tenant_id", "semi"
    )
    return write_audit_files(
        build_audit_elements(successful_tenants, managed_units, merged_units), output
    )


def write_audit_files(elements: DataFrame, output: str) -> DataFrame:
    """Write ``elements`` as JSON arrays to the audit directory and record the files in the ``audit_files`` table."""
    return write_json_arrays(
        elements, f"{output}/{AUDIT_FOLDER}", f"{output}/audit_files"
    )


def validate_output_outside_input(
    spark: SparkSession, input_root: str, output_root: str
) -> None:
    """Raise `ValueError` if the output root is inside the input root, where a later run would read it as input."""
    if FileRoot.at(spark, input_root).contains(FileRoot.at(spark, output_root)):
        raise ValueError(
            f"The output root {output_root} must lie outside the input root {input_root}"
        )
