"""A scheduled, incremental floor run that only reprocesses tenants with a new percentile snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.operators.listing import fetch_latest_bodies, get_latest_snapshots
from floorwright.operators.records import parse_snapshots
from floorwright.operators.skew import salted_join
from floorwright.plans.floor_run import FloorRun
from floorwright.rules import DEFAULT_RULES, FloorRules
from floorwright.sinks.tables import Table
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize

_SELECTED_SNAPSHOT_COLUMNS = ["tenant_id", "obj_key", "last_modified"]
_PACKAGE_KEY = ["customer_id", "package_name"]
_FLOOR_KEY = ["tenant_id", "unit_idx", "country"]


class IncrementalFloors:
    """Maintains a table of floors per tenant, unit and country, and tracks each tenant's last processed snapshot.

    Only a new snapshot triggers reprocessing. After changing tenants, units or rules, use a new output directory.
    """

    def __init__(
        self, spark: SparkSession, output: str, rules: FloorRules = DEFAULT_RULES
    ):
        self.floors = Table(spark, f"{output}/floors", keys=["tenant_id"])
        self.seen = Table(spark, f"{output}/seen_snapshots", keys=["tenant_id"])
        self.rules = rules

    def update(
        self, tenants: DataFrame, objects: DataFrame, units: DataFrame
    ) -> DataFrame:
        """Upsert floors for tenants with a new snapshot and return the inserted, updated and deleted floors.

        A tenant whose new snapshot yields no floors keeps its existing ones. Floors are committed before snapshots are
        marked as processed, so a failure between the two writes only causes reprocessing.
        """
        latest_snapshots = get_latest_snapshots(tenants, objects).dropna(
            subset="obj_key"
        )
        pending = materialize(
            latest_snapshots.join(
                self.seen.read(like=latest_snapshots),
                _SELECTED_SNAPSHOT_COLUMNS,
                "anti",
            )
        )
        pending_units = salted_join(
            units,
            pending.select(_PACKAGE_KEY).distinct(),
            _PACKAGE_KEY,
            "semi",
            spread_by="unit_pos",
        )
        run = FloorRun(
            pending,
            pending_units,
            parse_snapshots(fetch_latest_bodies(objects, pending)),
            self.rules,
        )
        version = self.floors.next_version()
        floors = run.country_floors().select(*_FLOOR_KEY, "ad_unit_id", "price", "cpm")
        new_floors = self.floors.upsert(floors, version).written_in(version)
        self.seen.upsert(pending.select(_SELECTED_SNAPSHOT_COLUMNS))
        old_floors = self.floors.read(before=version, like=new_floors)
        return _diff_floors(
            old_floors.join(
                new_floors.select("tenant_id").distinct(), "tenant_id", "semi"
            ),
            new_floors,
        )


def incremental_floor_update(
    spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    """Reprocess tenants with a new snapshot since the last run in ``output`` and return the changed floors."""
    inputs = InputTables(spark, data_dir)
    return IncrementalFloors(spark, output).update(
        inputs.tenants, inputs.objects, inputs.units
    )


def _diff_floors(old_floors: DataFrame, new_floors: DataFrame) -> DataFrame:
    old_cpm = F.col("old_cpm")
    new_cpm = F.col("new_cpm")
    change_kind = (
        F.when(old_cpm.isNull(), "INSERT")
        .when(new_cpm.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    return (
        old_floors.select(*_FLOOR_KEY, F.col("cpm").alias("old_cpm"))
        .join(
            new_floors.select(*_FLOOR_KEY, F.col("cpm").alias("new_cpm")),
            _FLOOR_KEY,
            "full",
        )
        .filter(~old_cpm.eqNullSafe(new_cpm))
        .select(*_FLOOR_KEY, change_kind.alias("change_kind"), old_cpm, new_cpm)
    )
