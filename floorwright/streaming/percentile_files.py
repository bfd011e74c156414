"""Streaming jobs that ingest incoming percentile files and refresh floors from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorwright.functions.object_keys import newest_first
from floorwright.operators.floors import (
    configure_units,
    country_floors,
    find_hot_files,
    build_update_payloads,
)
from floorwright.operators.ingest import (
    DAY_COLUMN,
    clean_records,
    rejects,
    drop_valid_bodies,
)
from floorwright.operators.ladders import build_snapshot_ladders
from floorwright.operators.listing import repartition_by_file, find_hot_apps, with_feeds
from floorwright.operators.records import is_usable, parse_all_snapshots
from floorwright.operators.rows import deduplicate_by_key
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.tenants import fan_out_to_tenants
from floorwright.operators.units import get_managed_units
from floorwright.rules import DEFAULT_RULES, FloorRules
from floorwright.schemas import FEED, PRICE_COLUMNS
from floorwright.sources.inputs import InputTables
from floorwright.streaming.job import StreamJob, cached
from floorwright.streaming.replay import replay
from floorwright.workspace import materialize, new_shared_path, run_concurrently

_FLOOR_COLUMNS = ["tenant_id", "unit_idx", "country", "ad_unit_id", "cpm", "obj_key"]


class PercentileIngest(StreamJob):
    """Appends valid records from incoming objects to ``percentiles`` and rejected data to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str, interval: str | None = None):
        super().__init__(spark, output, interval)
        self.percentiles = self._table("percentiles", partition_by=[DAY_COLUMN])
        self.quarantine = self._table("quarantine")

    def start(self, objects: DataFrame) -> list[StreamingQuery]:
        return [self._each_batch("ingest", objects, self._load)]

    def result(self) -> DataFrame:
        """Return each file's outcome (loaded or quarantined), stored row and price counts, and maximum CPM."""
        loaded = self.percentiles.read().select(
            "obj_key", F.array_compact(F.array(*PRICE_COLUMNS)).alias("prices")
        )
        rejected = self.quarantine.read().select(
            "obj_key", F.col("row_pos").isNull().alias("whole_file")
        )
        return (
            loaded.unionByName(rejected, allowMissingColumns=True)
            .groupBy("obj_key")
            .agg(
                F.when(F.some("whole_file"), "QUARANTINED")
                .otherwise("LOADED")
                .alias("outcome"),
                F.count("prices").alias("stored_rows"),
                F.zeroifnull(F.sum(F.array_size("prices"))).alias("stored_prices"),
                F.max(F.array_max("prices")).alias("top_cpm"),
            )
        )

    def _load(self, objects: DataFrame, batch_id: int) -> None:
        with cached(drop_valid_bodies(parse_all_snapshots(objects))) as parsed:
            self.quarantine.append(rejects(parsed), batch_id)
            self.percentiles.append(clean_records(parsed), batch_id)


class FloorRefresh(StreamJob):
    """Replaces a tenant's ``floors`` and appends its payloads to ``outbox`` whenever a newer usable file arrives.

    Malformed files and late-arriving older files are ignored, so the final floors are independent of arrival order.
    """

    def __init__(
        self,
        tenants: DataFrame,
        units: DataFrame,
        output: str,
        interval: str | None = None,
        rules: FloorRules = DEFAULT_RULES,
    ):
        super().__init__(tenants.sparkSession, output, interval)
        self.tenants = tenants
        self.units = units
        self.rules = rules
        self.managed = materialize(get_managed_units(tenants, units, rules=rules))
        self.large_tenants = HotKeys.of(self.managed, ["tenant_id"])
        self.in_use = self._table("snapshots_in_use", keys=FEED)
        self.floors = self._table("floors", keys=["tenant_id"])
        self.outbox = self._table("outbox")

    def start(self, objects: DataFrame) -> list[StreamingQuery]:
        return [self._each_batch("refresh", objects, self._refresh)]

    def result(self) -> DataFrame:
        """Return the floor and its source file for each tenant, unit and country."""
        return self.floors.read()

    def _refresh(self, objects: DataFrame, batch_id: int) -> None:
        usable = with_feeds(
            parse_all_snapshots(objects).filter(is_usable()),
            self.tenants,
            find_hot_apps(objects),
        )
        candidates = deduplicate_by_key(
            usable.select(*FEED, "obj_key", "last_modified", "records"),
            FEED,
            newest_first(),
        )
        sort_key = F.struct(*newest_first())
        current = self.in_use.read(before=batch_id, like=candidates).select(
            *FEED, sort_key.alias("held")
        )
        newer = candidates.join(current, FEED, "left").filter(
            F.col("held").isNull() | (sort_key < F.col("held"))
        )
        upserted = self.in_use.upsert(newer.drop("held"), batch_id).written_in(batch_id)

        tenant_snapshots = fan_out_to_tenants(
            upserted.select(*FEED, "obj_key"), self.tenants
        )
        slots = salted_join(
            self.managed,
            tenant_snapshots,
            ["tenant_id"],
            spread_by="unit_idx",
            hot=self.large_tenants,
        )
        slots = materialize(slots)
        ladders = build_snapshot_ladders(
            repartition_by_file(upserted).dropDuplicates(["obj_key"]), self.rules
        )
        hot_files = find_hot_files(slots)

        def upsert_floors() -> None:
            self.floors.upsert(
                country_floors(slots, ladders, hot_files).select(_FLOOR_COLUMNS),
                batch_id,
            )

        def append_payloads() -> None:
            payloads = build_update_payloads(
                materialize(configure_units(slots, ladders, hot_files)),
                self.units,
                "obj_key",
            )
            self.outbox.append(
                payloads.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                batch_id,
            )

        run_concurrently(self.spark, upsert_floors, append_payloads)


def stream_percentile_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest percentile files as a stream, storing valid records once and quarantining invalid files."""
    job = PercentileIngest(spark, output or new_shared_path(spark, "percentile-stream"))
    return replay(job, "last_modified", InputTables(spark, data_dir).objects)


def stream_floor_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh each tenant's floors from its latest usable file as files arrive."""
    inputs = InputTables(spark, data_dir)
    job = FloorRefresh(
        inputs.tenants, inputs.units, output or new_shared_path(spark, "floor-refresh")
    )
    return replay(job, "last_modified", inputs.objects)
