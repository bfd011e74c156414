"""Reports that flatten, validate and compare the floor lists of ad units."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.arrays import duplicates_by_field
from floorwright.functions.floor_lists import (
    INCLUDE,
    differing_floors,
    entry_countries,
    floors_by_country,
)
from floorwright.functions.object_keys import audit_file_name, newest_first
from floorwright.functions.prices import cpm_number
from floorwright.operators.audit import parse_uploads, explode_upload_documents
from floorwright.operators.countries import collect_country_codes
from floorwright.operators.floors import compute_floor_changes
from floorwright.operators.rows import deduplicate_by_key, ensure_min_partitions
from floorwright.operators.skew import salted_join
from floorwright.operators.tenants import beside_tenants, get_distinct_feeds
from floorwright.operators.units import deduplicate_units, get_managed_units
from floorwright.plans.floor_update import build_latest_run
from floorwright.rules import DEFAULT_RULES
from floorwright.schemas import APP_KEY, FEED
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize


def current_floor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the current floors of all ad units into one price per unit and country."""
    units = deduplicate_units(
        InputTables(spark, data_dir).units, "customer_id", "bid_floors"
    )
    floors = units.select(
        "*", F.explode(floors_by_country(F.col("bid_floors"))).alias("country", "floor")
    )
    return floors.select("id", "country", "customer_id", "floor.*")


def floor_change_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: show per unit and country what the floor job would add, remove, raise, lower or leave unchanged."""
    run = build_latest_run(spark, data_dir)
    changes = compute_floor_changes(run.configurations(), run.units)
    old_cpm = F.col("old_cpm")
    new_cpm = F.col("new_cpm")
    change_kind = (
        F.when(old_cpm.isNull(), "ADDED")
        .when(new_cpm.isNull(), "REMOVED")
        .when(new_cpm > old_cpm, "RAISED")
        .when(new_cpm < old_cpm, "LOWERED")
        .otherwise("SAME")
    )
    return changes.select(
        "tenant_id",
        "unit_idx",
        "country",
        "ad_unit_id",
        old_cpm,
        new_cpm,
        change_kind.alias("change_kind"),
    )


def experiment_floor_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries in which an active experiment's floor differs from that of its ad unit."""
    inputs = InputTables(spark, data_dir)
    active_experiments = inputs.experiments.filter(
        ~F.col("disabled").eqNullSafe(True) & F.col("bid_floors").isNotNull()
    )
    units = deduplicate_units(inputs.units, "bid_floors").withColumnsRenamed(
        {"id": "ad_unit_id", "bid_floors": "control"}
    )
    differences = F.explode(
        differing_floors(F.col("control"), F.col("bid_floors"))
    ).alias("country", "cpm")
    unit_cpm = F.col("cpm.old_cpm")
    experiment_cpm = F.col("cpm.new_cpm")
    return (
        active_experiments.join(units, "ad_unit_id")
        .select("ad_unit_id", "experiment_name", differences)
        .select(
            "ad_unit_id",
            "country",
            "experiment_name",
            unit_cpm.alias("unit_cpm"),
            experiment_cpm.alias("experiment_cpm"),
            F.when(unit_cpm > 0, experiment_cpm / unit_cpm).alias("ratio"),
        )
    )


def floor_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find floor entries that are malformed, out of range or ambiguous, or that the ad service would drop."""
    inputs = InputTables(spark, data_dir)
    errors = _validate_floor_list(
        F.col("bid_floors"), collect_country_codes(inputs.countries)
    )
    return ensure_min_partitions(inputs.units).select(
        "unit_pos", F.inline(errors), "id"
    )


def audit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tenant's latest audit file with its live units, to find floors that were changed outside the job."""
    inputs = InputTables(spark, data_dir)
    uploads = parse_uploads(inputs.objects, ["id", "bid_floors"])
    valid_uploads = materialize(
        uploads.filter(F.col("documents").isNotNull()).drop("body")
    )
    candidate_uploads = salted_join(
        valid_uploads.drop("documents"),
        get_distinct_feeds(inputs.tenants),
        APP_KEY,
        spread_by="obj_key",
    )
    feed_audits = candidate_uploads.filter(
        F.col("obj_key").endswith(F.concat(F.lit("/"), audit_file_name()))
    )
    latest_audits = materialize(
        beside_tenants(
            deduplicate_by_key(feed_audits, FEED, newest_first()), inputs.tenants
        )
    )

    unit_key = ["tenant_id", "ad_unit_id"]
    documents = explode_upload_documents(valid_uploads).withColumnsRenamed(
        {"id": "ad_unit_id", "bid_floors": "audited"}
    )
    audited_units = deduplicate_by_key(
        documents.dropna(subset="ad_unit_id"), ["obj_key", "ad_unit_id"], ["doc_pos"]
    )
    managed_units = get_managed_units(latest_audits, inputs.units)
    first_positions = managed_units.groupBy(unit_key).agg(
        F.min_by("unit_pos", "unit_idx").alias("unit_pos")
    )
    live_units = first_positions.join(
        inputs.units.select("unit_pos", "bid_floors"), "unit_pos"
    )

    is_audit_only = F.col("unit_pos").isNull()
    is_live_only = F.col("doc_pos").isNull()
    diff_count = F.when(
        ~is_audit_only & ~is_live_only,
        F.size(differing_floors(F.col("audited"), F.col("bid_floors"))),
    )
    drift = (
        F.when(is_audit_only, "ONLY_AUDIT")
        .when(is_live_only, "ONLY_LIVE")
        .when(F.col("countries_differing") > 0, "FLOORS_DIFFER")
        .otherwise("SAME")
    )
    joined = latest_audits.join(audited_units, "obj_key").join(
        live_units, unit_key, "full"
    )
    compared = joined.withColumn("countries_differing", diff_count.cast("bigint"))
    return compared.select(*unit_key, drift.alias("drift"), "countries_differing")


def _validate_floor_list(bid_floors: Column, country_codes: list[str]) -> Column:
    """Return a floor list's validation errors as an array of ``(entry_pos, problem)`` structs."""

    def build_error(position: Column, error_code: str) -> Column:
        return F.struct(position.alias("entry_pos"), F.lit(error_code).alias("problem"))

    def with_position(value: Column, position: Column) -> Column:
        return F.struct(value.alias("value"), position.alias("entry_pos"))

    def check_duplicates(indexed_values: Column, error_code: str) -> Column:
        duplicates = duplicates_by_field(
            F.filter(indexed_values, lambda item: item["value"].isNotNull()), "value"
        )
        return F.transform(
            F.array_distinct(duplicates["entry_pos"]),
            lambda position: build_error(position, error_code),
        )

    def validate_entry(entry: Column, position: Column) -> Column:
        cpm = cpm_number(entry["cpm"])
        countries = entry["countries"]["values"]
        checks = {
            "BAD_CPM": cpm.isNull(),
            "OUT_OF_RANGE": (cpm <= 0) | (cpm > DEFAULT_RULES.cap),
            "NOT_INCLUDE": ~entry["countries"]["type"].eqNullSafe(INCLUDE),
            "NO_COUNTRIES": countries.isNull() | (F.size(countries) == 0),
            "UNKNOWN_COUNTRY": F.exists(
                countries,
                lambda country: country.isNull()
                | ~F.lower(country).isin(country_codes),
            ),
        }
        return F.array_compact(
            F.array(
                *(
                    F.when(condition, build_error(position, error_code))
                    for error_code, condition in checks.items()
                )
            )
        )

    def index_countries(entry: Column, position: Column) -> Column:
        return F.transform(
            entry_countries(entry), lambda country: with_position(country, position)
        )

    return F.concat(
        F.flatten(F.transform(bid_floors, validate_entry)),
        check_duplicates(
            F.transform(
                bid_floors,
                lambda entry, position: with_position(
                    cpm_number(entry["cpm"]), position
                ),
            ),
            "REPEATED_CPM",
        ),
        check_duplicates(
            F.flatten(F.transform(bid_floors, index_countries)), "REPEATED_COUNTRY"
        ),
    )
