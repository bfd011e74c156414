"""Jobs that send floor updates to the ad service and audit them using its post-update listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.floor_lists import floors_digest
from floorwright.functions.json_text import (
    merge_objects,
    object_texts,
    set_member,
    drop_members,
)
from floorwright.operators.floors import (
    NO_LISTING,
    NOT_AUDITED,
    OK,
    SEND_FAILED,
    build_update_payloads,
)
from floorwright.operators.rows import with_columns_evaluated_once
from floorwright.operators.service_listings import (
    AFTER,
    BEFORE,
    ORIGINAL_JSON_COL,
    Listings,
)
from floorwright.operators.skew import salted_join
from floorwright.plans.floor_run import (
    FloorRun,
    TenantRunError,
    validate_output_outside_input,
    write_outbox,
)
from floorwright.plans.floor_update import update_payload_outbox
from floorwright.plans.service_listings import write_listed_audits
from floorwright.rules import DEFAULT_RULES, FloorRules
from floorwright.schemas import KNOWN_FIELDS
from floorwright.sinks.ad_service import FAILED, send_payloads
from floorwright.sinks.tables import Table, store
from floorwright.sources.ad_service import AdService, RecordedService
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize, new_shared_path, run_concurrently

_PAYLOAD_KEY = ["tenant_id", "unit_idx"]
_UNIT_KEY = ["customer_id", "ad_unit_id"]


def floor_update_via_service(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: AdService | None = None,
) -> DataFrame:
    """Run the full floor job against the ad service, using recorded responses by default. See `update_service`."""
    inputs = InputTables(spark, data_dir)
    service = service or RecordedService(inputs.listings, inputs.replies)
    return update_service(
        inputs.objects,
        output or new_shared_path(spark, "service-update"),
        inputs.tenants,
        service,
    )


def deliver_updates_to_service(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: AdService | None = None,
) -> DataFrame:
    """Send every outbox payload to the ad service, using recorded responses by default. See `deliver`.

    The outbox is built from an export that may be stale, so no payload is skipped as unchanged.
    """
    output = output or new_shared_path(spark, "delivery")
    inputs = InputTables(spark, data_dir)
    outbox = update_payload_outbox(spark, data_dir, output).withColumn(
        "ad_unit_id", F.col("id")
    )
    outbox = salted_join(
        outbox,
        inputs.tenants.select("tenant_id", "customer_id"),
        ["tenant_id"],
        spread_by="unit_idx",
    )
    extra_objects = object_texts(F.concat(F.lit("["), "extra_json", F.lit("]")))
    null_digest = F.lit(None).cast("string")
    payloads = with_columns_evaluated_once(outbox, extra=extra_objects).withColumns(
        {
            "document": _serialize_unit(F.col("extra")),
            "new_floors": null_digest,
            "held_floors": null_digest,
        }
    )
    service = service or RecordedService(inputs.listings, inputs.replies)
    return deliver(materialize(payloads), inputs.tenants, service, output)


def update_service(
    snapshots: DataFrame | str,
    output: str,
    tenants: DataFrame,
    service: AdService,
    rules: FloorRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """List the units, compute floors from ``snapshots`` (an object table or a directory tree) and send the changes.

    Each payload is the document listed by the service with only its floors replaced. Returns the result of `deliver`.
    The ``status`` table also reports ``NO_LISTING`` (which only stops the affected account's tenants), ``SEND_FAILED``
    and ``NOT_AUDITED``. With ``strict``, a tenant failing validation raises `TenantRunError` before anything is sent.
    """
    spark = tenants.sparkSession
    if isinstance(snapshots, str):
        validate_output_outside_input(spark, snapshots, output)
    listings_before = _list_units(service, tenants, BEFORE, output)
    unlisted_tenants = tenants.join(
        listings_before.covering(tenants, "tenant_id"), "tenant_id", "anti"
    )
    if strict and not unlisted_tenants.isEmpty():
        raise TenantRunError(NO_LISTING, None)
    units = listings_before.units()
    create_run = (
        FloorRun.from_folder if isinstance(snapshots, str) else FloorRun.from_tables
    )
    run = create_run(tenants, snapshots, units, rules)
    documents = materialize(
        build_update_payloads(
            run.prepare(output, strict), units, *_UNIT_KEY, ORIGINAL_JSON_COL
        )
    )
    first_listed_floors = F.min_by("bid_floors", "unit_pos").alias("held")
    current_floors = units.groupBy("customer_id", F.col("id").alias("ad_unit_id")).agg(
        first_listed_floors
    )
    payloads = salted_join(
        documents, current_floors, _UNIT_KEY, spread_by=F.struct(*_PAYLOAD_KEY)
    ).select(
        *_PAYLOAD_KEY,
        *_UNIT_KEY,
        "bid_floors",
        set_member(F.col(ORIGINAL_JSON_COL), "bid_floors", F.col("bid_floors")).alias(
            "document"
        ),
        floors_digest(F.col("bid_floors")).alias("new_floors"),
        floors_digest(F.col("held")).alias("held_floors"),
    )
    outcomes = deliver(write_outbox(payloads, output), tenants, service, output, rules)
    _finalize_statuses(Table(spark, f"{output}/status"), unlisted_tenants, outcomes)
    return outcomes


def deliver(
    payloads: DataFrame,
    tenants: DataFrame,
    service: AdService,
    output: str,
    rules: FloorRules = DEFAULT_RULES,
) -> DataFrame:
    """Call `send_payloads`, list the units again and write audit copies of exactly what the service returned.

    The ``attempts`` table logs each request with its document and response. Writes and returns ``outcomes``: each
    payload's ``outcome``, its number of ``attempts``, the last ``status_code``, and whether its tenant was ``audited``,
    which requires a complete listing and no failed payloads.
    """
    requests = payloads.select(
        *_PAYLOAD_KEY, *_UNIT_KEY, "document", "new_floors", "held_floors"
    )
    receipts = store(send_payloads(requests, service), f"{output}/receipts")
    failure_counts = receipts.groupBy("tenant_id").agg(
        F.count_if(F.col("outcome") == FAILED).alias("failures")
    )
    successful_tenants = tenants.join(
        failure_counts.filter("failures = 0"), "tenant_id", "semi"
    )
    listings_after = _list_units(service, successful_tenants, AFTER, output)
    audited = materialize(listings_after.covering(successful_tenants, "tenant_id"))

    deliveries = receipts.join(payloads, _PAYLOAD_KEY)
    calls = deliveries.select(
        "*", F.posexplode("replies").alias("earlier_attempts", "reply")
    )
    attempts = calls.select(
        *_PAYLOAD_KEY,
        *_UNIT_KEY,
        (F.col("earlier_attempts") + 1).alias("attempt"),
        "document",
        "reply.*",
    )
    outcomes = salted_join(
        deliveries,
        audited.select("tenant_id", F.lit(True).alias("audited")),
        ["tenant_id"],
        "left",
        spread_by="unit_idx",
    ).select(
        *_PAYLOAD_KEY,
        "ad_unit_id",
        "bid_floors",
        "outcome",
        F.size("replies").alias("attempts"),
        F.try_element_at("replies.status_code", F.lit(-1)).alias("status_code"),
        F.col("audited").isNotNull().alias("audited"),
    )
    return run_concurrently(
        tenants.sparkSession,
        lambda: store(outcomes, f"{output}/outcomes"),
        lambda: store(attempts, f"{output}/attempts"),
        lambda: write_listed_audits(audited, listings_after.units(), output, rules),
    )[0]


def _list_units(
    service: AdService, accounts: DataFrame, stage: str, output: str
) -> Listings:
    listings = Listings.of(materialize(service.listings(accounts, stage)))
    store(listings.rejects(), f"{output}/rejected_listings_{stage}")
    return listings


def _serialize_unit(extra_objects: Column) -> Column:
    """Serialize a unit row to the service's JSON format, omitting null fields and merging in ``extra_json``."""
    merged_json = merge_objects(
        F.to_json(F.struct(*KNOWN_FIELDS)),
        drop_members(F.get(extra_objects, 0), KNOWN_FIELDS),
    )
    return F.when(F.array_size(extra_objects) == 1, merged_json).otherwise(
        F.to_json(F.struct(*KNOWN_FIELDS, "extra_json"))
    )


def _finalize_statuses(
    status_table: Table, unlisted_tenants: DataFrame, outcomes: DataFrame
) -> None:
    final_status = F.when(F.count_if(F.col("outcome") == FAILED) > 0, SEND_FAILED).when(
        F.every("audited"), OK
    )
    updates = outcomes.groupBy("tenant_id").agg(
        final_status.otherwise(NOT_AUDITED).alias("ending")
    )
    updates = updates.union(unlisted_tenants.select("tenant_id", F.lit(NO_LISTING)))
    merged = (
        status_table.read()
        .join(updates, "tenant_id", "left")
        .withColumn("status", F.coalesce("ending", "status"))
    )
    status_table.replace(merged.drop("ending"))
