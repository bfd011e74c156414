"""Jobs that ingest JSON from the object store into typed tables and manage object retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.object_keys import is_snapshot, is_upload
from floorwright.functions.times import hours
from floorwright.operators.audit import parse_uploads, explode_upload_documents
from floorwright.operators.ingest import (
    DAY_COLUMN,
    clean_records,
    rejects,
    drop_valid_bodies,
)
from floorwright.operators.listing import (
    list_feed_snapshots,
    find_hot_apps,
    max_last_modified,
    get_latest_snapshots,
)
from floorwright.operators.records import is_valid_snapshot, parse_all_snapshots
from floorwright.operators.skew import salted_join
from floorwright.operators.tenants import select_tenant_feeds
from floorwright.schemas import FEED, SETTING_COLUMNS
from floorwright.sinks.tables import Table, store
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize, new_shared_path, run_concurrently

RETENTION_HOURS = 14 * 24


def snapshot_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every percentile file and quarantine those that would fail a run, along with their raw content."""
    output = output or new_shared_path(spark, "snapshot-validation")
    validated = materialize(
        drop_valid_bodies(
            parse_all_snapshots(InputTables(spark, data_dir).objects)
        ).drop("records")
    )
    store(
        validated.filter(~is_valid_snapshot()).select("obj_key", "verdict", "body"),
        f"{output}/rejected_snapshots",
    )
    return validated.select("obj_key", "verdict", "record_count", "missing_fields")


def percentile_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all percentile files into a table of capped CPM prices, partitioned by day, and quarantine invalid data."""
    output = output or new_shared_path(spark, "percentile-ingest")
    parsed = materialize(
        drop_valid_bodies(parse_all_snapshots(InputTables(spark, data_dir).objects))
    )
    percentiles, _ = run_concurrently(
        spark,
        lambda: store(
            clean_records(parsed), f"{output}/percentiles", partition_by=[DAY_COLUMN]
        ),
        lambda: store(rejects(parsed), f"{output}/quarantine"),
    )
    return percentiles.drop(DAY_COLUMN)


def audit_upload_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the audit copies of earlier runs into a typed table of ad units, and quarantine malformed copies."""
    output = output or new_shared_path(spark, "upload-ingest")
    is_malformed = F.col("documents").isNull()
    uploads = parse_uploads(InputTables(spark, data_dir).objects)
    parsed = materialize(
        uploads.withColumn("body", F.when(is_malformed, F.col("body")))
    )
    documents, _ = run_concurrently(
        spark,
        lambda: store(
            explode_upload_documents(parsed, "customer_id", "last_modified"),
            f"{output}/audited_units",
        ),
        lambda: store(
            parsed.filter(is_malformed).drop("documents"), f"{output}/rejected_uploads"
        ),
    )
    return documents.select(
        "obj_key",
        "doc_pos",
        "last_modified",
        "id",
        "ad_format",
        "package_name",
        *SETTING_COLUMNS,
    )


def object_retention_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify every object by role and upsert expired objects into an archive table. Nothing is deleted."""
    output = output or new_shared_path(spark, "retention")
    inputs = InputTables(spark, data_dir)
    plan = store(
        classify_objects(inputs.tenants, inputs.objects), f"{output}/retention_plan"
    )
    expired = inputs.objects.join(plan.filter("expired"), "obj_key", "semi")
    Table(spark, f"{output}/archive", keys=["obj_key"]).upsert(expired)
    return plan


def classify_objects(
    tenants: DataFrame, objects: DataFrame, retention_hours: int = RETENTION_HOURS
) -> DataFrame:
    """Return each object's role, tenant count, size and expiry flag. Audit copies and files in use never expire."""
    tenant_counts = select_tenant_feeds(tenants).groupBy(FEED).count()
    hot_keys = find_hot_apps(objects)
    snapshots = salted_join(
        list_feed_snapshots(tenants, objects, hot_keys),
        tenant_counts,
        FEED,
        spread_by="obj_key",
        hot=hot_keys,
    )
    in_use = (
        get_latest_snapshots(tenants, objects)
        .select("obj_key", F.lit(True).alias("in_use"))
        .distinct()
    )
    role = (
        F.when(is_upload(), "UPLOAD")
        .when(~is_snapshot(), "STRAY")
        .when(F.col("tenant_count").isNull(), "UNCLAIMED")
        .when(F.col("in_use"), "IN_USE")
        .otherwise("SUPERSEDED")
    )
    is_past_retention = F.col("last_modified") < max_last_modified(objects) - hours(
        retention_hours
    )
    metadata = objects.select(
        "obj_key",
        is_past_retention.alias("is_old"),
        F.octet_length("body").cast("bigint").alias("size_bytes"),
    )
    return (
        metadata.join(
            snapshots.groupBy("obj_key").agg(F.sum("count").alias("tenant_count")),
            "obj_key",
            "left",
        )
        .join(in_use, "obj_key", "left")
        .select(
            "obj_key",
            role.alias("object_role"),
            F.zeroifnull("tenant_count").alias("tenant_count"),
            "size_bytes",
            (F.col("is_old") & ~role.isin("UPLOAD", "IN_USE")).alias("expired"),
        )
    )
