"""Freshness, data quality and price reports for percentile files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.object_keys import folder_date, newest_first
from floorwright.functions.prices import to_cpm
from floorwright.functions.text import has_text
from floorwright.functions.times import whole_hours_between
from floorwright.operators.countries import (
    filter_known_countries,
    collect_country_codes,
)
from floorwright.operators.fallback import newest_passing
from floorwright.operators.listing import (
    list_feed_snapshots,
    find_hot_apps,
    max_last_modified,
    get_latest_snapshots,
    with_feeds,
)
from floorwright.operators.quantiles import exact_quantiles
from floorwright.operators.records import (
    explode_records,
    explode_country_records,
    is_valid_snapshot,
    parse_all_snapshots,
)
from floorwright.operators.skew import salted_join
from floorwright.operators.sliced_window import SlicedWindow, max_preceding
from floorwright.operators.tenants import beside_tenants, fan_out_to_tenants
from floorwright.plans.floor_update import build_latest_run
from floorwright.rules import DEFAULT_RULES
from floorwright.schemas import APP_KEY, FEED, MARKET_KEY, PRICE_COLUMNS
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize

STALE_HOURS = 48
OUTLIER_FACTOR = 4
MIN_OUTLIER_SAMPLE = 4


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each tenant's feed is stale, its longest gap, and whether its latest file is a backfill."""
    inputs = InputTables(spark, data_dir)
    last_modified = F.col("last_modified")
    hot_apps = find_hot_apps(inputs.objects)
    snapshots = list_feed_snapshots(
        inputs.tenants, inputs.objects, hot_apps
    ).withColumn("folder_date", folder_date())
    feed_window = SlicedWindow(FEED, [last_modified, "obj_key"], hot_apps)
    feed_stats = (
        feed_window.add(snapshots, previous=max_preceding(last_modified))
        .groupBy(FEED)
        .agg(
            F.max(last_modified).alias("newest"),
            F.max(whole_hours_between(F.col("previous"), last_modified)).alias(
                "longest_gap_hours"
            ),
            F.count_distinct("folder_date").alias("folder_days"),
            F.min_by("folder_date", F.struct(*newest_first())).alias("picked_date"),
            F.max("folder_date").alias("last_date"),
        )
    )
    age_hours = whole_hours_between(F.col("newest"), max_last_modified(inputs.objects))
    tenant_stats = beside_tenants(feed_stats, inputs.tenants, "left").withColumn(
        "age_hours", age_hours
    )
    return tenant_stats.select(
        "tenant_id",
        "age_hours",
        (F.col("age_hours").isNull() | (F.col("age_hours") >= STALE_HOURS)).alias(
            "stale"
        ),
        "longest_gap_hours",
        F.zeroifnull("folder_days").alias("folder_days"),
        "picked_date",
        (F.col("last_date") > F.col("picked_date"))
        .eqNullSafe(True)
        .alias("later_date_exists"),
    )


def percentile_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bad country values and implausible prices in each valid percentile file."""
    inputs = InputTables(spark, data_dir)
    prices = [F.col(name) for name in PRICE_COLUMNS]
    records = explode_records(parse_all_snapshots(inputs.objects))
    country = F.when(has_text("country"), F.col("country"))
    has_country = F.col("country").isNotNull()

    def count_prices_where(conditions: list[Column]) -> Column:
        return F.sum(
            sum(
                F.when(has_country & condition, 1).otherwise(0)
                for condition in conditions
            )
        )

    has_decreasing_prices = F.greatest(
        *(price < F.greatest(price, *prices[:i]) for i, price in enumerate(prices) if i)
    )
    distinct_countries = F.collect_set("country")
    return (
        records.withColumn("country", country)
        .groupBy("obj_key")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(~has_country).alias("dropped"),
            F.count_if(
                has_country
                & ~F.lower("country").isin(collect_country_codes(inputs.countries))
            ).alias("unknown_country"),
            F.size(distinct_countries).cast("bigint").alias("countries"),
            (F.size(distinct_countries) - F.size(F.collect_set(F.lower("country"))))
            .cast("bigint")
            .alias("case_clashes"),
            count_prices_where([price.isNull() for price in prices]).alias(
                "null_prices"
            ),
            count_prices_where([price <= 0 for price in prices]).alias(
                "nonpositive_prices"
            ),
            count_prices_where(
                [to_cpm(price) > DEFAULT_RULES.cap for price in prices]
            ).alias("capped_prices"),
            F.count_if(has_country & has_decreasing_prices).alias("falling_records"),
        )
    )


def percentile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tenant's two latest valid files, reporting added and removed countries and price changes."""
    inputs = InputTables(spark, data_dir)
    snapshots = materialize(list_feed_snapshots(inputs.tenants, inputs.objects))
    valid_snapshots = materialize(
        newest_passing(snapshots, inputs.objects, is_valid_snapshot(), count=2)
    )
    paired_snapshots = valid_snapshots.join(
        valid_snapshots.filter(F.col("recency") == 2), FEED, "semi"
    )

    def get_first_record_prices(recency: int) -> Column:
        return F.min_by(
            F.array(*PRICE_COLUMNS),
            F.when(F.col("recency") == recency, F.col("row_pos")),
        )

    old_prices = F.col("old")
    new_prices = F.col("new")
    median_idx = PRICE_COLUMNS.index("p50")
    change_factors = F.zip_with(
        old_prices,
        new_prices,
        lambda a, b: F.when((a > 0) & (b > 0), F.greatest(a, b) / F.least(a, b)),
    )
    drift = (
        explode_country_records(paired_snapshots, *FEED, "recency")
        .groupBy(*FEED, "country")
        .agg(
            get_first_record_prices(1).alias("new"),
            get_first_record_prices(2).alias("old"),
        )
        .select(
            *FEED,
            "country",
            F.when(old_prices.isNull(), "NEW")
            .when(new_prices.isNull(), "GONE")
            .otherwise("BOTH")
            .alias("presence"),
            to_cpm(old_prices[median_idx]).alias("old_p50"),
            to_cpm(new_prices[median_idx]).alias("new_p50"),
            F.array_max(change_factors).alias("max_factor"),
        )
    )
    return fan_out_to_tenants(drift, inputs.tenants)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records whose median differs from the tenant and country's baseline median by more than a factor of four.

    ``in_use`` indicates whether the record is in the file that the floor job would currently read.
    """
    inputs = InputTables(spark, data_dir)
    median, baseline = F.col("p50"), F.col("usual")
    records = explode_country_records(
        parse_all_snapshots(inputs.objects), *APP_KEY
    ).filter(median > 0)
    records = materialize(
        records.select(*APP_KEY, "obj_key", "row_pos", "country", "p50")
    )
    hot_apps = find_hot_apps(records)
    medians = with_feeds(records, inputs.tenants, hot_apps)
    baselines = exact_quantiles(
        medians,
        MARKET_KEY,
        "p50",
        {"usual": 50},
        tell_apart_by=["obj_key"],
        hot=hot_apps,
    )
    reliable_baselines = baselines.filter(F.col("samples") >= MIN_OUTLIER_SAMPLE)
    is_outlier = (median > baseline * OUTLIER_FACTOR) | (
        median < baseline / OUTLIER_FACTOR
    )
    outliers = salted_join(
        medians, reliable_baselines, MARKET_KEY, spread_by="obj_key", hot=hot_apps
    ).filter(is_outlier)
    latest_snapshots = get_latest_snapshots(
        inputs.tenants, inputs.objects
    ).withColumnRenamed("obj_key", "newest_key")
    return salted_join(
        outliers, latest_snapshots, FEED, spread_by="obj_key", hot=hot_apps
    ).select(
        "tenant_id",
        "obj_key",
        "row_pos",
        "country",
        to_cpm(median).alias("p50_cpm"),
        to_cpm(baseline).alias("usual_cpm"),
        F.col("samples").alias("sample_size"),
        (F.col("obj_key") == F.col("newest_key")).alias("in_use"),
    )


def market_price_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of the median CPM across all tenants' latest files, per ad type and country, region or world."""
    run = build_latest_run(spark, data_dir)
    tenants_per_file = run.tenants.groupBy(
        "obj_key", F.lower("ad_type").alias("ad_type")
    ).agg(F.count("*").alias("tenants"))
    medians = (
        explode_country_records(run.snapshots)
        .filter(F.col("p50") > 0)
        .select("obj_key", "country", "p50")
    )
    records = materialize(
        filter_known_countries(medians, InputTables(spark, data_dir).countries).join(
            tenants_per_file, "obj_key"
        )
    )

    def build_rollup_key(grain: str, region: Column, country: Column) -> Column:
        return F.struct(
            F.lit(grain).alias("grain"),
            region.alias("sales_region"),
            country.alias("country"),
        )

    region = F.col("sales_region")
    all_label = F.lit("ALL")
    rollup_keys = [
        build_rollup_key("COUNTRY", region, F.col("country")),
        build_rollup_key("REGION", region, all_label),
        build_rollup_key("WORLD", all_label, all_label),
    ]
    exploded = records.select(
        "ad_type", F.inline(F.array(*rollup_keys)), "obj_key", "tenants", "p50"
    )
    group_keys = ["ad_type", "grain", "sales_region", "country"]
    quartiles = {"q25": 25, "q50": 50, "q75": 75}
    # Every tenant has one latest file, so summing over distinct files counts distinct tenants.
    tenant_counts = (
        exploded.drop("p50")
        .distinct()
        .groupBy(group_keys)
        .agg(F.sum("tenants").alias("tenant_count"))
    )
    price_counts = exploded.groupBy(*group_keys, "p50").agg(
        F.sum("tenants").alias("copies")
    )
    cpm_columns = [to_cpm(F.col(name)).alias(name) for name in quartiles]
    return (
        exact_quantiles(price_counts, group_keys, "p50", quartiles, weight="copies")
        .join(tenant_counts, group_keys)
        .select(
            *group_keys,
            F.col("samples").alias("record_count"),
            "tenant_count",
            *cpm_columns,
        )
    )
