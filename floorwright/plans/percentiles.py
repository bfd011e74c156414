"""Jobs that derive price percentiles, and floors from them, from the request log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorwright.functions.json_text import parse_object_array, to_json_object
from floorwright.functions.object_keys import snapshot_key
from floorwright.operators.ladders import group_by_price
from floorwright.operators.quantiles import (
    exact_quantiles,
    merge_sketches,
    sketch_deciles,
    value_sketch,
)
from floorwright.operators.records import with_floor_prices
from floorwright.operators.requests import is_paid, get_known_country_requests, sales
from floorwright.operators.skew import HotKeys, is_large, salted_join
from floorwright.operators.tenants import select_tenant_feeds
from floorwright.operators.units import get_managed_units
from floorwright.schemas import (
    COUNTRY_FIELD,
    DECILES,
    FEED,
    MARKET_KEY,
    PERCENTILE_RECORD_SCHEMA,
    PRICE_COLUMNS,
)
from floorwright.sinks.json_files import write_json_arrays
from floorwright.sinks.tables import Table
from floorwright.sources.folder import read_objects
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize, new_shared_path

MIN_SAMPLES = 30
TRAILING_DAYS = 7

_RECORD_FIELDS = f"{PERCENTILE_RECORD_SCHEMA}, samples bigint"


def compute_revenue_deciles(requests: DataFrame) -> DataFrame:
    """Compute ``samples`` and the exact ``p10`` to ``p90`` of paid revenue per feed and unnormalized country.

    A large log is scanned once and pre-aggregated into counts per price, which are then used for hot key detection
    and ranking.
    """
    if not is_large(requests.select(MARKET_KEY)):
        return exact_quantiles(
            sales(requests),
            MARKET_KEY,
            "revenue",
            DECILES,
            hot=HotKeys(MARKET_KEY, None),
        )
    price_counts = materialize(sales(requests).groupBy(*MARKET_KEY, "revenue").count())
    return exact_quantiles(price_counts, MARKET_KEY, "revenue", DECILES, weight="count")


def percentile_files_from_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each feed's percentile file, in the layout that the floor job reads, and return the files' records.

    Each file uses the date of its feed's latest request.
    """
    output = output or new_shared_path(spark, "percentile-files")
    requests = InputTables(spark, data_dir).requests
    latest_dates = requests.groupBy(FEED).agg(
        F.to_date(F.max("requested_at")).alias("day")
    )
    object_keys = materialize(
        latest_dates.select(*FEED, snapshot_key(F.col("day")).alias("obj_key"))
    )
    record_json = to_json_object(
        F.col("country").alias(COUNTRY_FIELD), *PRICE_COLUMNS, "samples"
    )
    deciles = compute_revenue_deciles(requests).join(object_keys, FEED)
    elements = deciles.select(
        "obj_key", F.col("country").alias("position"), record_json.alias("json")
    )

    bodies = read_objects(
        write_json_arrays(elements, output, f"{output}/written_files").filter(
            "written"
        ),
        output,
    )
    records = bodies.select(
        "obj_key",
        F.posexplode(parse_object_array(F.col("body"), _RECORD_FIELDS)).alias(
            "row_pos", "r"
        ),
    )
    flattened = records.select("obj_key", "row_pos", "r.*").withColumnRenamed(
        COUNTRY_FIELD, "country"
    )
    return flattened.join(object_keys, "obj_key").select(
        *MARKET_KEY, "obj_key", "row_pos", "samples", *PRICE_COLUMNS
    )


def floors_from_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's floor entries and their sample counts directly from the request log."""
    inputs = InputTables(spark, data_dir)
    deciles = with_floor_prices(compute_revenue_deciles(inputs.requests))
    unit_prices = deciles.select(
        *MARKET_KEY,
        "samples",
        F.posexplode(F.array(*PRICE_COLUMNS)).alias("unit_idx", "price"),
    )
    entries = group_by_price(
        unit_prices, [*FEED, "unit_idx"], F.sum("samples").alias("samples")
    )
    units = get_managed_units(inputs.tenants, inputs.units, *FEED).filter(
        F.col("unit_idx") < len(PRICE_COLUMNS)
    )
    hot_feeds = HotKeys.of(select_tenant_feeds(inputs.tenants), FEED)
    return salted_join(
        units, entries, [*FEED, "unit_idx"], spread_by="tenant_id", hot=hot_feeds
    ).select(
        "tenant_id",
        "unit_idx",
        "entry.cpm",
        "ad_unit_id",
        "entry.country_group_name",
        F.col("entry.countries.values").alias("countries"),
        "samples",
    )


def percentiles_with_fallback(
    spark: SparkSession, data_dir: str, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Compute percentiles per feed and country, falling back to the region, then the feed, if there are too few sales.

    The fallback level (``basis``) is chosen from counts first, so only samples that a country uses are ranked.
    """
    inputs = InputTables(spark, data_dir)
    paid_revenue = F.when(is_paid(), F.col("revenue")).alias("revenue")
    requests = materialize(
        get_known_country_requests(
            inputs.requests, inputs.countries, "sales_region", paid_revenue
        )
    )
    markets = materialize(_choose_fallback_levels(requests, min_samples))
    paid_requests = requests.dropna(subset="revenue")
    market_levels = markets.select(*MARKET_KEY, F.explode("counts_for").alias("basis"))
    basis = F.col("basis")
    group_keys = [*FEED, "basis", "area"]
    area = (
        F.when(basis == "COUNTRY", F.col("country"))
        .when(basis == "REGION", F.col("sales_region"))
        .otherwise("")
    )
    samples = salted_join(
        paid_requests, market_levels, MARKET_KEY, spread_by="request_id"
    ).withColumn("area", area)
    samples = materialize(samples.select(*group_keys, "revenue", "request_id"))
    deciles = exact_quantiles(
        samples, group_keys, "revenue", DECILES, tell_apart_by=["request_id"]
    )
    market_deciles = markets.withColumn("area", area).join(deciles, group_keys, "left")
    return market_deciles.select(
        *MARKET_KEY, "basis", F.zeroifnull("samples").alias("samples"), *PRICE_COLUMNS
    )


def approx_trailing_percentiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a quantile sketch per feed, country and day, and merge the sketches into rolling seven-day percentiles.

    Only partitions for days in the log are overwritten, so a daily run needs only the new day's log.
    """
    output = output or new_shared_path(spark, "trailing-percentiles")
    sketch_table = Table(
        spark, f"{output}/daily_sketches", keys=["day"], partition_by=["day"]
    )
    return compute_trailing_deciles(
        sketch_table.upsert(
            daily_sketches(InputTables(spark, data_dir).requests)
        ).read()
    )


def daily_sketches(requests: DataFrame) -> DataFrame:
    """Aggregate sales per feed, country and ``day`` into an exact count (``samples``) and a revenue ``sketch``."""
    sales_by_day = sales(requests, F.to_date("requested_at").alias("day")).groupBy(
        *MARKET_KEY, "day"
    )
    return sales_by_day.agg(
        F.count("*").alias("samples"), value_sketch("revenue").alias("sketch")
    )


def compute_trailing_deciles(
    sketches: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute approximate deciles over the ``days`` calendar days ending on each ``end_day`` that has a sketch."""
    trailing_window = (
        Window.partitionBy(MARKET_KEY)
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    window_aggs = {
        "samples": F.sum("samples").over(trailing_window),
        "sketch": merge_sketches("sketch").over(trailing_window),
    }
    merged_sketches = sketches.withColumns(window_aggs).withColumnRenamed(
        "day", "end_day"
    )
    return merged_sketches.select(
        *MARKET_KEY, "end_day", "samples", *sketch_deciles("sketch")
    )


def _choose_fallback_levels(requests: DataFrame, min_samples: int) -> DataFrame:
    """Return each market's fallback level (``basis``) and the levels in use that it contributes to (``counts_for``).

    Each feed has at most one row per country.
    """
    feed_window = Window.partitionBy(FEED)
    region_window = Window.partitionBy(*FEED, "sales_region")
    basis = (
        F.when(F.sum("sold").over(feed_window) == 0, "NONE")
        .when(F.col("sold") >= min_samples, "COUNTRY")
        .when(F.sum("sold").over(region_window) >= min_samples, "REGION")
        .otherwise("FEED")
    )
    country_level, region_level, feed_level = (
        F.when(F.col("basis") == level, level)
        for level in ["COUNTRY", "REGION", "FEED"]
    )
    contributed_levels = F.array_compact(
        F.array(
            country_level,
            F.max(feed_level).over(feed_window),
            F.max(region_level).over(region_window),
        )
    )
    markets = requests.groupBy(*MARKET_KEY, "sales_region").agg(
        F.count("revenue").alias("sold")
    )
    return markets.withColumn("basis", basis).withColumn(
        "counts_for", contributed_levels
    )
