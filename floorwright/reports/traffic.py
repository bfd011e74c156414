"""Reports on floors, percentiles and experiments, based on the request log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.prices import to_cpm
from floorwright.functions.text import has_text
from floorwright.operators.as_of import join_as_of, with_valid_to
from floorwright.operators.floors import explode_country_floors, get_latest_writes
from floorwright.operators.listing import (
    find_hot_apps,
    deduplicate_by_modified_time,
    with_feeds,
)
from floorwright.operators.records import (
    explode_country_records,
    get_first_records,
    is_valid_snapshot,
    parse_all_snapshots,
)
from floorwright.operators.requests import (
    applied_floor,
    deduplicate_requests,
    paid_revenue,
    is_paid,
    lower_country,
    sales,
    sold_below,
    yield_aggregates,
)
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.sliced_window import (
    WindowAggregate,
    SlicedWindow,
    group_total,
    later_rows,
    sum_preceding,
)
from floorwright.operators.tenants import fan_out_to_tenants
from floorwright.operators.units import get_managed_units
from floorwright.plans.floor_update import build_latest_run
from floorwright.schemas import DECILES, FEED, MARKET_KEY, PRICE_COLUMNS
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize

# 2^14 registers give a standard error of 0.8%, and near-exact counts at low cardinality.
_USER_SKETCH_LG_K = 14

_STEP_KEY = ["tenant_id", "unit_idx", "ad_unit_id"]


def ladder_step_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rate and revenue per ladder step, to show which floors generate revenue and which block sales."""
    inputs = InputTables(spark, data_dir)
    traffic = (
        deduplicate_requests(inputs.requests, "ad_unit_id", "floor_cpm", "revenue")
        .groupBy("ad_unit_id")
        .agg(*yield_aggregates(), F.avg(applied_floor()).alias("mean_floor"))
    )
    managed_units = materialize(
        get_managed_units(inputs.tenants, inputs.units).select(_STEP_KEY)
    )
    with_traffic = salted_join(
        managed_units, traffic, ["ad_unit_id"], "left", spread_by=F.struct(*_STEP_KEY)
    )
    steps = with_traffic.fillna(0, ["requests", "paid", "revenue"])
    ladder_window = SlicedWindow(
        ["tenant_id"], ["unit_idx"], HotKeys.of(managed_units, ["tenant_id"])
    )
    return ladder_window.add(
        steps, tenant_revenue=group_total(F.col("revenue"))
    ).select(
        *_STEP_KEY,
        "requests",
        "paid",
        "revenue",
        F.try_divide("paid", "requests").alias("fill_rate"),
        F.try_divide(to_cpm(F.col("revenue")), "paid").alias("ecpm"),
        "mean_floor",
        F.try_divide("revenue", "tenant_revenue").alias("revenue_share"),
    )


def approx_users_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users at each ladder step, and how many get a paid ad at that step or a later one.

    HLL sketches ignore duplicates, so the log needs no deduplication and only two sketches per unit are shuffled.
    """
    inputs = InputTables(spark, data_dir)
    steps = materialize(
        get_managed_units(inputs.tenants, inputs.units).select(_STEP_KEY)
    )
    requests = inputs.requests.select(
        "ad_unit_id", "user_id", F.when(is_paid(), F.col("user_id")).alias("payer")
    )
    # Add rows with a null user so that units without traffic still get empty sketches.
    per_unit = (
        requests.unionByName(steps.select("ad_unit_id"), allowMissingColumns=True)
        .groupBy("ad_unit_id")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _USER_SKETCH_LG_K)).alias(
                "users_seen"
            ),
            F.hll_sketch_agg("payer", _USER_SKETCH_LG_K).alias("payers"),
        )
    )
    ladder_window = SlicedWindow(
        ["tenant_id"], ["unit_idx"], HotKeys.of(steps, ["tenant_id"])
    )
    later_payers = WindowAggregate(
        F.col("payers"), later_rows, F.hll_union_agg, _union_sketches
    )
    with_sketches = salted_join(
        steps, per_unit, ["ad_unit_id"], spread_by=F.struct(*_STEP_KEY)
    )
    with_later_payers = ladder_window.add(with_sketches, later_payers=later_payers)
    cumulative_payers = F.hll_sketch_estimate(
        _union_sketches(F.col("payers"), F.col("later_payers"))
    )
    return with_later_payers.select(
        *_STEP_KEY, "users_seen", cumulative_payers.alias("users_paid_from_here")
    )


def floor_change_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much historical revenue came from ads that the proposed floors would have rejected."""
    writes = materialize(
        get_latest_writes(build_latest_run(spark, data_dir).configurations())
    )
    paid = InputTables(spark, data_dir).requests.filter(
        is_paid() & F.col("ad_unit_id").isNotNull()
    )
    deduped = deduplicate_requests(paid, "ad_unit_id", lower_country(), "revenue")
    hot_keys = HotKeys.of(paid, ["ad_unit_id"])
    is_below_floor = sold_below(F.col("cpm"))
    exposure = (
        salted_join(
            deduped,
            explode_country_floors(writes),
            ["ad_unit_id", "country"],
            "left",
            spread_by="request_id",
            hot=hot_keys,
        )
        .groupBy("ad_unit_id")
        .agg(
            F.count("*").alias("paid"),
            F.sum("revenue").alias("revenue"),
            F.count_if(is_below_floor).alias("refused"),
            F.sum(F.when(is_below_floor, F.col("revenue"))).alias("refused_revenue"),
        )
    )
    per_unit = (
        writes.select("ad_unit_id", "tenant_id")
        .join(exposure, "ad_unit_id", "left")
        .fillna(0)
    )
    return per_unit.withColumn(
        "refused_share", F.try_divide("refused_revenue", "revenue")
    )


def snapshot_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored percentiles with the prices of ads sold while each file was the latest valid snapshot.

    For a well-calibrated feed, ``observed_share`` is close to ``pct`` percent.
    """
    inputs = InputTables(spark, data_dir)
    valid_snapshots = materialize(
        parse_all_snapshots(inputs.objects).filter(is_valid_snapshot()).drop("body")
    )
    hot_apps = find_hot_apps(valid_snapshots)
    files = deduplicate_by_modified_time(
        with_feeds(valid_snapshots, inputs.tenants, hot_apps)
    ).withColumnRenamed("last_modified", "valid_from")
    prices = (
        with_valid_to(files, FEED, hot=hot_apps)
        .join(get_first_records(valid_snapshots), "obj_key")
        .drop("obj_key")
    )
    joined = join_as_of(
        sales(inputs.requests, "requested_at"),
        prices,
        MARKET_KEY,
        HotKeys.of(inputs.requests, MARKET_KEY),
    )
    decile_counts = [
        F.struct(
            F.lit(percent).alias("pct"),
            F.count(price_col).alias("requests"),
            F.count_if(F.col("revenue") <= F.col(price_col)).alias("at_or_below"),
        )
        for price_col, percent in DECILES.items()
    ]
    per_feed = (
        joined.groupBy(FEED)
        .agg(F.array(*decile_counts).alias("tallies"))
        .select(*FEED, F.inline("tallies"))
    )
    share = F.col("at_or_below") / F.col("requests")
    return fan_out_to_tenants(
        per_feed.filter(F.col("requests") > 0).withColumn("observed_share", share),
        inputs.tenants,
    )


def uncovered_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the countries that have requests but no floor because they are missing from the tenant's percentile file."""
    run = build_latest_run(spark, data_dir)
    files = run.tenants.select(*FEED, "obj_key").distinct()
    priced_records = explode_country_records(run.snapshots).filter(
        F.coalesce(*PRICE_COLUMNS).isNotNull()
    )
    covered_markets = (
        priced_records.select("obj_key", lower_country())
        .distinct()
        .join(files, "obj_key")
    )

    requests = deduplicate_requests(
        InputTables(spark, data_dir).requests, *FEED, lower_country(), "revenue"
    )
    traffic = materialize(
        requests.groupBy(MARKET_KEY).agg(*yield_aggregates()).drop("paid")
    )
    is_uncovered = (has_text("country") & F.col("obj_key").isNull()).eqNullSafe(True)
    rank_window = SlicedWindow(
        FEED, [-F.col("requests"), "country"], HotKeys.of(traffic, FEED)
    )
    ranked = rank_window.add(
        traffic.join(covered_markets, MARKET_KEY, "left"),
        feed_revenue=group_total(F.col("revenue")),
        busier_gaps=sum_preceding(is_uncovered.cast("int")),
    )
    share = F.try_divide("revenue", "feed_revenue").alias("revenue_share")
    rank = (F.col("busier_gaps") + 1).cast("int").alias("gap_rank")
    return fan_out_to_tenants(
        ranked.filter(is_uncovered).select(*traffic.columns, share, rank), run.tenants
    )


def experiment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue per user between each experiment's test and control groups, excluding users seen in both."""
    inputs = InputTables(spark, data_dir)
    arms = ["control", "test"]
    assigned_requests = inputs.requests.filter(
        F.col("test_group").isin(arms) & F.col("user_id").isNotNull()
    )
    in_test = F.col("test_group") == "test"
    arm = (
        F.when(F.every(in_test), "test")
        .when(F.some(in_test), "mixed")
        .otherwise("control")
    )
    per_user = (
        deduplicate_requests(
            assigned_requests, "ad_unit_id", "user_id", "test_group", "revenue"
        )
        .groupBy("ad_unit_id", "user_id")
        .agg(arm.alias("arm"), F.sum(paid_revenue()).alias("value"))
    )
    arm_revenue = {
        name: F.when(F.col("arm") == name, F.col("value")) for name in [*arms, "mixed"]
    }
    results = per_user.groupBy("ad_unit_id").agg(
        *(
            F.count(revenue).alias(f"{name}_users")
            for name, revenue in arm_revenue.items()
        ),
        *(F.avg(arm_revenue[name]).alias(f"{name}_mean") for name in arms),
        F.try_divide(F.avg(arm_revenue["test"]), F.avg(arm_revenue["control"])).alias(
            "lift_ratio"
        ),
        F.sqrt(
            sum(
                F.try_divide(F.var_samp(arm_revenue[name]), F.count(arm_revenue[name]))
                for name in arms
            )
        ).alias("std_error"),
    )
    experiments = inputs.experiments.select("ad_unit_id").join(
        results, "ad_unit_id", "left"
    )
    return experiments.fillna(0, [f"{name}_users" for name in arm_revenue])


def _union_sketches(left: Column, right: Column) -> Column:
    """Merge HLL sketches, skipping empty ones: an empty union has Spark's default size and can't merge with larger ones."""
    return (
        F.when(F.hll_sketch_estimate(left) == 0, right)
        .when(F.hll_sketch_estimate(right) == 0, left)
        .otherwise(F.hll_union(left, right))
    )
