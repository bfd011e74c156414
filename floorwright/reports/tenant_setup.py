"""Reports on the consistency of tenant, ad unit and price ladder configuration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorwright.functions.prices import apply_price_cap, cpm_text, to_cpm
from floorwright.operators.components import connected_components, link_to_min_node
from floorwright.operators.ladders import build_ladder_steps
from floorwright.operators.records import explode_country_records
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.sliced_window import (
    SlicedWindow,
    group_total,
    count_preceding,
)
from floorwright.operators.tenants import (
    UNIT_POOL_KEY,
    select_tenant_feeds,
    with_pool_key,
)
from floorwright.operators.units import (
    has_excluded_suffix,
    has_name_token,
    get_eligible_units,
)
from floorwright.plans.floor_update import build_latest_run
from floorwright.schemas import FEED, PRICE_COLUMNS
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize, materialize_all

CAPS = (200, 300, 500, 1000)


def tenant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units that one batch would write more than once, whether the writes agree, and which is applied last."""
    last_write = F.max(F.struct("tenant_id", "unit_idx"))
    write_stats = (
        build_latest_run(spark, data_dir)
        .configurations()
        .groupBy("ad_unit_id")
        .agg(
            F.count("*").alias("writes"),
            F.count_distinct("tenant_id").alias("tenant_count"),
            F.count_distinct("bid_floors").alias("distinct_lists"),
            last_write["tenant_id"].alias("winner_tenant_id"),
            last_write["unit_idx"].alias("winner_unit_idx"),
        )
    )
    return write_stats.filter(F.col("writes") > 1)


def unit_exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each unit is or isn't managed. ``near_miss`` flags units excluded only by case or whitespace."""
    inputs = InputTables(spark, data_dir)
    normalized_cols = {
        "loose_package": F.trim(F.lower("package_name")),
        "loose_format": F.trim("format"),
    }
    app_key = ["customer_id", "loose_package"]
    join_keys_by_column = {
        "package_tenants": [*app_key, "package_name"],
        "pool_tenants": [*app_key, "package_name", "format"],
        "loose_tenants": [*app_key, "loose_format"],
    }
    pools = with_pool_key(inputs.tenants).withColumns(normalized_cols)
    units = inputs.units.withColumn("format", F.lower("ad_format")).withColumns(
        normalized_cols
    )
    hot_keys = HotKeys.of(units, app_key)
    for name, join_keys in join_keys_by_column.items():
        counts = pools.groupBy(join_keys).agg(F.count("*").alias(name))
        units = salted_join(
            units, counts, join_keys, "left", spread_by="unit_pos", hot=hot_keys
        )

    opted_in = has_name_token().eqNullSafe(True)
    reason = (
        F.when(F.col("package_tenants").isNull(), "NO_TENANT")
        .when(~opted_in, "NO_TOKEN")
        .when(F.col("pool_tenants").isNull(), "OTHER_FORMAT")
        .when(has_excluded_suffix(), "EXCLUDED_SUFFIX")
        .otherwise("ELIGIBLE")
    )
    has_eligible_name = opted_in & ~has_excluded_suffix()
    return units.select(
        "unit_pos",
        "id",
        reason.alias("reason"),
        F.zeroifnull(F.when(has_eligible_name, F.col("pool_tenants"))).alias(
            "tenant_count"
        ),
        (
            has_eligible_name
            & F.col("pool_tenants").isNull()
            & F.col("loose_tenants").isNotNull()
        ).alias("near_miss"),
    )


def ladder_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unused steps, unserved units, non-increasing floors, and misnumbered or disabled units per tenant."""
    run = build_latest_run(spark, data_dir)
    # Suffix 1 is reserved for the catch-all unit, so managed units should be numbered 2, 3, ...
    is_misnumbered = F.col("suffix") != (F.col("unit_idx") + 2).cast("string")
    unit_stats = (
        run.managed.join(run.units.select("unit_pos", "disabled"), "unit_pos")
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("unit_count"),
            F.count_if(is_misnumbered).alias("misnumbered_units"),
            F.count_if("disabled").alias("disabled_units"),
        )
    )
    previous_price = F.lag("price").over(
        Window.partitionBy("obj_key", "country").orderBy("price_idx")
    )
    step_stats = (
        run.steps.withColumn("previous", previous_price)
        .groupBy("obj_key", "price_idx")
        .agg(
            F.count("*").alias("countries"),
            F.count_if(F.col("price") < F.col("previous")).alias("falling"),
            F.count_if(cpm_text("price") == cpm_text("previous")).alias("repeated"),
        )
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    is_used = F.col("price_idx") < F.col("unit_count")
    ladder_count = sum_if("countries", F.col("price_idx") == 0)
    return (
        run.beside_tenants(step_stats, "left")
        .join(unit_stats, "tenant_id", "left")
        .fillna(0, unit_stats.columns)
        .groupBy(unit_stats.columns)
        .agg(
            ladder_count.alias("ladders"),
            sum_if("countries", ~is_used).alias("unused_steps"),
            (F.col("unit_count") * ladder_count - sum_if("countries", is_used)).alias(
                "unserved_pairs"
            ),
            sum_if("falling", is_used).alias("falling_floors"),
            sum_if("repeated", is_used).alias("repeated_floors"),
        )
    )


def cap_sensitivity(
    spark: SparkSession, data_dir: str, caps: Sequence[int] = CAPS
) -> DataFrame:
    """Report how many of each tenant's floors would change under other price caps, and the mean and maximum price.

    Records are sorted after capping, so the ladders must be rebuilt for each cap.
    """
    run = build_latest_run(spark, data_dir)
    cap = F.col("cap")
    baseline_cap = int(run.rules.cap)
    records = explode_country_records(run.snapshots).withColumn(
        "cap", F.explode(F.lit(sorted({baseline_cap, *caps})))
    )
    prices = records.withColumns(
        {
            name: apply_price_cap(to_cpm(F.col(name)), cap, run.rules.cap_setback)
            for name in PRICE_COLUMNS
        }
    )
    step_window = Window.partitionBy("obj_key", "country", "price_idx")
    baseline_price = F.max(F.when(cap == baseline_cap, F.col("price"))).over(
        step_window
    )
    is_changed = (F.col("price") != F.col("standard")) & (
        cpm_text("price") != cpm_text("standard")
    )
    step_stats = (
        build_ladder_steps(prices, ["obj_key", "cap"])
        .withColumn("standard", baseline_price)
        .groupBy("obj_key", "cap", "price_idx")
        .agg(
            F.count("*").alias("floors"),
            F.count_if(is_changed).alias("changed"),
            F.sum("price").alias("price_sum"),
            F.max("price").alias("max_price"),
        )
    )
    return (
        run.beside_unit_counts(step_stats)
        .filter(F.col("price_idx") < F.col("unit_count"))
        .groupBy("tenant_id", "cap")
        .agg(
            F.sum("floors").alias("floor_count"),
            F.sum("changed").alias("changed"),
            (F.sum("price_sum") / F.sum("floors")).alias("mean_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def tenant_run_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tenants that share a unit or audit file. Groups can run in parallel; their members must run in order."""
    inputs = InputTables(spark, data_dir)
    pools = with_pool_key(inputs.tenants)
    pool_units = get_eligible_units(inputs.units).select(*UNIT_POOL_KEY, "id")
    # Represent each pool by its lowest tenant id, so the join doesn't fan out units to every tenant in the pool.
    first_tenants = pools.groupBy(UNIT_POOL_KEY).agg(
        F.min("tenant_id").alias("tenant_id")
    )
    unit_owners, tenants_with_units = materialize_all(
        salted_join(pool_units, first_tenants, UNIT_POOL_KEY, spread_by="id")
        .select("id", "tenant_id")
        .distinct(),
        salted_join(
            pools,
            pool_units.select(UNIT_POOL_KEY).distinct(),
            UNIT_POOL_KEY,
            "semi",
            spread_by="tenant_id",
        ),
    )
    edges = (
        link_to_min_node(select_tenant_feeds(inputs.tenants), FEED, "tenant_id")
        .union(link_to_min_node(tenants_with_units, UNIT_POOL_KEY, "tenant_id"))
        .union(link_to_min_node(unit_owners, ["id"], "tenant_id"))
    )
    components = connected_components(edges).withColumnRenamed("node", "tenant_id")
    group_id = F.coalesce("root", "tenant_id").alias("group_id")
    grouped = materialize(
        inputs.tenants.join(components, "tenant_id", "left").select(
            "tenant_id", group_id
        )
    )
    group_window = SlicedWindow(["group_id"], ["tenant_id"])
    numbered = group_window.add(
        grouped, group_size=group_total(F.lit(1)), earlier=count_preceding()
    )
    return numbered.select(
        "tenant_id", "group_id", "group_size", (F.col("earlier") + 1).alias("run_order")
    )
