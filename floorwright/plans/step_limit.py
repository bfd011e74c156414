"""A floor update that limits how much floors can change per run.

One file with prices a thousand times too high would raise a unit's floors to the cap and stop its sales. Limiting each
change reduces the impact of a bad file, while floors still converge within a few runs after a real price change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.prices import clamp
from floorwright.operators.floors import (
    explode_floor_entries,
    compute_floor_changes,
    build_update_payloads,
)
from floorwright.operators.ladders import group_by_price
from floorwright.plans.floor_run import write_outbox
from floorwright.plans.floor_update import build_latest_run
from floorwright.rules import DEFAULT_RULES, FloorRules
from floorwright.workspace import materialize, new_shared_path

MAX_FACTOR = 2.0
MAX_FIRST_FLOOR = 1.0

# For an amount in cents, digits beyond this many decimal places are only floating-point error.
_EXACT_DECIMALS = 9

_UNIT_COLUMNS = ["tenant_id", "unit_idx", "unit_pos", "ad_unit_id", "ad_unit_name"]


def step_limited_floor_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_factor: float = MAX_FACTOR,
) -> DataFrame:
    """Write floors clamped to within ``max_factor`` of the current ones to the outbox, and return their entries."""
    run = build_latest_run(spark, data_dir)
    clamped = materialize(
        clamp_floor_changes(run.configurations(), run.units, max_factor)
    )
    write_outbox(
        build_update_payloads(clamped, run.units),
        output or new_shared_path(spark, "step-limited"),
    )
    return explode_floor_entries(clamped)


def clamp_floor_changes(
    configurations: DataFrame,
    units: DataFrame,
    max_factor: float = MAX_FACTOR,
    max_first_floor: float = MAX_FIRST_FLOOR,
    rules: FloorRules = DEFAULT_RULES,
) -> DataFrame:
    """Clamp each country's outgoing floor in ``configurations`` to within ``max_factor`` of its current floor.

    A current floor is valid if it is between one cent and the cap, inclusive; it is retained if the file has no price
    for its country. A country without a valid floor starts at no more than ``max_first_floor``. Entries are regrouped
    by price and sorted by name.
    """
    old_cpm = F.col("old_cpm")
    new_cpm = F.col("new_cpm")
    # Round the bounds inward to whole cents, so that rounding the floor can't push it out of range.
    lower_bound, upper_bound = (
        round_fn(F.round(old_cpm * 100 * factor, _EXACT_DECIMALS)) / 100
        for round_fn, factor in ((F.ceil, 1 / max_factor), (F.floor, max_factor))
    )
    price = F.when(
        old_cpm.between(0.01, rules.cap),
        clamp(F.coalesce(new_cpm, old_cpm), lower_bound, upper_bound),
    )
    price = price.when(new_cpm.isNotNull(), F.least(new_cpm, F.lit(max_first_floor)))
    floors = (
        compute_floor_changes(configurations, units)
        .withColumn("price", price)
        .dropna(subset="price")
    )
    return (
        group_by_price(floors, _UNIT_COLUMNS)
        .groupBy(_UNIT_COLUMNS)
        .agg(F.sort_array(F.collect_list("entry")).alias("bid_floors"))
    )
