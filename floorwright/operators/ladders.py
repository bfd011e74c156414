"""Build price ladders from a file's records, and floor lists from ladder steps.

All transformations work per file, so a file shared by many tenants is processed once, and no group is larger than its
source file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorwright.functions.floor_lists import floor_entry
from floorwright.functions.prices import cpm_text
from floorwright.operators.records import (
    explode_country_records,
    is_valid_snapshot,
    step_count,
    with_floor_prices,
)
from floorwright.rules import DEFAULT_RULES, FloorRules
from floorwright.schemas import PRICE_COLUMNS


def build_ladder_steps(
    records: DataFrame, keys: Sequence[str] = ("obj_key",)
) -> DataFrame:
    """Return one row per ``keys``, ``country`` and step, with ``price_idx``, ``price`` and ``country_pos``.

    Each country's records are sorted by ``p10``, then ``p20`` and so on with nulls last, and their prices are
    concatenated. Null prices are skipped, so later steps shift down. Individual prices are never sorted, so a ladder
    is not necessarily ascending. ``country_pos`` is the position of the country's first record in the file.
    """
    sort_order = [*map(F.asc_nulls_last, PRICE_COLUMNS), "row_pos"]
    ladder_window = Window.partitionBy(*keys, "country").orderBy(*sort_order)
    preceding_rows = ladder_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = ladder_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed = records.withColumn(
        "prices", F.array_compact(F.array(*PRICE_COLUMNS))
    ).withColumns(
        {
            "first_idx": F.zeroifnull(F.sum(F.size("prices")).over(preceding_rows)),
            "country_pos": F.min("row_pos").over(all_rows),
        }
    )
    steps = indexed.select(
        *keys,
        "country",
        "first_idx",
        "country_pos",
        F.posexplode("prices").alias("offset", "price")
    )
    price_idx = (F.col("first_idx") + F.col("offset")).cast("int")
    return steps.select(
        *keys, "country", price_idx.alias("price_idx"), "price", "country_pos"
    )


def build_snapshot_ladders(
    parsed: DataFrame, rules: FloorRules = DEFAULT_RULES
) -> DataFrame:
    """Apply `build_ladder_steps` to parsed snapshots, with prices converted to capped CPM."""
    return build_ladder_steps(with_floor_prices(explode_country_records(parsed), rules))


def limit_steps(steps: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the steps of the files in ``limits``, up to and including the ``last_idx`` of each ``obj_key``.

    Both join hints are needed. The optimizer estimates the steps to be no larger than their source files and would
    broadcast them. Without the rebalance, it would also shuffle the steps to match the partitioning of ``limits``
    instead of the reverse.
    """
    joined = steps.join(limits.hint("rebalance").hint("shuffle_hash"), "obj_key")
    return joined.filter(F.col("price_idx") <= F.col("last_idx")).drop("last_idx")


def compute_ladder_depths(parsed: DataFrame) -> DataFrame:
    """Return each snapshot's validity (``sound``) and ``depth``: the length of its longest ladder, or 0."""
    records = parsed.select(
        "obj_key",
        is_valid_snapshot().alias("sound"),
        F.explode_outer("records").alias("record"),
    )
    num_steps = F.sum(step_count("record")).alias("steps")
    per_country = records.groupBy("obj_key", "sound", "record.country").agg(num_steps)
    return per_country.groupBy("obj_key", "sound").agg(F.max("steps").alias("depth"))


def group_by_price(
    steps: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Build one floor ``entry`` per ``keys`` and two-decimal price, since the ad service drops duplicate prices."""
    countries = F.sort_array(F.collect_list("country")).alias("countries")
    grouped = steps.groupBy(*keys, cpm_text("price").alias("cpm")).agg(
        countries, *agg_exprs
    )
    return grouped.withColumn(
        "entry", floor_entry(F.col("cpm"), F.col("countries"))
    ).drop("cpm", "countries")


def build_floor_lists(steps: DataFrame) -> DataFrame:
    """Build ``bid_floors`` per ``obj_key`` and ``price_idx``, ordering entries by country position in the file."""
    keys = ["obj_key", "price_idx"]
    entries = group_by_price(steps, keys, F.min("country_pos").alias("country_pos"))
    sorted_entries = F.sort_array(F.collect_list(F.struct("country_pos", "entry")))
    return entries.groupBy(keys).agg(sorted_entries["entry"].alias("bid_floors"))
