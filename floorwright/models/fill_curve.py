"""Model fill rate as a function of the price floor, using weighted isotonic regression per market."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.operators.requests import (
    applied_floor,
    is_paid,
    get_known_country_requests,
)
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.sliced_window import SlicedWindow, group_total, sum_preceding
from floorwright.schemas import MARKET_KEY
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize


def fill_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-increasing curve to the observed fill rate at each floor, per feed and country."""
    inputs = InputTables(spark, data_dir)
    columns = [
        F.zeroifnull(applied_floor()).alias("floor_cpm"),
        is_paid().alias("sold"),
    ]
    floors = get_known_country_requests(
        inputs.requests, inputs.countries, *columns
    ).groupBy(*MARKET_KEY, "floor_cpm")
    return fit_isotonic_fill(
        materialize(
            floors.agg(F.count("*").alias("requests"), F.count_if("sold").alias("paid"))
        )
    )


def fit_isotonic_fill(floors: DataFrame) -> DataFrame:
    """Add ``fitted_fill`` to a DataFrame of ``requests`` and ``paid`` counts per market and ``floor_cpm``.

    The fit is the slope of the least concave majorant (upper convex hull) of a market's cumulative sales against its
    cumulative requests. As in Quickhull, it starts as one segment, and each iteration uses a simple aggregation to
    split every segment at the point farthest above it. The search area above a segment shrinks by a factor of four
    each time, so few iterations are needed.
    """
    hot_keys = HotKeys.of(floors, MARKET_KEY)
    requests, paid = F.col("requests"), F.col("paid")
    totals = SlicedWindow(MARKET_KEY, ["floor_cpm"], hot_keys).add(
        floors,
        x=sum_preceding(requests),
        y=sum_preceding(paid),
        last_x=group_total(requests),
        last_y=group_total(paid),
    )
    pending = totals.select(
        *floors.columns,
        _decimal_point(F.col("x") + requests, F.col("y") + paid).alias("point"),
        _decimal_point(F.lit(0), F.lit(0)).alias("start"),
        _decimal_point(F.col("last_x"), F.col("last_y")).alias("end"),
    )
    point = F.col("point")
    start = F.col("start")
    end = F.col("end")
    peak = F.col("peak")
    dx = end["x"] - start["x"]
    dy = end["y"] - start["y"]
    cross_product = (point["y"] - start["y"]) * dx - (point["x"] - start["x"]) * dy
    farthest_point = F.max_by(point, F.struct(cross_product, point))
    endpoints = {
        "start": F.when(point > peak, peak).otherwise(start),
        "end": F.when(point > peak, end).otherwise(peak),
    }
    finalized = []
    while not finalized or not pending.isEmpty():
        peaks = (
            pending.filter(cross_product > 0)
            .groupBy(*MARKET_KEY, "start")
            .agg(farthest_point.alias("peak"))
        )
        joined = materialize(
            salted_join(
                pending,
                peaks,
                [*MARKET_KEY, "start"],
                "left",
                spread_by="floor_cpm",
                hot=hot_keys,
            )
        )
        finalized.append(joined.filter(peak.isNull()))
        pending = joined.filter(peak.isNotNull()).withColumns(endpoints).drop("peak")
    slope = dy.cast("double") / dx.cast("double")
    return reduce(DataFrame.unionByName, finalized).select(
        *floors.columns, slope.alias("fitted_fill")
    )


def _decimal_point(x: Column, y: Column) -> Column:
    """Build an ``(x, y)`` struct, using decimals so that products of cumulative totals stay exact."""
    return F.struct(x.cast("decimal(17)").alias("x"), y.cast("decimal(17)").alias("y"))
