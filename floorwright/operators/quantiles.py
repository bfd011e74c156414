"""Compute quantiles for groups of any size, either exactly or with sketches that can be stored and merged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwright.operators.skew import HotKeys
from floorwright.operators.sliced_window import SlicedWindow, group_total, sum_preceding
from floorwright.schemas import PERCENTILE_LEVELS, PRICE_COLUMNS

# A KLL sketch is exact up to this many values. Beyond that, its rank error is about 0.35% of the sample size.
_SKETCH_SIZE = 800


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *,
    weight: str | None = None,
    tell_apart_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the ``samples`` count and one column for each of ``percentiles``, per key.

    Each percentile is the value at rank ``ceil(samples * percent / 100)``, with each row counted ``weight`` times.
    Ranks come from running totals because Spark's built-in exact percentile holds an entire group in memory. If a value
    has many duplicates, either pre-aggregate them into a weight or pass tiebreaker columns as ``tell_apart_by``, so
    that its rows can be distributed across tasks.
    """
    row_weight = F.col("_copies")
    weighted = df.select(
        *keys,
        value_col,
        *tell_apart_by,
        (F.col(weight) if weight else F.lit(1)).alias("_copies"),
    )
    value_window = SlicedWindow(keys, order_by=[value_col, *tell_apart_by], hot=hot)
    ranked = value_window.add(
        weighted, _below=sum_preceding(row_weight), _samples=group_total(row_weight)
    )
    quantile_exprs = [
        F.min(
            F.when(
                (F.col("_below") + row_weight) * 100 >= F.col("_samples") * percent,
                F.col(value_col),
            )
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.sum(row_weight).alias("samples"), *quantile_exprs
    )


def value_sketch(value_col: str) -> Column:
    """Aggregate a column of doubles into a KLL sketch."""
    return F.kll_sketch_agg_double(value_col, _SKETCH_SIZE)


def merge_sketches(sketch_col: str) -> Column:
    """Aggregate a column of KLL sketches into one merged sketch."""
    return F.kll_merge_agg_double(sketch_col, _SKETCH_SIZE)


def sketch_deciles(sketch_col: str) -> list[Column]:
    """Extract the decile columns ``p10`` to ``p90`` from a sketch."""
    deciles = F.kll_sketch_get_quantile_double(
        sketch_col, F.lit([percent / 100 for percent in PERCENTILE_LEVELS])
    )
    return [deciles[idx].alias(name) for idx, name in enumerate(PRICE_COLUMNS)]
