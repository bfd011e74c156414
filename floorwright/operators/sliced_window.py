"""Skew-aware running aggregates over groups that may be too large for one task.

A Spark window shuffles each group to a single task. That is the cheapest option, so it is used for non-skewed groups.
Groups with hot keys are range-partitioned, sorted and split into slices. The window is evaluated within each slice, and
each row's result is merged with the other slices' partial aggregates. Only those partial aggregates, one row per slice,
are shuffled to a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from floorwright.operators.rows import repartition_for_compute
from floorwright.operators.skew import HotKeys, get_rows_per_salt_bucket
from floorwright.workspace import materialize

_SLICE_COL = "_slice"

SortOrder = Sequence[Column | str]


def earlier_rows(group: WindowSpec, order: SortOrder) -> WindowSpec:
    """Return the window frame of all rows preceding the current row."""
    return group.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def later_rows(group: WindowSpec, order: SortOrder) -> WindowSpec:
    """Return the window frame of all rows following the current row.

    The sort order is reversed because an unbounded following frame would take quadratic time.
    """
    return earlier_rows(group, [F.desc(key) for key in order])


def all_rows(group: WindowSpec, order: SortOrder) -> WindowSpec:
    """Return the window frame of the whole group, ordered so that it shares a sort with `earlier_rows`."""
    return group.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` over a window ``frame`` of the row's group.

    Attributes:
        fold: An aggregate function that can also combine its own partial results, such as ``sum``.
        merge: Combines the within-slice result with the cross-slice result. Either may be null.
        empty: The default value for a null result.
    """

    value: Column
    frame: Callable[[WindowSpec, SortOrder], WindowSpec]
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    empty: int | None = None

    def over(self, value: Column, keys: Sequence[str], order: SortOrder) -> Column:
        """Return the aggregate as a standard window expression."""
        result = self.fold(value).over(self.frame(Window.partitionBy(*keys), order))
        return result if self.empty is None else F.coalesce(result, F.lit(self.empty))


def count_preceding() -> WindowAggregate:
    """Count the preceding rows, giving the row's zero-based index in its group."""
    return sum_preceding(F.lit(1))


def sum_preceding(value: Column) -> WindowAggregate:
    """Sum ``value`` over the preceding rows, defaulting to 0."""
    return WindowAggregate(
        value,
        earlier_rows,
        F.sum,
        lambda in_slice, cross_slice: in_slice + cross_slice,
        empty=0,
    )


def sum_following(value: Column) -> WindowAggregate:
    """Sum ``value`` over the following rows, defaulting to 0."""
    return WindowAggregate(
        value,
        later_rows,
        F.sum,
        lambda in_slice, cross_slice: in_slice + cross_slice,
        empty=0,
    )


def group_total(value: Column) -> WindowAggregate:
    """Sum ``value`` over the whole group."""
    return WindowAggregate(
        value, all_rows, F.sum, lambda in_slice, total: total, empty=0
    )


def max_preceding(value: Column) -> WindowAggregate:
    """Take the maximum over the preceding rows. For an increasing ``value``, this is the previous non-null value."""
    return WindowAggregate(value, earlier_rows, F.max, F.greatest)


def min_following(value: Column) -> WindowAggregate:
    """Take the minimum over the following rows. For an increasing ``value``, this is the next non-null value."""
    return WindowAggregate(value, later_rows, F.min, F.least)


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order_by``, which should produce few ties.

    If ``hot`` is omitted, hot keys are detected by counting the input rows.
    """

    keys: Sequence[str]
    order_by: SortOrder
    hot: HotKeys | None = None

    def add(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column to ``df`` for each running aggregate."""
        hot_keys = self.hot or HotKeys.of(df, self.keys)
        if hot_keys.found is None:
            return self._within(df, self.keys, aggregates)
        non_skewed = self._within(hot_keys.match(df, "anti"), self.keys, aggregates)
        return non_skewed.unionByName(
            self._in_slices(hot_keys.match(df, "semi"), aggregates)
        )

    def _within(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggregates: Mapping[str, WindowAggregate],
    ) -> DataFrame:
        return df.withColumns(
            {
                name: agg.over(agg.value, keys, self.order_by)
                for name, agg in aggregates.items()
            }
        )

    def _in_slices(
        self, df: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        """Compute the aggregates within each slice and merge them across slices.

        Slice ids depend on the partitioning, so they are materialized before use.
        """
        sort_cols = [*self.keys, *self.order_by]
        slice_keys = [*self.keys, _SLICE_COL]
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        slice_id = F.call_function(
            "div",
            F.monotonically_increasing_id(),
            F.lit(get_rows_per_salt_bucket(df.sparkSession)),
        )
        sliced = materialize(sorted_df.withColumn(_SLICE_COL, slice_id))

        partial_aggs = []
        cross_slice_aggs = []
        merged_cols = []
        for name, agg in aggregates.items():
            partial_col = f"_{name}_of_slices"
            partial_aggs.append(agg.fold(agg.value).alias(partial_col))
            cross_slice_aggs.append(
                agg.over(F.col(partial_col), self.keys, [_SLICE_COL]).alias(partial_col)
            )
            merged_cols.append(agg.merge(F.col(name), F.col(partial_col)).alias(name))
        cross_slice = (
            sliced.groupBy(slice_keys)
            .agg(*partial_aggs)
            .select(*slice_keys, *cross_slice_aggs)
        )
        join_condition = [
            F.col(f"own.{key}").eqNullSafe(F.col(f"slices.{key}")) for key in slice_keys
        ]
        in_slice = self._within(
            repartition_for_compute(sliced, *slice_keys, scan=sliced),
            slice_keys,
            aggregates,
        )
        joined = in_slice.alias("own").join(cross_slice.alias("slices"), join_condition)
        return joined.select(*(f"own.{name}" for name in df.columns), *merged_cols)
