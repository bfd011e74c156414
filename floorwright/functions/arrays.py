"""Row-level helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. In a lambda, Spark would otherwise recompute it per element."""
    return F.transform(F.array(value), func)[0]


def deduplicate_by_field(items: Column, field: str) -> Column:
    """Keep the first struct in sort order for each value of ``field``, which must be the structs' first field."""
    return _filter_by_duplicate_status(items, field, repeated=False)


def duplicates_by_field(items: Column, field: str) -> Column:
    """Return the duplicate structs that `deduplicate_by_field` drops."""
    return _filter_by_duplicate_status(items, field, repeated=True)


def _filter_by_duplicate_status(items: Column, field: str, repeated: bool) -> Column:
    def filter_sorted(array: Column) -> Column:
        return F.filter(
            array,
            lambda item, i: item[field].eqNullSafe(F.get(array, i - 1)[field])
            == repeated,
        )

    return bind(F.sort_array(items), filter_sorted)
