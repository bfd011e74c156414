"""As-of (point-in-time) joins of requests to the version that was valid at request time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwright.operators.skew import HotKeys
from floorwright.operators.sliced_window import (
    SlicedWindow,
    max_preceding,
    min_following,
)


def with_valid_to(
    versions: DataFrame,
    keys: Sequence[str],
    *tiebreakers: str,
    hot: HotKeys | None = None
) -> DataFrame:
    """Add ``valid_to``: the ``valid_from`` of the key's next version, or null for the latest version."""
    window = SlicedWindow(keys, ["valid_from", *tiebreakers], hot)
    return window.add(versions, valid_to=min_following(F.col("valid_from")))


def join_as_of(
    requests: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join each request to the value columns of its key's interval that contains ``requested_at``.

    ``intervals`` must not overlap. They are half-open, ``[valid_from, valid_to)``, and null means unbounded.
    Both sides are unioned into one timeline per key, so cost scales with the sum of their sizes, not the product.
    Intervals have a null ``request_id`` and therefore sort before requests with the same timestamp.
    """
    value_cols = [
        name
        for name in intervals.columns
        if name not in [*keys, "valid_from", "valid_to"]
    ]
    is_empty = (F.col("valid_from") == F.col("valid_to")).eqNullSafe(True)
    interval = F.struct("valid_from", "valid_to", *value_cols).alias("_interval")
    interval_starts = intervals.filter(~is_empty).select(
        *keys, F.col("valid_from").alias("requested_at"), interval
    )
    timeline = requests.unionByName(interval_starts, allowMissingColumns=True)
    window = SlicedWindow(keys, order_by=["requested_at", "request_id"], hot=hot)
    with_latest = window.add(
        timeline, _latest=max_preceding(F.col("_interval"))
    ).filter(F.col("_interval").isNull())
    latest = F.col("_latest")
    is_active = latest["valid_to"].isNull() | (
        F.col("requested_at") < latest["valid_to"]
    )
    return with_latest.select(
        *requests.columns,
        *(F.when(is_active, latest[name]).alias(name) for name in value_cols)
    )
