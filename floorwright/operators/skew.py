"""Handle data skew by detecting hot keys (keys with too many rows for one task) and salting joins on them.

Windows and joins need this; aggregations don't, because Spark partially aggregates before the shuffle. Adaptive query
execution splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on its
partitioning, which rules out the common case of a join with an aggregate on the same key.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.operators.rows import SHUFFLE_PARTITIONS_CONF, estimated_bytes

HOT_KEY_ROWS_CONF = "spark.floorwright.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 100_000
_SALT_BUCKETS_PER_THRESHOLD = 4
_MIN_SALT_BUCKET_LIMIT = 4096

# Caps the keys that are collected and broadcast. Any key beyond the cap holds less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000

# Skip hot key detection for tables smaller than this many bytes times the hot key row threshold.
_NEGLIGIBLE_BYTES_PER_ROW = 40

_COUNTING_BUCKETS = 16_384

_NUM_SALT_BUCKETS_COL = "_pieces"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` that have more rows than ``spark.floorwright.hotKeyRows``.

    They decide how work is spread and never what comes out. So they may be measured on any table that is cheap to scan
    and similar enough, such as the request log before its repeats are removed, or by only some columns of a key.

    Attributes:
        found: The values, nulls among them, each with the number of pieces to cut it into. None if there are none.
    """

    columns: list[str]
    found: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "HotKeys":
        """Detect hot keys by eagerly counting ``df`` by ``columns``, reusing a cached result if available."""
        keys_df = df.select(*columns)
        if not is_large(keys_df):
            return cls(keys_df.columns, None)
        identity = (
            keys_df.sparkSession,
            keys_df.semanticHash(),
            keys_df.schema.json(),
            estimated_bytes(keys_df),
        )
        return _detect_hot_keys_cached(
            _HotKeyCacheKey(
                keys_df, identity, _get_hot_key_threshold(keys_df.sparkSession)
            )
        )

    @classmethod
    def among_many(cls, df: DataFrame, columns: Sequence[str]) -> "HotKeys":
        """Detect the same hot keys as `of`, for a high-cardinality ``df`` that is cheap to scan twice.

        Counting every key would shuffle most of such a table. Instead, rows are counted by hash bucket first, then by
        key only in the buckets that are large enough to contain a hot key.
        """
        spark = df.sparkSession
        keys_df = df.select(*columns)
        if not is_large(keys_df):
            return cls(keys_df.columns, None)
        hashed = keys_df.withColumn(
            "_bucket", F.pmod(F.xxhash64(*columns), F.lit(_COUNTING_BUCKETS))
        )
        hot_buckets = (
            hashed.groupBy("_bucket")
            .count()
            .filter(F.col("count") > _get_hot_key_threshold(spark))
            .toArrow()
        )
        if not hot_buckets.num_rows:
            return cls(keys_df.columns, None)
        candidates = hashed.join(
            F.broadcast(spark.createDataFrame(hot_buckets)), "_bucket", "semi"
        )
        return cls.from_counts(
            candidates.groupBy(keys_df.columns).agg(F.count("*").alias("_rows")),
            columns,
            "_rows",
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, columns: Sequence[str], count_col: str = "count"
    ) -> "HotKeys":
        """Eagerly collect hot keys from a table of row counts with one row per distinct value of ``columns``."""
        spark = counts.sparkSession
        key_cols = [F.col(name).alias(f"_hot_{name}") for name in columns]
        num_buckets = F.least(
            F.ceil(F.col(count_col) / get_rows_per_salt_bucket(spark)),
            F.lit(_get_max_salt_buckets(spark)),
        ).alias(_NUM_SALT_BUCKETS_COL)
        hot_counts = counts.filter(
            F.col(count_col) > _get_hot_key_threshold(spark)
        ).orderBy(F.desc(count_col))
        top_keys = (
            hot_counts.limit(_MAX_HOT_KEYS).select(*key_cols, num_buckets).toArrow()
        )
        if not top_keys.num_rows:
            return cls(list(columns), None)
        _log.info(
            "Splitting %d hot values of %s", top_keys.num_rows, ", ".join(columns)
        )
        if top_keys.num_rows == _MAX_HOT_KEYS:
            _log.warning(
                "Values of %s beyond the largest %d are not split",
                ", ".join(columns),
                _MAX_HOT_KEYS,
            )
        return cls(list(columns), spark.createDataFrame(top_keys))

    def match(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` with the hot keys, broadcasting them to avoid a shuffle."""
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_hot_{name}")) for name in self.columns
        ]
        return df.join(F.broadcast(self.found), join_condition, how)

    def salt(
        self,
        df: DataFrame,
        other: DataFrame,
        on: Sequence[str],
        spread_by: Column | str,
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt the hot key rows of ``df`` and replicate the matching rows of ``other`` to every salt bucket.

        Return both DataFrames and the join keys to use.
        """
        if self.found is None:
            return df, other, list(on)

        def with_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
            return self.match(side, "left").select(
                *side.columns, salt_expr.alias(salt_col)
            )

        salt_col = f"_salt{len(on)}"
        num_buckets = F.coalesce(_NUM_SALT_BUCKETS_COL, F.lit(1))
        salted = with_salt(df, F.pmod(F.xxhash64(spread_by), num_buckets))
        return (
            salted,
            with_salt(other, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
            [*on, salt_col],
        )


def salted_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``df`` to distribute them across tasks.

    Hot key rows are assigned to salt buckets by hashing ``spread_by``. Rows of ``other`` with the same values in
    ``hot.columns`` are replicated to every bucket, so there should be few of them. If ``hot`` is omitted, hot keys are
    detected on ``df`` using all columns in ``on``.
    """
    salted, replicated, join_keys = (hot or HotKeys.of(df, on)).salt(
        df, other, on, spread_by
    )
    return salted.join(replicated, join_keys, how).drop(*join_keys[len(on) :])


def is_large(df: DataFrame) -> bool:
    """Return whether ``df`` may be too large for one task, based on the optimizer's estimate. Triggers no Spark job."""
    return (
        estimated_bytes(df)
        >= _get_hot_key_threshold(df.sparkSession) * _NEGLIGIBLE_BYTES_PER_ROW
    )


def get_rows_per_salt_bucket(spark: SparkSession) -> int:
    """Return the target row count per salt bucket. Buckets are small so that they hash evenly across tasks."""
    return max(1, _get_hot_key_threshold(spark) // _SALT_BUCKETS_PER_THRESHOLD)


@dataclass(frozen=True)
class _HotKeyCacheKey:
    """Cache key for hot key detection, compared by ``identity`` and ``hot_rows`` rather than the ``keys`` DataFrame."""

    keys: DataFrame = field(compare=False)
    identity: tuple
    hot_rows: int


@lru_cache(maxsize=64)
def _detect_hot_keys_cached(uncounted: _HotKeyCacheKey) -> HotKeys:
    keys_df = uncounted.keys
    return HotKeys.from_counts(
        keys_df.groupBy(keys_df.columns).agg(F.count("*").alias("_rows")),
        keys_df.columns,
        "_rows",
    )


def _get_max_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket limit, allowing several per task. More would only replicate the other join side more."""
    return max(
        _MIN_SALT_BUCKET_LIMIT,
        _SALT_BUCKETS_PER_THRESHOLD * int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)),
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
