"""General-purpose DataFrame utilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

_SCAN_BYTES_PER_TASK = 16 << 20
_BLOOM_FILTER_WORDS = 1 << 18


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literal values."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key, sorted ascending by ``order_by``.

    This uses an aggregation, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("first")).select(*keys, "first.*")


def bloom_prefilter(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the rows whose key may be in ``other``, without shuffling ``df``.

    All matches are kept along with a few false positives, so an exact join must follow. Each key of ``other`` sets two
    bits in a Bloom filter, which is small enough to broadcast regardless of the number of keys. The join key columns
    must have the same types on both sides.
    """
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("bigint")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.hash(key_hash, F.lit(seed)).bitwiseAND(63))
        for seed in (1, 2)
    )
    word_idx = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = other.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        (word_idx == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    Predicate pushdown inlines projected expressions into filters, which would parse the same text again for every
    reference. Wrapping the columns in a generator blocks the pushdown.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is reliable for a scan but far too high for a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Repartition a scan ahead of CPU-heavy work if it has fewer partitions than cores. Larger scans are unchanged."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores) if scan.rdd.getNumPartitions() < num_cores else scan
    )


def estimate_num_partitions(scan: DataFrame) -> int:
    """Return a partition count: one per core, or more for a large ``scan``, up to the shuffle partitions setting."""
    spark = scan.sparkSession
    size_based_count = min(
        estimated_bytes(scan) // _SCAN_BYTES_PER_TASK,
        int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)),
    )
    return max(spark.sparkContext.defaultParallelism, size_based_count)


def repartition_for_compute(df: DataFrame, *keys: str, scan: DataFrame) -> DataFrame:
    """Repartition by ``keys`` ahead of CPU-heavy work, using `estimate_num_partitions` on the source ``scan``.

    Adaptive query execution would size the partitions by bytes, which is a poor proxy for their compute cost.
    """
    return df.repartition(estimate_num_partitions(scan), *keys)
