"""Partition documents into size-bounded shards using extendible hashing.

Follows Fagin, Nievergelt, Pippenger and Strong (1979). Each shard holds the documents that match its hash prefix, and
only oversized shards are split, by extending the prefix by one bit. As the corpus grows, every document therefore
either stays in its shard or moves to a child of that shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.llm.columns import pack_rows, unpack_rows, text_or_empty
from floorwright.llm.stages import store

# Limits how much data is collected and broadcast. Enough for a 150 TB corpus with 256 MiB shards.
MAX_SHARDS = 1 << 20

_HASH_BITS = 60
_PAGE_BITS = 4


@dataclass(frozen=True, order=True)
class Shard:
    """A shard of the documents whose hash starts with the binary string ``bits``."""

    bits: str
    n_bytes: int = 0


@dataclass(frozen=True)
class ShardDirectory:
    """Shards sorted by hash prefix. Every hash maps to exactly one shard, and shards may be empty."""

    shards: tuple[Shard, ...] = (Shard(""),)

    def pages(self) -> np.ndarray:
        """Build the multi-level lookup table: leading hash bits index page 0, and later bits index its child pages.

        Each entry is either a shard index or the negated index of a child page. Pages are allocated only for prefixes
        that are split further, so a single deep split doesn't double the size of the directory.
        """
        pages = [np.zeros(1 << _PAGE_BITS, np.int32)]
        for shard_idx, shard in enumerate(self.shards):
            page, bits = pages[0], shard.bits
            while len(bits) > _PAGE_BITS:
                slot = int(bits[:_PAGE_BITS], 2)
                bits = bits[_PAGE_BITS:]
                if page[slot] >= 0:
                    page[slot] = -len(pages)
                    pages.append(np.zeros_like(page))
                page = pages[-page[slot]]
            page[
                int(bits.ljust(_PAGE_BITS, "0"), 2) : int(
                    bits.ljust(_PAGE_BITS, "1"), 2
                )
                + 1
            ] = shard_idx
        return np.stack(pages)

    def look_up(
        self, spark: SparkSession, hashes: Column, **per_shard: list[int]
    ) -> Column:
        """Return a struct column with the ``per_shard`` values of the shard that each hash maps to."""
        shard_values = {
            name: np.array(values, np.int64) for name, values in per_shard.items()
        }
        broadcast_lookup = spark.sparkContext.broadcast((self.pages(), shard_values))

        @F.arrow_udf(", ".join(f"{name} long" for name in per_shard))
        def look_up_shard(column: pa.Array) -> pa.Array:
            (pages, fields), keys = broadcast_lookup.value, column.to_numpy()
            entries = np.zeros(len(keys), np.int32)
            pending = np.arange(len(keys))
            shift = _HASH_BITS
            while len(pending):
                shift -= _PAGE_BITS
                entries[pending] = pages[
                    -entries[pending], keys[pending] >> shift & (1 << _PAGE_BITS) - 1
                ]
                pending = pending[entries[pending] < 0]
            return pa.StructArray.from_arrays(
                [field[entries] for field in fields.values()], list(fields)
            )

        return look_up_shard(hashes)


def plan_shards(
    docs: DataFrame, max_bytes: int, previous: ShardDirectory = ShardDirectory()
) -> ShardDirectory:
    """Split the shards of ``previous`` until each holds at most ``max_bytes`` of UTF-8 text from ``docs``.

    Documents are hashed on both id and text, so duplicate texts, null ids and duplicate ids don't cause skew. A shard
    exceeds the limit only if it cannot be split, i.e. it holds a single oversized text or duplicates of one row. Null
    and empty texts count as zero bytes, and an empty input leaves the shard layout unchanged.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte")
    doc_sizes = store(
        docs.select(_document_hash().alias("hash"), _size().alias("n_bytes")).filter(
            "n_bytes > 0"
        )
    )
    finalized: list[Shard] = []
    pending = [Shard(shard.bits) for shard in previous.shards]
    while pending:
        if (
            len(finalized) + sum(1 + shard.n_bytes // max_bytes for shard in pending)
            > MAX_SHARDS
        ):
            raise ValueError(
                f"Shards of {max_bytes} bytes would be more than {MAX_SHARDS}; allow larger ones"
            )
        stats = _collect_prefix_stats(doc_sizes, finalized, pending, max_bytes)
        splits = [
            split
            for shard in pending
            for split in _split_shard(shard.bits, stats.get(shard.bits, []), max_bytes)
        ]
        finalized += [shard for shard, is_final in splits if is_final]
        pending = [shard for shard, is_final in splits if not is_final]
    return ShardDirectory(tuple(sorted(finalized)))


def assign_shards(docs: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Add the columns ``n_bytes``, ``shard`` (``s`` plus the hash prefix), ``shard_depth`` and ``shard_bytes``."""
    shard_info = directory.look_up(
        docs.sparkSession,
        F.col("hash"),
        depth=[len(shard.bits) for shard in directory.shards],
        n_bytes=[shard.n_bytes for shard in directory.shards],
    )
    assigned = pack_rows(docs, hash=_document_hash(), n_bytes=_size()).withColumn(
        "found", shard_info
    )
    depth = F.col("found.depth").cast("int")
    shard_name = F.concat(
        F.lit("s"), F.left(F.lpad(F.bin("hash"), _HASH_BITS, "0"), depth)
    )
    return unpack_rows(
        assigned,
        "n_bytes",
        shard=shard_name,
        shard_depth=depth,
        shard_bytes=F.col("found.n_bytes"),
    )


def write_shards(docs: DataFrame, directory: ShardDirectory, path: str) -> None:
    """Write one Parquet file per non-empty shard to ``<path>/shard=<name>``. ``path`` must not already exist."""
    assigned = assign_shards(docs, directory).drop("shard_depth", "shard_bytes")
    assigned.repartition("shard").sortWithinPartitions(
        "shard", "doc_id"
    ).write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class _PrefixStats:
    """Statistics for the documents under a hash prefix that extends its shard's prefix."""

    bits: str
    n_bytes: int
    is_divisible: bool


def _document_hash() -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long"), text_or_empty()), 64 - _HASH_BITS
    )


def _size() -> Column:
    return F.octet_length(text_or_empty()).cast("long")


def _collect_prefix_stats(
    doc_sizes: DataFrame, finalized: list[Shard], pending: list[Shard], max_bytes: int
) -> dict[str, list[_PrefixStats]]:
    """Collect prefix statistics for each pending shard, at a depth that covers all of its expected splits."""
    depths = {
        shard: min(
            _HASH_BITS, len(shard.bits) + (shard.n_bytes // max_bytes).bit_length() + 1
        )
        for shard in pending
    }
    shards = sorted(finalized + pending)
    per_shard = {
        "number": list(range(len(shards))),
        "depth": [depths.get(shard, 0) for shard in shards],
    }
    shard_info = ShardDirectory(tuple(shards)).look_up(
        doc_sizes.sparkSession, F.col("hash"), **per_shard
    )
    assigned = doc_sizes.select("*", shard_info.alias("found")).select(
        "hash", "n_bytes", "found.*"
    )
    prefix = F.expr(f"shiftright(hash, {_HASH_BITS} - int(depth))").alias("prefix")
    prefix_totals = assigned.groupBy("number", "depth", prefix).agg(
        F.sum("n_bytes"), F.min("hash") < F.max("hash")
    )
    stats: dict[str, list[_PrefixStats]] = {}
    for shard_idx, depth, prefix, n_bytes, is_divisible in prefix_totals.collect():
        stats.setdefault(shards[shard_idx].bits, []).append(
            _PrefixStats(f"{prefix:0{depth}b}", n_bytes, is_divisible)
        )
    return stats


def _split_shard(
    bits: str, stats: list[_PrefixStats], max_bytes: int
) -> Iterator[tuple[Shard, bool]]:
    """Recursively split a prefix, yielding ``(shard, is_final)``. Non-final shards need finer-grained statistics."""
    shard = Shard(bits, sum(stat.n_bytes for stat in stats))
    if shard.n_bytes <= max_bytes or (len(stats) == 1 and not stats[0].is_divisible):
        yield shard, True
    elif stats[0].bits == bits:
        yield shard, False
    else:
        for bit in "01":
            yield from _split_shard(
                bits + bit,
                [stat for stat in stats if stat.bits[len(bits)] == bit],
                max_bytes,
            )
