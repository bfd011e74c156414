"""Find every window in a corpus that duplicates an earlier one, using many small text indexes.

Querying every shard's index with every document would be quadratic in the corpus size. Instead, each window is routed
to the one shard that can contain its first occurrence:

1. Each window is assigned an anchor (see `anchors`). An anchor's first occurrence in the corpus is its *home*.
   A window whose anchor occurs only once can't be a repeat and is filtered out.
2. Adjacent windows with the same home form a *piece*. Pieces are sharded by home. Those located at the home are the
   *sources*, which the shard indexes. The others are queried against that index, and a window is a repeat if its
   matching statistic reaches the window length.
3. An unmatched window can only equal another unmatched window. These few are searched again, each as its own anchor,
   until none remain.

Hashes are only used for routing. The index compares the actual text, so the result is exact.

Group sizes are bounded in every task: each block of documents emits an anchor only once, long documents are split
into segments, and skewed homes are salted into parts, with the sources replicated to each part.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwright.llm.columns import ROW_STRUCT, pack_rows, text_or_empty
from floorwright.llm.repeat_tasks import (
    OUTCOMES_SCHEMA,
    PIECES_SCHEMA,
    REMOVAL_SCHEMA,
    OCCURRENCES_SCHEMA,
    RepeatSearch,
    Router,
    find_homes,
)
from floorwright.llm.stages import store

# Fixed overhead added to each piece's text size, so the number of short pieces per part is also bounded.
_PIECE_OVERHEAD_BYTES = 128


def find_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the ``[start, end)`` spans, in units, covered by windows that have an earlier occurrence.

    ``doc_id`` and ``text_key`` identify the text, and ``source_id`` is a document that contains the matching windows.
    Spans may overlap.
    """
    passages = docs.filter(F.col("doc_id").isNotNull()).select(
        *(value.alias(name) for name, value in _text_key_columns().items()),
        F.lit(0).cast("long").alias("start"),
        text_or_empty().cast("binary").alias("text"),
    )
    repeat_dfs = [docs.sparkSession.createDataFrame([], OUTCOMES_SCHEMA).limit(0)]
    # Anchors about 60% of the window length are sparse but rarely match by chance.
    n_candidates = max(1, round(0.42 * search.window))
    while total_bytes := passages.agg(F.sum(F.length("text"))).first()[0]:
        outcomes = store(
            _match_pieces(
                store(_pieces(passages, total_bytes, search, n_candidates)), search
            )
        )
        repeat_dfs.append(outcomes.filter("is_repeat"))
        passages = outcomes.filter(~F.col("is_repeat")).select(passages.columns)
        n_candidates = 1
    spans = reduce(DataFrame.union, repeat_dfs).drop("is_repeat", "text")
    return (
        spans
        if search.within_documents
        else spans.filter(F.col("source_id") < F.col("doc_id"))
    )


def remove_spans(docs: DataFrame, spans: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return packed ``docs`` with ``n_units``, ``n_removed``, the merged ``removed_spans`` and the ``kept`` bytes."""
    join_keys = _text_key_columns()
    spans_by_text = spans.groupBy(*join_keys).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )

    @F.arrow_udf(REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, text_spans: pa.Array) -> pa.Array:
        return search.cut(texts, text_spans)

    joined = pack_rows(docs, **join_keys).join(spans_by_text, list(join_keys), "left")
    return joined.select(
        ROW_STRUCT,
        remove_spans_udf(F.col(ROW_STRUCT)["text"].cast("binary"), "spans").alias(
            "cut"
        ),
    ).select(ROW_STRUCT, "cut.*")


def _pieces(
    passages: DataFrame, total_bytes: int, search: RepeatSearch, n_candidates: int
) -> DataFrame:
    """Shuffle each block's anchors into buckets, find the homes of repeated anchors, and split blocks into pieces."""
    # Use several groups per core so hash partitioning spreads them evenly across tasks.
    min_groups = min(
        4 * passages.sparkSession.sparkContext.defaultParallelism,
        1 + (total_bytes >> 16),
    )
    n_blocks = max(min_groups, total_bytes // search.sizes.block_bytes)
    router = Router(
        search,
        n_candidates,
        buckets=max(min_groups, total_bytes // search.sizes.bucket_bytes),
    )
    by_block = passages.withColumn(
        "block", F.pmod(_passage_hash(), F.lit(n_blocks))
    ).groupBy("block")
    occurrences = by_block.applyInArrow(
        lambda block: router.sightings(block), OCCURRENCES_SCHEMA
    )
    homes = occurrences.groupBy("bucket").applyInArrow(find_homes, OCCURRENCES_SCHEMA)
    return by_block.cogroup(homes.groupBy("block")).applyInArrow(
        lambda block, packed_homes: router.pieces(block, packed_homes), PIECES_SCHEMA
    )


def _match_pieces(pieces: DataFrame, search: RepeatSearch) -> DataFrame:
    home_keys = ["home_id", "home_segment"]
    query_bytes = F.sum(
        F.when(~F.col("is_source"), F.length("text") + _PIECE_OVERHEAD_BYTES)
    )
    part_counts = pieces.groupBy(home_keys).agg(
        F.ceil(query_bytes / search.sizes.part_bytes).alias("parts")
    )
    n_parts = F.coalesce("parts", F.lit(1))
    all_salts = F.sequence(F.lit(0), n_parts - 1)
    hashed_salt = F.array(F.pmod(_passage_hash(), n_parts))
    salts = F.when(F.col("is_source"), all_salts).otherwise(hashed_salt)
    salted = pieces.join(
        store(part_counts.filter("parts > 1")), home_keys, "left"
    ).withColumn("part", F.explode(salts))
    groups = salted.select(
        *pieces.columns, F.xxhash64(*home_keys, "part").alias("group")
    )
    return (
        groups.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(search.match, OUTCOMES_SCHEMA)
    )


def _text_key_columns() -> dict[str, Column]:
    """Return the composite key that identifies a text, even when different texts share a ``doc_id``."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text_key": F.xxhash64(text_or_empty()),
    }


def _passage_hash() -> Column:
    return F.xxhash64("doc_id", "text_key", "start")
