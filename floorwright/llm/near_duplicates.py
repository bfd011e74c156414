"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are collapsed into one *node*, and nodes are bucketed with MinHash LSH. Each
bucket's most representative member is its centre, and each node is compared only with its best centre, so a cluster of
any size costs one comparison per member. Every link is verified against the full shingle sets.

These star edges alone would miss links between members that are similar to each other but not to their centre, so
buckets that still span multiple components go through an exact similarity join; see `missed_links`.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorwright.llm.batches import Texts, list_array, struct_array
from floorwright.llm.minhash import Banding, ShingleSets
from floorwright.llm.missed_links import (
    add_missed_links,
    join_on_bucket,
    confirmed_links,
    with_roots,
)
from floorwright.llm.stages import store
from floorwright.operators.components import connected_components
from floorwright.operators.skew import HotKeys, salted_join
from floorwright.operators.sliced_window import SlicedWindow, group_total


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link documents whose shingle Jaccard similarity is at least ``threshold`` and find the connected components.

    Returns one row per input row with only ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id)
    and ``kept`` (whether that is the row's own id). The false negative rate is about 1 in 10,000 for pairs exactly at
    the threshold and far lower for more similar pairs. There are no false positives.

    Rows with null or blank text are not linked. Neither are rows with a null ``doc_id``, which are kept and have no
    component. Rows with the same id are treated as one document, which can be linked through any of their texts.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    texts_df = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shingler = _Shingler(shingle_words)
    sketches_df = store(shingler.sketches(texts_df, Banding.for_threshold(threshold)))
    nodes_df = store(
        sketches_df.dropna(subset="set_key")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"))
    )
    doc_nodes_df = store(
        salted_join(sketches_df, nodes_df, ["set_key"], "left", spread_by="doc_id")
    )
    roots_df = _find_components(
        doc_nodes_df, texts_df, shingler, Fraction(threshold).limit_denominator(10_000)
    )
    clustered_df = salted_join(
        doc_nodes_df.select("doc_id", "n_shingles", "node"),
        roots_df,
        ["node"],
        "left",
        spread_by="doc_id",
    )
    component_id = F.coalesce("root", "node", "doc_id")
    return clustered_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the minimum ``doc_id`` in each group from `near_duplicate_groups`."""
    duplicates_df = (
        near_duplicate_groups(docs, shingle_words, threshold)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    duplicates_df = store(duplicates_df).alias("dropped")
    return docs.alias("docs").join(
        duplicates_df, F.col("docs.doc_id") == F.col("dropped.doc_id"), "left_anti"
    )


@dataclass(frozen=True)
class _Shingler:
    shingle_words: int

    def sketches(self, texts: DataFrame, banding: Banding) -> DataFrame:
        """Compute each row's ``n_shingles``, LSH ``buckets`` and ``set_key`` (null if the row cannot be linked)."""

        def sketch_chunk(chunk: Texts) -> pa.Array:
            sets = ShingleSets.of(chunk, self.shingle_words)
            buckets = list_array(
                banding.bands * np.arange(len(chunk) + 1), banding.buckets(sets).ravel()
            )
            return struct_array(
                n_shingles=np.diff(sets.offsets),
                set_key=sets.digests().to_arrow(),
                buckets=buckets,
            )

        @F.arrow_udf("n_shingles long, set_key binary, buckets array<long>")
        def sketch(column: pa.Array) -> pa.Array:
            return Texts.of(column).map_portions(sketch_chunk)

        sketches_df = texts.select("doc_id", sketch("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
        return sketches_df.withColumn(
            "set_key",
            F.when(F.expr("doc_id IS NOT NULL AND n_shingles > 0"), F.col("set_key")),
        )

    def full_sets(self, texts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Compute ``set_key`` and ``shingles`` for ``nodes`` only, as storing all sets would double the corpus size."""

        def shingle_chunk(chunk: Texts) -> pa.Array:
            sets = ShingleSets.of(chunk, self.shingle_words)
            shingles = list_array(sets.offsets, sets.hashes.view(np.int64))
            return struct_array(set_key=sets.digests().to_arrow(), shingles=shingles)

        @F.arrow_udf("set_key binary, shingles array<long>")
        def shingle(column: pa.Array) -> pa.Array:
            return Texts.of(column).map_portions(shingle_chunk)

        node_texts_df = texts.join(
            nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"
        ).distinct()
        return node_texts_df.select(
            F.col("doc_id").alias("node"), shingle("text").alias("set")
        ).select("node", "set.*")


def _find_components(
    doc_nodes: DataFrame, texts: DataFrame, shingler: _Shingler, threshold: Fraction
) -> DataFrame:
    """Return ``node`` and its component ``root`` for every node connected to one with a smaller id."""
    node_buckets_df = doc_nodes.filter("doc_id = node").select(
        "node", F.explode("buckets").alias("bucket")
    )
    hot_keys = HotKeys.of(node_buckets_df, ["bucket"])
    collisions_df = (
        SlicedWindow(["bucket"], ["node"], hot_keys)
        .add(node_buckets_df, size=group_total(F.lit(1)))
        .filter("size > 1")
    )
    # Score nodes by bucket collisions: the more representative a text is of its cluster, the more collisions it has.
    members_df = store(
        collisions_df.withColumn(
            "company", F.sum(F.col("size") - 1).over(Window.partitionBy("node"))
        )
    )
    centres_df = members_df.groupBy("bucket").agg(
        F.max(F.struct("company", F.bitwise_not("node"), "node")).alias("best")
    )
    candidates_df = join_on_bucket(members_df, centres_df, hot_keys)
    star_edges_df = store(
        candidates_df.groupBy("node").agg(F.max("best")["node"].alias("centre"))
    )
    sets_df = store(shingler.full_sets(texts, star_edges_df))
    links_df = confirmed_links(
        star_edges_df.filter("node != centre"), sets_df, threshold
    )
    roots_df = connected_components(links_df.union(_link_same_id_nodes(doc_nodes)))

    bucket_status_df = (
        with_roots(members_df, roots_df)
        .groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("is_open"))
    )
    unresolved_nodes_df = (
        join_on_bucket(members_df, bucket_status_df.filter("is_open"), hot_keys)
        .select("node")
        .distinct()
    )
    return add_missed_links(
        roots_df,
        store(sets_df.join(store(unresolved_nodes_df), "node", "left_semi")),
        threshold,
    )


def _link_same_id_nodes(doc_nodes: DataFrame) -> DataFrame:
    """Link the nodes of different texts that share a ``doc_id``."""
    nodes_by_doc_df = doc_nodes.groupBy("doc_id").agg(
        F.collect_set("node").alias("nodes")
    )
    return nodes_by_doc_df.select(
        F.explode("nodes").alias("high"), F.array_min("nodes").alias("low")
    ).filter("high > low")
