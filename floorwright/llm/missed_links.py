"""Verify candidate links between shingle sets, and run an exact similarity join to find those the first pass missed.

Candidates are pruned by prefix and positional filtering. With shingles sorted by ascending frequency, the overlap of
two sets is bounded by the shorter of their suffixes starting at the first shared shingle (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). A node is therefore assigned to a shingle's *bucket*
only if that suffix is long enough. This prunes documents that share only boilerplate, or have too many unique edits,
without any pairwise comparison.

Within a bucket, nodes are compared only with star centres in other components. The first iteration samples a few
centres from outside the largest component, and later iterations sample more until no nodes outside it remain.

``sets`` holds the ``set_key`` and ``shingles`` of each ``node``, and ``roots`` is the output of `connected_components`.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorwright.llm.stages import store
from floorwright.operators.components import connected_components
from floorwright.operators.skew import HotKeys, salted_join

_INITIAL_CENTRES = 16
_CENTRE_GROWTH_FACTOR = 32


def add_missed_links(
    roots: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``roots`` with components merged for every pair in ``sets`` that meets the similarity threshold."""
    if sets.isEmpty():
        return roots
    members_df = store(_build_bucket_members(sets, threshold))
    hot_keys = HotKeys.of(members_df, ["bucket"])
    members_df = store(_filter_candidates(members_df, threshold, hot_keys))
    n_centres = _INITIAL_CENTRES
    while True:
        flagged_df = store(
            _choose_centres(with_roots(members_df, roots), n_centres, hot_keys)
        )
        edges_df = store(_build_star_edges(flagged_df, threshold, hot_keys))
        if (
            not edges_df.isEmpty()
            and not (
                links_df := store(confirmed_links(edges_df, sets, threshold))
            ).isEmpty()
        ):
            roots = connected_components(links_df.union(roots.select("node", "root")))
        remaining_df = flagged_df.filter(~F.col("is_centre"))
        if remaining_df.filter("is_outsider").isEmpty():
            return roots
        members_df = remaining_df.select(members_df.columns)
        n_centres = n_centres * _CENTRE_GROWTH_FACTOR


def confirmed_links(
    edges: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter (``node``, ``centre``) edges by exact Jaccard similarity and return them as (``high``, ``low``) links."""
    node_sets_df = edges.join(sets.select("node", "shingles"), "node")
    centre_sets_df = sets.select(
        F.col("node").alias("centre"), F.col("shingles").alias("centre_shingles")
    )
    pairs_df = salted_join(
        node_sets_df,
        centre_sets_df,
        ["centre"],
        spread_by="node",
        hot=HotKeys.of(edges, ["centre"]),
    )
    overlap = F.size(F.array_intersect("shingles", "centre_shingles"))
    verified_df = pairs_df.filter(
        _meets_threshold(
            threshold, overlap, F.size("shingles"), F.size("centre_shingles")
        )
    )
    return verified_df.select(
        F.greatest("node", "centre").alias("high"),
        F.least("node", "centre").alias("low"),
    )


def with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of each ``node``, defaulting to the node itself."""
    return members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def join_on_bucket(
    members: DataFrame, bucket_stats: DataFrame, hot: HotKeys
) -> DataFrame:
    """Join members to ``bucket_stats``, which is materialized first so that Spark can split any skewed bucket."""
    return salted_join(
        members, store(bucket_stats), ["bucket"], spread_by="node", hot=hot
    )


def _meets_threshold(
    threshold: Fraction, overlap: Column, size: Column, other_size: Column
) -> Column:
    """Check whether two sets of the given sizes that share ``overlap`` shingles meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("long") * (denominator + numerator)
        >= (size.cast("long") + other_size) * numerator
    )


def _build_bucket_members(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the prefix index: ``bucket``, ``node``, set ``size`` and ``left`` (suffix length from that shingle on)."""
    sized_sets_df = sets.withColumns(
        {"text": F.hash("set_key"), "size": F.size("shingles")}
    )
    postings_df = sized_sets_df.select(
        "node", "text", "size", F.explode("shingles").alias("bucket")
    )
    frequencies_df = store(postings_df.groupBy("bucket").count().filter("count > 1"))
    hot_keys = HotKeys.from_counts(frequencies_df, ["bucket"])
    shared_df = salted_join(
        postings_df, frequencies_df, ["bucket"], spread_by="node", hot=hot_keys
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node", "text").orderBy(F.desc("count"), "bucket")
    )
    ranked_df = shared_df.select("bucket", "node", "size", suffix_length.alias("left"))
    return ranked_df.filter(
        _meets_threshold(threshold, F.col("left"), F.col("size"), F.col("left"))
    )


def _filter_candidates(
    members: DataFrame, threshold: Fraction, hot: HotKeys
) -> DataFrame:
    """Keep members whose similarity upper bound within their bucket meets the threshold."""
    size, suffix_length = F.col("size"), F.col("left")
    bounds_df = members.groupBy("bucket").agg(
        F.min(size).alias("least_size"),
        F.min(size - suffix_length).alias("least_passed"),
    )
    is_candidate = _meets_threshold(
        threshold,
        suffix_length,
        size,
        F.greatest("least_size", suffix_length + F.col("least_passed")),
    )
    return (
        join_on_bucket(members, bounds_df, hot)
        .filter(is_candidate)
        .select(members.columns)
    )


def _choose_centres(members: DataFrame, n_centres: int, hot: HotKeys) -> DataFrame:
    """In buckets with multiple components, flag nodes outside the largest and sample about ``n_centres`` as centres."""
    components_by_bucket = members.groupBy("bucket", "root").count().groupBy("bucket")
    largest = F.max(F.struct("count", "root"))
    n_outside_largest = (F.sum("count") - largest["count"]).alias("outsiders")
    unresolved_buckets_df = components_by_bucket.agg(
        largest["root"].alias("largest"), n_outside_largest
    ).filter("outsiders > 0")
    is_sampled = (
        F.pmod(F.xxhash64("node", F.lit(n_centres)), F.col("outsiders")) < n_centres
    )
    is_outside_largest = F.col("root") != F.col("largest")
    flag_cols = is_outside_largest.alias("is_outsider"), (
        is_outside_largest & is_sampled
    ).alias("is_centre")
    return join_on_bucket(members, unresolved_buckets_df, hot).select(
        *members.columns, *flag_cols
    )


def _build_star_edges(
    members: DataFrame, threshold: Fraction, hot: HotKeys
) -> DataFrame:
    """Pair each centre with the members of its bucket that are in other components and pass the positional filter."""
    centre_cols = (
        F.col(name).alias(f"centre_{name}") for name in ("root", "size", "left")
    )
    centres_df = members.filter("is_centre").select(
        "bucket", F.col("node").alias("centre"), *centre_cols
    )
    is_candidate = _meets_threshold(
        threshold, F.least("left", "centre_left"), F.col("size"), F.col("centre_size")
    )
    pairs_df = salted_join(members, centres_df, ["bucket"], spread_by="node", hot=hot)
    edges_df = pairs_df.filter((F.col("root") != F.col("centre_root")) & is_candidate)
    endpoint_cols = F.greatest("node", "centre").alias("node"), F.least(
        "node", "centre"
    ).alias("centre")
    return edges_df.select(*endpoint_cols).distinct()
