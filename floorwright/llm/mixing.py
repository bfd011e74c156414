"""Mix corpus sources by temperature sampling: each source is weighted by its token share raised to an exponent.

An exponent of 1 preserves the original distribution, and 0 weights all sources equally.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from floorwright.llm.columns import (
    apply_with_flattened_row,
    pack_rows,
    unpack_rows,
    text_or_empty,
    split_words,
)
from floorwright.llm.stages import store
from floorwright.operators.skew import HotKeys, salted_join

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Target size and constraints for a source mix.

    Attributes:
        entropy: Minimum entropy of the source weights, as a fraction of the entropy of uniform weights. The
            distribution is flattened only as much as needed to reach it.
        max_epochs: Maximum number of passes over any source. Takes precedence over ``entropy``.
        budget: Size of the mix, as a multiple of the corpus token count.
        seed: Random seed for the permutations.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "The entropy must be from 0 to 1, and the budget above 0 and at most max_epochs"
            )


def solve_exponent(
    tokens: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Find the exponent that meets ``target``, given ``source_counts[i]`` sources with ``tokens[i]`` tokens each.

    The entropy and the smallest source's epoch count both rise as the exponent falls, so each crosses its limit at
    most once.
    """
    shares = tokens / (tokens @ source_counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def meets_min_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy >= target.entropy * math.log(source_counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            target.budget * (compute_weights(exponent) / shares).max()
            <= target.max_epochs
        )

    return max(
        _bisect_boundary(meets_min_entropy, start=0.0, goal=1.0),
        _bisect_boundary(is_within_max_epochs, start=1.0, goal=0.0),
    )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Sample each ``source`` up to its weighted token budget, to within half a document.

    A source's documents are hashed into blocks. Each epoch iterates over all blocks in a new order until the source's
    budget is exhausted, so sampling is without replacement within an epoch. ``tokens`` is an expression for each
    row's token count and defaults to the word count.

    Returns one row per sample, so an input row may be omitted or repeated. Adds ``n_tokens``, ``source_weight``,
    ``epoch`` (zero-based) and ``position`` (0 to 1). Sorting by ``position`` interleaves the sources proportionally.

    Null is treated as a separate source. A zero-token row is sampled along with adjacent rows, unless its entire
    source has no tokens. Duplicate rows count as separate documents. The result is independent of how ``docs`` is
    partitioned.
    """
    token_count = (
        F.size(split_words(text_or_empty()))
        if tokens is None
        else F.greatest(tokens, F.lit(0))
    )
    packed_df = pack_rows(
        docs,
        # Wrap the source in a struct to make it a null-safe join key.
        source=F.struct(F.col("source").alias("name")),
        draw=F.xxhash64(F.lit(target.seed), "doc_id", "text"),
        n_tokens=token_count.cast("long"),
    )
    token_counts_df = store(packed_df.select("source", "draw", "n_tokens"))
    hot_keys = HotKeys.of(token_counts_df, ["source"])
    budgets_df = _compute_source_budgets(token_counts_df, target)

    def assign_blocks(df: DataFrame) -> DataFrame:
        joined_df = salted_join(
            df, budgets_df, ["source"], spread_by="draw", hot=hot_keys
        )
        return joined_df.withColumn("block", F.pmod("draw", "blocks"))

    schedule_df = store(_plan_block_visits(assign_blocks(token_counts_df), target.seed))
    scheduled_docs_df = assign_blocks(packed_df).join(schedule_df, ["source", "block"])
    scheduled_docs_df = scheduled_docs_df.withColumn(
        "before",
        _exclusive_running_sum(
            "n_tokens", Window.partitionBy("source", "block").orderBy("draw")
        ),
    )
    exploded_df = apply_with_flattened_row(
        scheduled_docs_df, lambda df: df.select("*", F.inline("visits"))
    )
    token_midpoint = F.col("block_start") + F.col("before") + F.col("n_tokens") / 2
    is_full_epoch = (F.col("epoch") + 1) * F.col("source_tokens") <= F.col("budget")
    sampled_df = exploded_df.filter(is_full_epoch | (token_midpoint < F.col("budget")))
    return unpack_rows(
        sampled_df,
        "n_tokens",
        "source_weight",
        "epoch",
        position=token_midpoint / F.col("budget"),
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, goal: float
) -> float:
    """Bisect for the value closest to ``goal`` that satisfies ``predicate``, which must be true at ``start``."""
    if predicate(goal):
        return goal
    for _ in range(_BISECTION_STEPS):
        midpoint = (start + goal) / 2
        start, goal = (midpoint, goal) if predicate(midpoint) else (start, midpoint)
    return start


def _compute_source_budgets(token_counts: DataFrame, target: MixTarget) -> DataFrame:
    """Compute ``source_tokens``, ``source_weight``, the token ``budget`` and ``blocks`` for each source with tokens.

    Using about sqrt(n) blocks for n documents keeps both the block count and the block size small: 100,000 each for
    ten billion documents.
    """
    n_blocks = F.ceil(F.sqrt(F.count("*")))
    totals_df = token_counts.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens"), n_blocks.alias("blocks")
    )
    totals_df = store(totals_df.filter("source_tokens > 0"))
    # Safe to collect for any number of sources: n tokens allow at most sqrt(2n) distinct source sizes.
    size_histogram = totals_df.groupBy("source_tokens").count().toArrow()
    tokens, source_counts = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    exponent = solve_exponent(tokens, source_counts, target) if len(tokens) else 1.0
    weight = F.pow("source_tokens", exponent) / float(tokens**exponent @ source_counts)
    budget = F.round(weight * target.budget * float(tokens @ source_counts)).cast(
        "long"
    )
    return totals_df.withColumns({"source_weight": weight, "budget": budget})


def _plan_block_visits(df: DataFrame, seed: int) -> DataFrame:
    """List each block's ``visits`` within the budget: the ``epoch`` and the starting token offset, ``block_start``."""
    blocks_df = df.groupBy("source", "source_tokens", "budget", "block").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    block_epochs_df = blocks_df.withColumn(
        "epoch",
        F.explode(F.sequence(F.lit(0), F.expr("int(budget div source_tokens)"))),
    )
    sort_key = F.xxhash64(F.lit(seed), "source", "epoch", "block")
    preceding_tokens = _exclusive_running_sum(
        "n_tokens", Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    )
    offsets_df = block_epochs_df.withColumn(
        "block_start", F.col("epoch") * F.col("source_tokens") + preceding_tokens
    )
    visits_by_block = offsets_df.filter("block_start <= budget").groupBy(
        "source", "block"
    )
    return visits_by_block.agg(
        F.collect_list(F.struct("epoch", "block_start")).alias("visits")
    )


def _exclusive_running_sum(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(col_name)
