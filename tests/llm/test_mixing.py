"""Tests for temperature-based source mixing."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorwright.llm.mixing import MixTarget, mix_sources, solve_exponent
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

SOURCE_SIZES = {"web": 1500, "books": 300, None: 120}
MAX_DOC_LENGTH = 30


@pytest.fixture(scope="module")
def corpus(strained):
    rng = random.Random(0)
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    rows = [
        (doc_id, "w " * rng.randint(1, MAX_DOC_LENGTH), source)
        for doc_id, source in enumerate(sources)
    ]
    return strained.createDataFrame(
        [*rows, (9000, None, "blank")], "doc_id long, text string, source string"
    )


@pytest.fixture(scope="module")
def mixed(corpus):
    return mix_sources(corpus, MixTarget(entropy=0.9)).collect()


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    token_counts = np.array([1e6, 1e5, 1e3])
    source_counts = np.array([1.0, 3.0, 2.0])
    token_shares = np.repeat(token_counts, [1, 3, 2]) / (token_counts @ source_counts)

    def compute_weights(**target_kwargs):
        raw_weights = token_shares ** solve_exponent(
            token_counts, source_counts, MixTarget(**target_kwargs)
        )
        return raw_weights / raw_weights.sum()

    uncapped_weights = compute_weights(entropy=0.9, max_epochs=1000)
    assert -uncapped_weights @ np.log(uncapped_weights) == pytest.approx(
        0.9 * math.log(6)
    )
    assert (
        2 * compute_weights(entropy=0.9, max_epochs=5, budget=2) / token_shares
    ).max() == pytest.approx(5)
    assert compute_weights(entropy=0.1) == pytest.approx(token_shares)


def test_sampled_token_counts_match_source_weights(corpus, mixed):
    total_tokens = sum(
        len((text or "").split()) for (text,) in collect_sorted_rows(corpus, "text")
    )
    weights = {row.source: row.source_weight for row in mixed}
    assert weights.keys() == SOURCE_SIZES.keys()
    assert -sum(
        weight * math.log(weight) for weight in weights.values()
    ) == pytest.approx(0.9 * math.log(3))
    for source, weight in weights.items():
        sampled_rows = [row for row in mixed if row.source == source]
        assert sum(row.n_tokens for row in sampled_rows) == pytest.approx(
            weight * total_tokens, abs=MAX_DOC_LENGTH / 2 + 1
        )
        first_quarter_tokens = sum(
            row.n_tokens for row in sampled_rows if row.position < 0.25
        )
        assert first_quarter_tokens == pytest.approx(
            weight * total_tokens / 4, abs=MAX_DOC_LENGTH / 2 + 1
        )


def test_each_epoch_samples_without_replacement(mixed):
    assert max(Counter((row.doc_id, row.epoch) for row in mixed).values()) == 1
    for source, size in SOURCE_SIZES.items():
        *full_epoch_sizes, last_epoch_size = (
            count
            for _, count in sorted(
                Counter(r.epoch for r in mixed if r.source == source).items()
            )
        )
        assert set(full_epoch_sizes) <= {size} and last_epoch_size <= size
    sorted_rows = sorted(
        (row for row in mixed if row.source is None), key=lambda row: row.position
    )
    assert [row.doc_id for row in sorted_rows if row.epoch == 0] != [
        row.doc_id for row in sorted_rows if row.epoch == 1
    ]


def test_mix_depends_on_seed_but_not_partitioning(corpus, mixed):
    expected = sorted((row.doc_id, row.position) for row in mixed)
    assert (
        collect_sorted_rows(
            mix_sources(corpus.repartition(3), MixTarget(entropy=0.9)),
            "doc_id",
            "position",
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            mix_sources(corpus, MixTarget(entropy=0.9, seed=1)), "doc_id", "position"
        )
        != expected
    )


def test_single_source_preserves_all_rows_including_edge_cases(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, (1, "long " * 400_000)], source=None)
    assert collect_sorted_rows(mix_sources(docs), *docs.columns) == collect_sorted_rows(
        docs
    )
    upsampled_df = mix_sources(docs, MixTarget(budget=2), tokens=F.col("n_chars"))
    assert collect_sorted_rows(upsampled_df, *docs.columns) == collect_sorted_rows(
        docs.union(docs)
    )
