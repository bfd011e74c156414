"""Tests for near-duplicate grouping."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from floorwright.llm import missed_links, near_duplicates
from floorwright.llm.batches import Texts
from floorwright.llm.minhash import Banding, ShingleSets
from floorwright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from floorwright.llm.queries import near_duplicate_components, read_table
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    generate_texts_with_duplicates,
)


def assert_groups_match_all_pairs(result, texts, shingle_size, threshold):
    component_ids = brute_force.find_connected_components(
        texts, shingle_size, Fraction(str(threshold))
    )
    expected = [
        (
            doc_id,
            len(brute_force.shingles(text, shingle_size)),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for doc_id, text in texts
    ]
    assert sorted(collect_sorted_rows(result), key=repr) == sorted(expected, key=repr)


def numbered_words(numbers):
    return " ".join(f"w{number}" for number in numbers)


@pytest.mark.parametrize("size", [8, 80, 4000])
def test_minhash_signatures_approximate_jaccard_similarity(size):
    starts = [10**6 * pair + shift for pair in range(40) for shift in (0, size // 4)]
    texts = Texts.of(
        pa.array([numbered_words(range(start, start + size)) for start in starts])
    )
    signatures = ShingleSets.of(texts, 1).signatures(256)
    assert np.mean(signatures[0::2] == signatures[1::2]) == pytest.approx(0.6, abs=0.03)


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.85, 1.0])
def test_banding_has_low_false_negative_rate_at_threshold(threshold):
    banding = Banding.for_threshold(threshold)
    assert (1 - threshold**banding.rows) ** banding.bands <= 1e-4


def test_groups_match_brute_force(strained):
    long_text = generate_text(random.Random(0), 60_000)
    texts = [
        *generate_texts_with_duplicates(seed=2),
        *EDGE_CASE_TEXTS,
        (7001, long_text),
        (7002, long_text[2000:]),
        (7003, "ONE"),
    ]
    assert_groups_match_all_pairs(
        near_duplicate_groups(documents(strained, texts)), texts, 5, 0.8
    )


def test_finds_edges_between_members_dissimilar_to_bucket_center(spark):
    # Each sliding-window text is similar only to its neighbours, but shares LSH buckets with many other texts.
    rng = random.Random(3)
    starts = np.cumsum(rng.choices([3, 9, 11, 12], k=150)).tolist()
    texts = [
        (doc_id, numbered_words(range(start, start + 100)))
        for doc_id, start in zip(rng.sample(range(999), 150), starts)
    ]
    assert_groups_match_all_pairs(
        near_duplicate_groups(documents(spark, texts), 1, 0.8), texts, 1, 0.8
    )


def test_large_bucket_loses_no_edges(spark):
    rng = random.Random(4)
    texts = [
        (doc_id, numbered_words([*range(50), *rng.sample(range(100, 160), 12)]))
        for doc_id in range(150)
    ]
    assert_groups_match_all_pairs(
        near_duplicate_groups(documents(spark, texts), 1, 0.8), texts, 1, 0.8
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        (1, numbered_words(range(20))),
        (2, numbered_words(range(17))),
        (3, numbered_words(range(4, 20))),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, texts), 1, 0.85), "doc_id"
    ) == [(1,), (3,)]


def test_large_groups_need_few_comparisons_per_member(spark, monkeypatch):
    rng = random.Random(5)
    comparison_counts = []
    original_confirmed_links = missed_links.confirmed_links

    def confirmed_links_spy(edges, *args):
        comparison_counts.append(edges.count())
        return original_confirmed_links(edges, *args)

    for module in (near_duplicates, missed_links):
        monkeypatch.setattr(module, "confirmed_links", confirmed_links_spy)
    base_text = generate_text(rng, 300)
    boilerplate = generate_text(rng, 80)
    texts = [mutate_text(rng, base_text, 2) for _ in range(500)] + [
        f"{boilerplate} {generate_text(rng, 25)}" for _ in range(500)
    ]
    assert drop_near_duplicates(documents(spark, list(enumerate(texts)))).count() == 501
    assert sum(comparison_counts) < 2 * len(texts)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert_groups_match_all_pairs(
        near_duplicate_components(spark, sample_dir), texts, 3, 0.85
    )
