"""Tests for per-shard text indexes and the anchors that route windows to shards."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorwright.llm.anchors import compute_anchor_runs
from floorwright.llm.batches import ByteSequences, Texts
from floorwright.llm.fm_index import FmIndex, WaveletTree
from floorwright.llm.run_length_index import RunLengthIndex
from floorwright.llm.suffix_array import END, SEPARATOR, UNMATCHABLE, build_suffix_array

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
indexed_texts = st.lists(
    st.sampled_from([SEPARATOR, 3, 3, 3, 4, 4, 300]), max_size=90
).map(lambda text: [*text, END])


@hypothesis_settings
@given(indexed_texts)
def test_suffix_array_is_sorted_lexicographically(text):
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_wavelet_tree_rank_matches_prefix_counts():
    symbols = np.random.default_rng(0).integers(0, 11, 256)
    tree = WaveletTree(symbols, 13)
    positions = np.arange(257)
    for symbol in range(13):
        assert tree.rank(np.full(257, symbol), positions).tolist() == [
            0,
            *np.cumsum(symbols == symbol),
        ]


@pytest.mark.parametrize("index", [FmIndex, RunLengthIndex])
@hypothesis_settings
@given(
    indexed_texts,
    st.lists(st.sampled_from([UNMATCHABLE, 3, 3, 3, 4, 4, 300, 999]), max_size=90),
    st.integers(1, 9),
)
def test_matching_statistics_return_longest_match_lengths(index, text, query, limit):
    def is_substring(pattern):
        return any(
            text[start : start + len(pattern)] == pattern for start in range(len(text))
        )

    windows = [query[start : start + limit] for start in range(len(query))]
    expected = [
        max(size for size in range(len(window) + 1) if is_substring(window[:size]))
        for window in windows
    ]
    assert (
        index(np.array(text), limit).matching_statistics(np.array(query, int)).tolist()
        == expected
    )


def test_repeated_text_adds_few_runs():
    text = np.random.default_rng(0).integers(3, 30, 500)
    single_index, repeated_index = (
        RunLengthIndex(np.append(np.tile(text, copies), END), 50) for copies in (1, 40)
    )
    assert repeated_index.run_count <= single_index.run_count + 4


@hypothesis_settings
@given(
    st.lists(st.text("ab", max_size=40), max_size=5),
    st.sampled_from([(1, 1), (6, 1), (6, 3), (12, 5)]),
)
def test_each_window_has_one_content_defined_anchor(strings, anchor_params):
    window, num_candidates = anchor_params
    texts = Texts.of(pa.array(strings, pa.string()))
    runs = compute_anchor_runs(ByteSequences(texts), window, num_candidates)
    anchored_windows = [
        (texts.data[start : start + window].tobytes(), anchor - start, digest)
        for run_start, run_end, anchor, digest in zip(
            runs.start, runs.end, runs.anchor, runs.digest
        )
        for start in range(run_start, run_end)
    ]
    expected = [
        text[start : start + window].encode()
        for text in strings
        for start in range(len(text) - window + 1)
    ]
    assert [content for content, _, _ in anchored_windows] == expected
    assert len(set(anchored_windows)) == len(set(expected))
