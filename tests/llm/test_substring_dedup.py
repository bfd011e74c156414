"""Tests for word-level and byte-level substring deduplication."""

import hashlib
import random

import pytest

from floorwright.llm.queries import (
    read_table,
    repeated_byte_removal,
    repeated_word_removal,
)
from floorwright.llm.repeat_tasks import TaskSizeLimits
from floorwright.llm.substring_dedup import remove_repeated_bytes, remove_repeated_words
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_texts_with_duplicates,
)

# Small enough to force many blocks, buckets, segments and shards, and to split the common passage's skewed partition.
TINY_WORK_SIZES = TaskSizeLimits(
    block_bytes=2000,
    bucket_bytes=3000,
    segment_units=64,
    part_bytes=1000,
    shard_bytes=1500,
)


def check_words(rows, window):
    sequences = [(row.doc_id, tuple(brute_force.words(row.text))) for row in rows]
    for row, (_, words), removed in zip(
        rows, sequences, brute_force.find_duplicate_positions(sequences, window, True)
    ):
        assert (row.n_words, row.n_removed, row.removed_spans) == (
            len(words),
            len(removed),
            brute_force.spans(removed),
        )
        assert brute_force.words(row.kept_text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row.kept_text == (row.text or "")


def check_bytes(rows, window):
    sequences = [(row.doc_id, (row.text or "").encode()) for row in rows]
    for row, (_, text), removed in zip(
        rows, sequences, brute_force.find_duplicate_positions(sequences, window, False)
    ):
        assert (row.n_bytes, row.n_removed, row.removed_spans) == (
            len(text),
            len(removed),
            brute_force.spans(removed),
        )
        assert row.kept_bytes == bytes(
            byte for pos, byte in enumerate(text) if pos not in removed
        )


@pytest.mark.parametrize(
    ("remove", "check", "window"),
    [
        (remove_repeated_words, check_words, 20),
        (remove_repeated_words, check_words, 1),
        (remove_repeated_bytes, check_bytes, 50),
        (remove_repeated_bytes, check_bytes, 9),
    ],
)
def test_dedup_is_exact_with_small_task_sizes(strained, remove, check, window):
    texts = generate_texts_with_duplicates(seed=window) + EDGE_CASE_TEXTS
    rows = remove(documents(strained, texts), window, TINY_WORK_SIZES).collect()
    assert len(rows) == len(texts)
    check(rows, window)


@pytest.mark.parametrize(
    ("remove", "check", "window"),
    [
        (remove_repeated_words, check_words, 20),
        (remove_repeated_bytes, check_bytes, 50),
    ],
)
def test_finds_duplicates_at_end_of_long_texts(spark, remove, check, window):
    rng = random.Random(1)
    long_text = generate_text(rng, 70_000)
    texts = [
        (1, long_text),
        (2, f"{generate_text(rng, 40)} {long_text[-400:]}"),
        (3, long_text[100_000:]),
        (4, "ho " * 50_000),
    ]
    check(remove(documents(spark, texts)).collect(), window)


def test_preserves_line_breaks_in_remaining_text(spark):
    texts = [
        (1, "a b c"),
        (2, " x\ny a\tb  c z\n"),
        (3, "w\n\na b c\n"),
        (4, "a b c v"),
    ]
    deduped_rows = collect_sorted_rows(
        remove_repeated_words(documents(spark, texts), window=3), "doc_id", "kept_text"
    )
    assert deduped_rows == [(1, "a b c"), (2, " x\ny z\n"), (3, "w\n"), (4, "v")]


def test_job_digests_match_brute_force_on_sample_data(spark, small_dir):
    texts = collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )

    def generate_expected_rows(split, join, window, within_document):
        sequences = [(doc_id, split(text)) for doc_id, text in texts]
        duplicate_positions = brute_force.find_duplicate_positions(
            sequences, window, within_document
        )
        for (doc_id, units), removed in zip(sequences, duplicate_positions):
            digest = hashlib.sha256(
                join(unit for pos, unit in enumerate(units) if pos not in removed)
            ).hexdigest()
            yield doc_id, len(units), len(removed), digest, len(
                brute_force.spans(removed)
            )

    expected_word_rows = generate_expected_rows(
        lambda text: tuple(text.encode().split()), b" ".join, 20, True
    )
    word_rows = collect_sorted_rows(
        repeated_word_removal(spark, small_dir),
        "doc_id",
        "n_words",
        "n_removed",
        "kept_sha256",
    )
    assert word_rows == [row[:-1] for row in expected_word_rows]
    byte_rows = collect_sorted_rows(
        repeated_byte_removal(spark, small_dir),
        "doc_id",
        "n_bytes",
        "n_removed",
        "kept_sha256",
        "n_spans",
    )
    assert byte_rows == list(generate_expected_rows(str.encode, bytes, 50, False))
