"""Tests for fingerprints: homomorphic hashes of a text's paragraphs."""

import random

import pytest
from pyspark.sql import functions as F

from floorwright.llm.fingerprints import (
    LANES,
    remove_paragraphs,
    fingerprint,
    add_paragraphs,
    estimate_cosine_similarity,
    to_hex,
    with_fingerprints,
)
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_texts_with_duplicates


def paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    many_ids = list(range(20_000))
    id_lists = [
        [1, 2],
        [2, 1],
        [1, 1, 2],
        [1, 2, 2],
        [1, 1],
        many_ids,
        random.Random(0).sample(many_ids, len(many_ids)),
        many_ids[:-1],
    ]
    texts = [
        *generate_texts_with_duplicates(seed=0),
        *EDGE_CASE_TEXTS,
        *enumerate(map(paragraphs, id_lists), 6000),
    ]
    rows = collect_sorted_rows(
        with_fingerprints(documents(spark, texts)).select(
            "text", to_hex(F.col("fingerprint"))
        )
    )
    pairs = {
        (tuple(sorted(filter(brute_force.words, (text or "").split("\n")))), digest)
        for text, digest in rows
    }
    assert len(rows) == len(texts)
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})
    assert dict(pairs)[()] == "0000" * LANES


def test_incremental_update_matches_recomputed_fingerprint(spark):
    rows = [
        ("a\nb\nb", "c\na", "b", "b\na\nc\na"),
        (None, "x", "x", ""),
        ("a", None, "", "a"),
    ]
    edits = spark.createDataFrame(
        rows, "before string, added string, removed string, after string"
    )
    updated = remove_paragraphs(
        add_paragraphs(fingerprint(F.col("before")), F.col("added")), F.col("removed")
    )
    assert (
        collect_sorted_rows(edits.select(updated == fingerprint(F.col("after"))))
        == [(True,)] * 3
    )


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    shifted = [
        (paragraphs(range(40)), paragraphs(range(shift, shift + 40)), 1 - shift / 40)
        for shift in range(41)
    ]
    pairs = spark.createDataFrame(
        [*shifted, (None, " \n", 1.0), ("", "a", 0.0)],
        "a string, b string, share double",
    )
    result = pairs.select(
        "share",
        estimate_cosine_similarity(fingerprint(F.col("a")), fingerprint(F.col("b"))),
    )
    for overlap, estimate in collect_sorted_rows(result):
        assert 0 <= estimate <= 1 and (estimate == 1) == (overlap == 1)
        assert estimate == pytest.approx(overlap, abs=0.15)
    assert "EvalPython" not in result._jdf.queryExecution().executedPlan().toString()
