"""Tests for sharding with extendible hashing."""

import random
from collections import Counter

import pytest

from floorwright.llm.queries import shard_assignments
from floorwright.llm.sharding import (
    ShardDirectory,
    assign_shards,
    plan_shards,
    write_shards,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

SHARD_SIZE_LIMIT = 2000


def generate_variable_length_texts(doc_ids):
    rng = random.Random(0)
    return [
        (doc_id, "é" * 100 if doc_id % 3 == 0 else "x" * rng.randrange(900))
        for doc_id in doc_ids
    ]


def test_shards_respect_size_limit_without_unnecessary_splits(strained):
    texts = [*generate_variable_length_texts(range(600)), *EDGE_CASE_TEXTS]
    docs = documents(strained, texts)
    directory = plan_shards(docs, SHARD_SIZE_LIMIT)
    rows = assign_shards(docs, directory).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard[1:]] += len((row.text or "").encode())
    assert len(rows) == len(texts)
    assert all(
        (row.shard_depth, row.shard_bytes)
        == (len(row.shard) - 1, shard_sizes[row.shard[1:]])
        for row in rows
    )
    assert sum(2.0 ** -len(shard.bits) for shard in directory.shards) == 1
    for shard in directory.shards:
        assert shard.n_bytes == shard_sizes[shard.bits] <= SHARD_SIZE_LIMIT
        assert (
            sum(
                size
                for bits, size in shard_sizes.items()
                if bits.startswith(shard.bits[:-1])
            )
            > SHARD_SIZE_LIMIT
        )


def test_corpus_growth_moves_documents_only_to_child_shards(spark):
    initial_df, expanded_df = (
        documents(spark, generate_variable_length_texts(range(count)))
        for count in (200, 230)
    )
    directory = plan_shards(initial_df, SHARD_SIZE_LIMIT)
    new_directory = plan_shards(expanded_df, SHARD_SIZE_LIMIT, directory)
    old_shards, new_shards = (
        dict(collect_sorted_rows(assign_shards(initial_df, plan), "doc_id", "shard"))
        for plan in (directory, new_directory)
    )
    assert all(
        new_shards[doc_id].startswith(shard) for doc_id, shard in old_shards.items()
    )
    assert (
        sum(new_shards[doc_id] == shard for doc_id, shard in old_shards.items()) > 120
    )
    assert new_directory == plan_shards(expanded_df, SHARD_SIZE_LIMIT)


def test_only_unsplittable_shards_exceed_size_limit(spark):
    docs = documents(
        spark,
        [
            *generate_variable_length_texts(range(40)),
            (50, "y" * 2_000_000),
            *[(51, "z" * 900)] * 5,
        ],
    )
    oversized_df = assign_shards(docs, plan_shards(docs, SHARD_SIZE_LIMIT)).filter(
        f"shard_bytes > {SHARD_SIZE_LIMIT}"
    )
    assert collect_sorted_rows(oversized_df, "doc_id", "shard_bytes") == [
        (50, 2_000_000),
        *[(51, 4500)] * 5,
    ]


def test_shard_at_size_limit_is_not_split(spark):
    assert len(plan_shards(documents(spark, [(1, "ab"), (2, "cd")]), 4).shards) == 1
    assert plan_shards(documents(spark, []), 4) == ShardDirectory()


def test_rejects_plan_with_too_many_shards(spark):
    with pytest.raises(ValueError, match="allow larger ones"):
        plan_shards(
            documents(spark, [(doc_id, "x" * 100_000) for doc_id in range(30)]), 1
        )


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    docs = documents(spark, generate_variable_length_texts(range(30)))
    directory = plan_shards(docs, SHARD_SIZE_LIMIT)
    write_shards(docs, directory, str(tmp_path / "shards"))
    partition_dirs = sorted(
        path.parent.name for path in tmp_path.glob("shards/*/*.parquet")
    )
    assert partition_dirs == [
        f"shard=s{shard.bits}" for shard in directory.shards if shard.n_bytes
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *docs.columns
    ) == collect_sorted_rows(docs)


def test_all_sample_documents_are_assigned_to_shards(spark, sample_dir):
    assignments = shard_assignments(spark, sample_dir, max_bytes=100_000)
    shard_stats = assignments.groupBy("shard").agg({"n_bytes": "sum", "*": "count"})
    sizes, counts = zip(*collect_sorted_rows(shard_stats, "sum(n_bytes)", "count(1)"))
    assert max(sizes) <= 100_000
    assert sum(counts) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
