"""Tests for the subword embedding classifier."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from floorwright.llm.batches import Texts
from floorwright.llm.classifier import (
    TrainingConfig,
    _Features,
    _sample_examples,
    train_classifier,
)
from floorwright.llm.queries import quality_scores, read_table
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

LABELS_SCHEMA = "doc_id long, label int"
SHORT_TRAINING = TrainingConfig(steps=1500)


def test_junk_detection_generalizes_to_unseen_words(strained):
    rng = random.Random(0)
    texts = [
        (
            doc_id,
            (
                generate_text(rng, 60)
                if doc_id % 2
                else generate_text(rng, 60).replace("a", "@")
            ),
        )
        for doc_id in range(200)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(100)),
        (1, 1),
        (3, None),
        (None, 1),
        (777, 0),
        (5, 7),
    ]
    docs = documents(
        strained, [*texts, *EDGE_CASE_TEXTS, (201, generate_text(rng, 300_000))]
    )
    scored = (
        train_classifier(
            docs, strained.createDataFrame(labels, LABELS_SCHEMA), SHORT_TRAINING
        )
        .score_documents(docs)
        .collect()
    )
    assert len(scored) == docs.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert all(
        row.predicted == row.doc_id % 2
        for row in scored
        if row.doc_id in range(100, 202)
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {row.text or "" for row in scored}
    )


def test_scoring_and_training_use_same_features():
    features = _Features(
        Texts.of(pa.array([text for _, text in EDGE_CASE_TEXTS], pa.string())), 1000
    )
    embeddings = np.random.default_rng(0).normal(size=(2, 1000))
    expected = np.column_stack(
        [embeddings[:, buckets] @ weights for buckets, weights in features.bags()]
    )
    assert features.means(embeddings) == pytest.approx(expected, abs=1e-6)


def test_score_defaults_to_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scored_df = train_classifier(
        docs, spark.createDataFrame([], LABELS_SCHEMA)
    ).score_documents(docs)
    assert set(collect_sorted_rows(scored_df, "score", "predicted")) == {(0.5, 1)}


def test_sampling_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [(0, "x" * 5000), *((doc_id, f"{doc_id:010}") for doc_id in range(1, 300))],
    )
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    assert (
        _sample_examples(docs, labels, TrainingConfig(max_examples=50)).num_rows == 50
    )
    sample = _sample_examples(docs, labels, TrainingConfig(max_bytes=205))
    assert sample.num_rows == 20
    assert sample.equals(
        _sample_examples(
            docs.union(docs).repartition(5), labels, TrainingConfig(max_bytes=205)
        )
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_table(spark, sample_dir, "labels")
    scores = quality_scores(spark, sample_dir)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out in collect_sorted_rows(scores, "doc_id", "held_out")
    )
    confusion_matrix = Counter(
        collect_sorted_rows(
            scores.filter("held_out").join(labels, "doc_id"), "quality", "predicted"
        )
    )
    assert confusion_matrix[1, 0] <= 0.03 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] <= 0.1 * confusion_matrix[0, 0]

    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels.join(scores.filter("NOT held_out"), "doc_id", "semi").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_rows(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores)
