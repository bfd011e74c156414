"""Contract tests for all operators and stages: empty tables, null columns and arbitrary column names."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from floorwright.llm.classifier import TrainingConfig, train_classifier
from floorwright.llm.fingerprints import with_fingerprints
from floorwright.llm.mixing import mix_sources
from floorwright.llm.near_duplicates import near_duplicate_groups
from floorwright.llm.quality_rules import judge_quality
from floorwright.llm.sentence_pieces import encode_documents, load_model
from floorwright.llm.sharding import assign_shards, plan_shards
from floorwright.llm.substring_dedup import remove_repeated_bytes, remove_repeated_words
from floorwright.llm.url_filter import judge_urls
from tests.compare import collect_sorted_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text

# Output and intermediate column names (some with different casing), plus names that need quoting.
CONFLICTING_COLUMNS = """
    row result kept KEPT_TEXT N_Words n_bytes n_tokens n_removed n_shingles component_id score predicted fingerprint
    token_ids round_trip shard epoch position verdict host words language classes hash found draw block budget before
    node root spans cut text_key start sketch docs dropped a.b `c
""".split()


def classify(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    return train_classifier(docs, labels, TrainingConfig(steps=20)).score_documents(
        docs
    )


def as_operator(stage):
    return lambda docs: stage(docs.sparkSession, docs, "")


OPERATORS = {
    "quality": judge_quality,
    "sharding": lambda docs: assign_shards(docs, plan_shards(docs, 500)),
    "urls": judge_urls,
    "words": remove_repeated_words,
    "mixing": mix_sources,
    "encoding": lambda docs: encode_documents(docs, load_model()),
    "classifier": classify,
    "near_duplicates": near_duplicate_groups,
    "bytes": remove_repeated_bytes,
    "fingerprints": with_fingerprints,
    **{f"stage_{name}": as_operator(stage) for name, stage in STAGES},
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_extra_columns_and_empty_input(spark, name):
    operator = OPERATORS[name]
    text = generate_text(random.Random(0), 60)
    rows = [
        (1, text, "xx", "web", 7),
        (2, text, None, None, None),
        (None, text[::-1], "xx", "web", 7),
        (None,) * 5,
    ]
    docs = (
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        .withColumn("url", F.concat(F.lit("x://"), "source"))
        .coalesce(1)
    )
    baseline_df = operator(docs)
    wide_df = operator(
        docs.select(
            "*", *(F.lit("theirs").alias(column) for column in CONFLICTING_COLUMNS)
        )
    )
    assert (
        collect_sorted_rows(wide_df, *baseline_df.columns)
        == collect_sorted_rows(baseline_df)
        != []
    )
    leading_columns = baseline_df.columns[:3]
    assert collect_sorted_rows(wide_df, *leading_columns) == [
        row[:3] for row in collect_sorted_rows(baseline_df)
    ]
    passthrough_df = wide_df.drop(*baseline_df.columns)
    if name != "near_duplicates":
        assert passthrough_df.columns == [
            column
            for column in CONFLICTING_COLUMNS
            if column.lower() not in baseline_df.columns
        ]
        assert set(passthrough_df.first()) == {"theirs"}

    empty_df = operator(docs.filter("doc_id < 0"))
    assert (empty_df.dtypes, empty_df.count()) == (baseline_df.dtypes, 0)
