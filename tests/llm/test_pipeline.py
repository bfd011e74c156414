"""Tests for the pipeline stages, from raw documents to tokens."""

import random

from corpus_pipeline import STAGES, run
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, mutate_text, generate_text


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {doc_id: generate_text(rng, 200) for doc_id in range(60)}
    prefix = generate_text(rng, 80)
    suffix = generate_text(rng, 80)
    duplicate_passage = " ".join(clean_texts[3].split(" ")[20:80])
    dirty_texts = {
        100: generate_text(rng, 100).upper(),
        101: "too short",
        102: clean_texts[1],
        103: mutate_text(rng, clean_texts[2], 1),
        104: f"{prefix} {duplicate_passage} {suffix}",
        105: f"{clean_texts[4]} {clean_texts[5]}",
    }
    book_texts = {doc_id: generate_text(rng, 200) for doc_id in range(200, 210)}
    docs = documents(spark, [*clean_texts.items(), *dirty_texts.items()]).union(
        documents(spark, book_texts.items(), source="books")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    results = []
    for name, stage in STAGES:
        stage(spark, results[-1] if results else docs, str(tmp_path)).write.parquet(
            str(tmp_path / name)
        )
        results.append(spark.read.parquet(str(tmp_path / name)))
    filtered, doc_deduped, substring_deduped, mixed = (
        collect_sorted_rows(result, "doc_id", "text") for result in results[:-1]
    )

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert dict(filtered) == clean_texts | book_texts | {
        doc_id: dirty_texts[doc_id] for doc_id in (102, 103, 104, 105)
    }
    assert dict(doc_deduped) == clean_texts | book_texts | {
        doc_id: dirty_texts[doc_id] for doc_id in (104, 105)
    }
    assert dict(substring_deduped) == clean_texts | book_texts | {
        104: f"{prefix} {suffix}"
    }
    assert results[2].filter("n_chars != length(text)").isEmpty()
    assert set(mixed) < set(substring_deduped)
    assert all(mixed.count(row) >= 2 for row in book_texts.items())
    assert collect_sorted_rows(results[-1], "doc_id", "round_trip") == [
        (doc_id, True) for doc_id, _ in mixed
    ]
    assert collect_sorted_rows(run(spark, str(tmp_path))) == collect_sorted_rows(
        results[-1]
    )


def test_each_stage_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, (1, generate_text(random.Random(1), 100_000))],
        lang=None,
        source=None,
    )
    filtered, doc_deduped, substring_deduped, mixed, tokenized = (
        stage(spark, docs, "") for _, stage in STAGES
    )
    assert collect_sorted_rows(filtered, "doc_id") == [(1,)]
    assert (
        collect_sorted_rows(doc_deduped)
        == collect_sorted_rows(mixed)
        == collect_sorted_rows(docs)
    )
    assert (
        collect_sorted_rows(substring_deduped, "doc_id")
        == collect_sorted_rows(tokenized, "doc_id")
        == collect_sorted_rows(docs, "doc_id")
    )
    assert collect_sorted_rows(substring_deduped.exceptAll(docs), "doc_id") == [
        (9006,),
        (9006,),
        (9007,),
        (9007,),
    ]
    assert set(collect_sorted_rows(tokenized, "round_trip")) == {(True,)}
