"""Tests for filtering out short, repetitive and anomalous documents."""

import math
import random
import unicodedata
from collections import Counter

import pytest

from floorwright.llm.quality_rules import (
    QualityRules,
    drop_low_quality,
    judge_quality,
    build_language_profiles,
)
from floorwright.llm.queries import quality_verdicts, read_table
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_texts_with_duplicates,
)


def generate_clean_texts(seed, count=60):
    rng = random.Random(seed)
    return [
        (doc_id, generate_text(rng, rng.randint(25, 400))) for doc_id in range(count)
    ]


def character_class(character):
    category = unicodedata.category(character)
    classes = {
        "space": not brute_force.words(character),
        "letter": category in ("Ll", "Lo", "Lm") or category[0] == "M",
        "capital": category in ("Lu", "Lt"),
        "digit": category[0] == "N",
        "punctuation": character in ".,;:'\"()" or category in ("Pd", "Pi", "Pf"),
    }
    return next((name for name, matches in classes.items() if matches), "other")


def jensen_shannon_distance(observed, reference):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    p, q = (
        [counts[name] / counts.total() for name in observed | reference]
        for counts in (observed, reference)
    )
    return math.sqrt(
        entropy((a + b) / 2 for a, b in zip(p, q)) - (entropy(p) + entropy(q)) / 2
    )


def test_counts_and_base_rules_match_brute_force(strained):
    rng = random.Random(0)
    ngram = "a b c d e f g h"
    long_text = generate_text(rng, 80_000)
    synthetic_texts = [
        ngram,
        f"{ngram} {ngram}",
        f"{ngram[2:]} x {ngram}",
        "a " * 8,
        "a " * 9,
        "#a*\n \n \n#a*\n#a* \n<|>$%&",
    ]
    synthetic_texts += [" ".join(rng.choices("ab", k=40)) for _ in range(20)] + [
        f"{long_text} {long_text[:300]}"
    ]
    texts = [
        *generate_texts_with_duplicates(seed=1, count=20),
        *EDGE_CASE_TEXTS,
        *enumerate(synthetic_texts, 6000),
    ]
    rows = judge_quality(documents(strained, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == brute_force.compute_text_stats(row.text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept is False or not row.base_failed


def test_distances_match_brute_force(spark):
    texts = [*generate_clean_texts(1), (99, "Äb 12, c-d «e» #f\t日本 the " * 30)]
    rows = judge_quality(
        documents(spark, texts, lang=None), QualityRules(min_histogram_words=1)
    ).collect()
    corpus = [word for _, text in texts for word in brute_force.words(text)]
    short_word_counts = Counter(word for word in corpus if len(word) <= 4)
    common_words = sorted(
        short_word_counts, key=lambda word: (-short_word_counts[word], word.encode())
    )[:12]

    def build_histogram(words):
        return Counter(word if word in common_words else None for word in words)

    class_counts = Counter(
        character_class(character) for _, text in texts for character in text
    )
    for row in rows:
        class_distance = (
            jensen_shannon_distance(
                Counter(map(character_class, row.text)), class_counts
            )
            if len(row.text) >= 250
            else None
        )
        assert row.class_distance == pytest.approx(class_distance)
        assert row.word_distance == pytest.approx(
            jensen_shannon_distance(
                build_histogram(brute_force.words(row.text)), build_histogram(corpus)
            )
        )


def test_drops_language_outliers_and_keeps_prose(spark):
    rng = random.Random(2)
    uppercase_text, symbol_heavy_text = generate_text(rng, 100).upper(), generate_text(
        rng, 100
    ).replace(" ", "### ")
    keywords = " ".join(
        word for word in generate_text(rng, 200).split() if len(word) > 5
    )
    low_quality_texts = [
        uppercase_text,
        symbol_heavy_text,
        keywords,
        " ".join(map(str, range(100))),
    ]
    filtered_df = drop_low_quality(
        documents(spark, [*generate_clean_texts(3), *enumerate(low_quality_texts, 100)])
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == generate_clean_texts(3)


def test_each_language_uses_its_own_profile(spark):
    reversed_texts = [
        (doc_id + 100, text[::-1]) for doc_id, text in generate_clean_texts(4)
    ]
    profiles = build_language_profiles(
        documents(spark, generate_clean_texts(5), "xx").union(
            documents(spark, reversed_texts, "yy")
        )
    )
    texts = [(1, generate_text(random.Random(6), 300))]
    docs = (
        documents(spark, texts, "xx")
        .union(documents(spark, texts, "yy"))
        .union(documents(spark, texts, "zz"))
    )
    verdicts = collect_sorted_rows(
        judge_quality(docs, references=profiles), "lang", "kept"
    )
    assert verdicts == [("xx", True), ("yy", False), ("zz", True)]


def test_sample_verdicts_match_labels_without_python_udfs(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    labelled_df = verdicts.filter("n_words >= 20").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    assert "Python" not in verdicts._jdf.queryExecution().executedPlan().toString()
