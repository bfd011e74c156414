"""Tests for SentencePiece encoding and decoding."""

import os
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from floorwright.llm.piece_model import BYTE, NORMAL, PieceModel
from floorwright.llm.queries import document_tokens, read_table
from floorwright.llm.sentence_pieces import decode_tokens, encode_documents
from floorwright.llm.viterbi import Segmenter
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )


def make_unigram_model(scores):
    pieces = (*scores, *(f"<0x{byte:02X}>" for byte in range(256)))
    return PieceModel(
        pieces,
        (*scores.values(), *[0.0] * 256),
        (*[NORMAL] * len(scores), *[BYTE] * 256),
        False,
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, piece_model, library):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 9,
        "\n",
        "\r",
        ");",
        "=",
        "-",
        "a",
        "the",
        "ing",
        "É",
        "7",
        "語",
        "𓀀",
        "<s>",
        "<0x41>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)
    ]
    runs = [character * length for character in " -a" for length in range(1, 70)]
    texts = [
        *EDGE_CASE_TEXTS,
        *enumerate(
            [*random_texts, *runs, generate_text(rng, 80_000), "unbroken" * 20_000]
        ),
    ]
    encoded_df = encode_documents(documents(spark, texts), piece_model)
    rows = encoded_df.withColumn(
        "again", decode_tokens(F.col("token_ids"), piece_model)
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_ids = library.encode(row.text or "")
        assert (row.token_ids, row.n_tokens, row.again) == (
            expected_ids,
            len(expected_ids),
            row.text or "",
        )


def test_literal_whitespace_marker_round_trips(spark, piece_model):
    encoded_df = encode_documents(documents(spark, [(1, "▁a ▁ b▁")]), piece_model)
    assert (
        encoded_df.select(decode_tokens(F.col("token_ids"), piece_model)).first()[0]
        == "▁a ▁ b▁"
    )


def test_decode_skips_null_control_and_out_of_range_ids(spark, piece_model, library):
    id_lists = [None, [], [1, *library.encode("so it is"), None, -3, 32_000, 2]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    assert collect_sorted_rows(
        ids_df.select(decode_tokens(F.col("ids"), piece_model))
    ) == [("",), ("",), ("so it is",)]


def test_unigram_model_returns_most_probable_segmentation():
    rng = random.Random(1)
    scores = {
        piece: -rng.uniform(1, 6)
        for piece in ["a", "b", "ab", "ba", "aa", "aba", "bab", "abba"]
    }
    pieces = list(scores)

    def compute_best_score(word):
        candidate_scores = (
            scores[piece] + compute_best_score(word[len(piece) :])
            for piece in pieces
            if word.startswith(piece)
        )
        return max(candidate_scores) if word else 0

    words = sorted(
        "".join(letters)
        for length in range(1, 9)
        for letters in product("ab", repeat=length)
    )
    segmenter = Segmenter(make_unigram_model(scores))
    for word, ids in zip(words, segmenter.segment_sorted(words)):
        assert "".join(pieces[token_id] for token_id in ids) == word
        assert sum(scores[pieces[token_id]] for token_id in ids) == pytest.approx(
            compute_best_score(word)
        )
    assert list(segmenter.segment_sorted(["aéb"])) == [
        [0, len(pieces) + 0xC3, len(pieces) + 0xA9, 1]
    ]


def test_each_trie_node_is_visited_once(piece_model, monkeypatch):
    segmenter, visited = Segmenter(piece_model), []
    original_advance = segmenter._advance
    monkeypatch.setattr(
        segmenter,
        "_advance",
        lambda path, char: visited.append(char) or original_advance(path, char),
    )
    words = sorted(set(generate_text(random.Random(2), 500).split()))
    list(segmenter.segment_sorted(words))
    assert len(visited) == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="span two words"):
        make_unigram_model({"a▁b": -1.0})


def test_job_matches_sentencepiece_on_sample_data(spark, sample_dir, library):
    texts = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, library.encode(text), True) for doc_id, text in texts]
    assert (
        collect_sorted_rows(
            document_tokens(spark, sample_dir), "doc_id", "token_ids", "round_trip"
        )
        == expected
    )
