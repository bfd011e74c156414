"""A text classifier based on learned subword embeddings.

A text's words, word bigrams and character n-grams are hashed to rows of an embedding table. The mean embedding is fed
to a linear layer and a softmax, as in Joulin et al., "Bag of tricks for efficient text classification" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwright.llm.batches import (
    Texts,
    WordSequences,
    expand_ranges,
    hash_ngrams,
    hash_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix64,
)
from floorwright.llm.columns import pack_rows, unpack_rows, text_or_empty

# Character n-grams are extracted from a word's UTF-8 bytes, padded with a space on each side.
_NGRAM_LENGTHS = (2, 3, 4)

# Bias feature included once per text, so that the mean is defined even for an empty text.
_TEXT_BUCKET = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training a classifier.

    Attributes:
        max_examples: Maximum number of labelled rows to use. Rows are sampled deterministically by hash.
        max_bytes: Maximum total text size of the sampled rows. Texts are never truncated.
        buckets: Number of hash buckets (rows of the embedding table).
        dimensions: Embedding size (columns of the embedding table).
        steps: Number of single-example SGD steps, run over as many epochs as needed.
        learning_rate: Initial learning rate, which decays linearly to zero.
    """

    max_examples: int = 4000
    max_bytes: int = 16 << 20
    buckets: int = 1 << 18
    dimensions: int = 8
    steps: int = 20_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary classifier. ``embeddings`` has one row per bucket, and ``output`` has one column per label (0 and 1)."""

    embeddings: np.ndarray
    output: np.ndarray

    def score_documents(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

        The score is computed from the full text only, so identical texts get identical scores. Null text is treated
        as empty. Requires no shuffle.
        """
        # The output layer is linear, so it can be applied to each embedding before mean pooling instead of after.
        bucket_logits = docs.sparkSession.sparkContext.broadcast(
            (self.embeddings @ self.output).T.copy()
        )

        @F.arrow_udf("double")
        def score(column: pa.Array) -> pa.Array:
            logits = bucket_logits.value
            return Texts.of(column).map_portions(
                lambda texts: pa.array(
                    _softmax(_Features(texts, logits.shape[1]).means(logits))[1]
                )
            )

        scored_df = pack_rows(docs, score=score(F.col("text").cast("binary")))
        return unpack_rows(
            scored_df, "score", predicted=(F.col("score") >= 0.5).cast("int")
        )


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train a classifier on a bounded sample of ``labels``, which has ``doc_id`` and ``label`` columns.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Rows are deduplicated, and a document
    with both labels yields one example per label. If there are no examples, every text scores 0.5.
    """
    sample = _sample_examples(docs, labels, config)
    texts = Texts.of(sample["text"])
    targets = sample["label"].to_numpy()
    examples = [
        bag
        for chunk in texts.portions()
        for bag in _Features(texts[chunk], config.buckets).bags()
    ]
    rng = np.random.default_rng(config.seed)
    # Initialize embeddings to zero, so that features unseen in training contribute no signal.
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, 2)
    ).astype(np.float32)
    if not examples:
        return SubwordClassifier(embeddings, output_weights)

    epoch_orders = [
        rng.permutation(len(examples)) for _ in range(0, config.steps, len(examples))
    ]
    for step, example_index in enumerate(np.concatenate(epoch_orders)[: config.steps]):
        buckets, feature_weights = examples[example_index]
        feature_embeddings = embeddings.take(buckets, axis=0)
        hidden = feature_weights @ feature_embeddings
        error = _softmax(hidden @ output_weights)
        error[targets[example_index]] -= 1
        error *= config.learning_rate * (1 - step / config.steps)
        # Normalize the update, so that it moves the mean embedding equally far for long and short texts.
        embeddings[buckets] = feature_embeddings - np.outer(
            feature_weights / (feature_weights @ feature_weights),
            output_weights @ error,
        )
        output_weights -= np.outer(hidden / (1 + hidden @ hidden), error)
    return SubwordClassifier(embeddings, output_weights)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample training examples with ``text`` and ``label``, selecting by size and hash to avoid shuffling the text."""
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    texts_df = docs.select(
        "doc_id", text_or_empty().alias("text"), sample_hash.alias("draw")
    )
    sizes_df = texts_df.select(
        "doc_id", "draw", F.octet_length("text").alias("n_bytes")
    )
    valid_labels_df = (
        labels.filter(F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
    )
    eligible_df = (
        sizes_df.filter(F.col("n_bytes") <= config.max_bytes)
        .distinct()
        .join(valid_labels_df, "doc_id")
    )
    candidates = (
        eligible_df.orderBy("draw", "label").limit(config.max_examples).toArrow()
    )
    selected = candidates.filter(
        np.cumsum(candidates["n_bytes"].to_numpy()) <= config.max_bytes
    ).select(["draw", "label"])
    examples_df = texts_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(selected)), "draw"
    )
    return (
        examples_df.distinct()
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )


class _Features:
    """Hashed features for a batch of texts. Word and character n-gram buckets are computed once per distinct word."""

    def __init__(self, texts: Texts, buckets: int):
        words = WordSequences(texts)
        encoded_words = words.encoded()
        self._offsets = words.offsets
        self._words = encoded_words.indices.to_numpy()
        self._text_of_word = offsets_to_parent_indices(words.offsets)
        vocab_hashes = hash_strings(encoded_words.dictionary)

        def to_buckets(hashes: np.ndarray) -> np.ndarray:
            return ((mix64(hashes) >> 32) * np.uint64(buckets) >> 32).astype(np.int32)

        # Pair each text's first word with a zero sentinel, so that every word ends exactly one bigram.
        word_hashes = vocab_hashes[self._words]
        previous_hashes = np.roll(word_hashes, 1)
        previous_hashes[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
        self._pair_buckets = to_buckets(
            mix64(previous_hashes) - mix64(word_hashes) + np.uint64(1)
        )

        vocab = Texts.of(encoded_words.dictionary)
        padded = np.insert(
            vocab.data, np.repeat(vocab.offsets, 2)[1:-1], ord(" ")
        ).astype(np.uint64)
        byte_to_word = offsets_to_parent_indices(
            vocab.offsets + 2 * np.arange(len(vocab) + 1)
        )
        word_indices = [np.arange(len(vocab))]
        feature_hashes = [vocab_hashes]
        for length in _NGRAM_LENGTHS:
            starts = np.flatnonzero(
                byte_to_word[: 1 - length] == byte_to_word[length - 1 :]
            )
            word_indices.append(byte_to_word[starts])
            feature_hashes.append(hash_ngrams(padded, length)[starts])
        self._subword_owners = np.concatenate(word_indices)
        self._subword_buckets = to_buckets(np.concatenate(feature_hashes))

    def means(self, tables: np.ndarray) -> np.ndarray:
        """Average each row of ``tables`` (one value per bucket) over each text's features."""

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(self._text_of_word, values, len(self._offsets) - 1)

        def sum_features(table: np.ndarray) -> np.ndarray:
            word_sums = np.bincount(self._subword_owners, table[self._subword_buckets])
            return table[_TEXT_BUCKET] + sum_by_text(
                word_sums[self._words] + table[self._pair_buckets]
            )

        return np.stack(list(map(sum_features, tables))) / (
            1 + sum_by_text(np.bincount(self._subword_owners)[self._words] + 1)
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        buckets_by_word = self._subword_buckets[np.argsort(self._subword_owners)]
        subword_offsets = lengths_to_offsets(np.bincount(self._subword_owners))
        for start, end in zip(self._offsets, self._offsets[1:]):
            word_indices = self._words[start:end]
            subword_buckets = buckets_by_word[
                expand_ranges(
                    subword_offsets[word_indices], subword_offsets[word_indices + 1]
                )
            ]
            features = np.concatenate(
                (subword_buckets, self._pair_buckets[start:end], [_TEXT_BUCKET])
            )
            buckets, counts = np.unique(features, return_counts=True)
            yield buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
