"""Quality filters for documents that are too short, too repetitive, or outliers for their language.

Only built-in Spark functions are used and each document is evaluated within its row, so its text is never shuffled.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorwright.functions.arrays import bind
from floorwright.llm.columns import (
    ROW_STRUCT,
    WORD_PATTERN,
    apply_with_flattened_row,
    pack_rows,
    unpack_rows,
    text_or_empty,
    remove_whitespace,
    split_words,
)
from floorwright.llm.stages import store

# The six character classes: whitespace, lowercase or caseless letters, capitals, digits, punctuation and other.
_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_CAPITALS_DIGITS_PUNCTUATION = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}",
)
_CLASS_COUNT = 6

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filters.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated 8-grams to pass the base rules.
        common_words: Number of most frequent short words per language that get their own histogram bin. All other
            words share one bin.
        max_common_length: Maximum length of a common word, in characters.
        max_class_distance: Maximum distance for the character class histogram. Both distance thresholds are widened
            to allow for the sampling noise expected at the text's length.
        max_word_distance: Maximum distance for the common word histogram.
        min_class_characters: Minimum character count for the character class check. Shorter texts are too noisy.
        min_histogram_words: Minimum word count for the common word check, for the same reason.
        min_reference_words: Minimum word count for a language to get a reference profile. Without one, only the base
            rules apply.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    common_words: int = 12
    max_common_length: int = 4
    max_class_distance: float = 0.28
    max_word_distance: float = 0.27
    min_class_characters: int = 250
    min_histogram_words: int = 30
    min_reference_words: int = 1000


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Compare each document's histograms with the profile for its ``lang`` using Jensen-Shannon distance (0 to 1).

    ``references`` is the output of `build_language_profiles`, computed from ``docs`` by default. Adds these columns:

    - ``n_words``, ``word_chars``, ``n_symbols`` (characters in ``#*$%&|<>``), ``n_dup_lines`` (lines that contain a
      word and duplicate an earlier line) and ``n_repeat_words`` (words in an 8-gram that repeats within the text);
    - ``base_failed``: whether the document is too short or too repetitive;
    - ``kept``: whether it passes the base rules and both distance checks;
    - ``class_distance`` and ``word_distance``: null if the text is below the minimum length or its language has no
      profile. A null distance passes the check.

    A null or empty text has no words and fails. A null ``lang`` is treated as a separate language. Duplicate rows each
    count towards the profiles and get the same result.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return unpack_rows(
        _apply_quality_rules(docs, rules, references),
        *count_cols,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass `judge_quality`, without adding columns."""
    return _apply_quality_rules(docs, rules).filter("kept").select(f"{ROW_STRUCT}.*")


def build_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``class_counts``, ``common_words`` and their ``word_counts`` for each ``lang``.

    The last element of ``word_counts`` counts all other words. Frequency ties are broken by byte order.
    """
    texts = docs.select("lang", text_or_empty().alias("text"))
    class_sums = F.array(*(F.sum(F.col("classes")[i]) for i in range(_CLASS_COUNT)))
    class_counts = (
        _with_char_class_counts(texts)
        .groupBy("lang")
        .agg(class_sums.alias("class_counts"))
    )

    words = texts.select("lang", F.explode(split_words(F.col("text"))).alias("word"))
    short_word = F.when(
        F.length("word") <= rules.max_common_length, F.col("word")
    ).alias("word")
    vocabulary = store(words.groupBy("lang", short_word).count())
    # Spark also applies the rank limit before the shuffle, so no task receives a language's entire vocabulary.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    ranked = (
        vocabulary.dropna(subset="word")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= rules.common_words)
    )
    common = ranked.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("common")
    )
    totals = vocabulary.groupBy("lang").agg(F.sum("count").alias("total"))

    stats = class_counts.unionByName(common, allowMissingColumns=True).unionByName(
        totals, allowMissingColumns=True
    )
    profiles = stats.groupBy("lang").agg(
        *(F.max(name).alias(name) for name in stats.columns[1:])
    )
    return profiles.filter(F.col("total") >= max(1, rules.min_reference_words)).select(
        "lang",
        "class_counts",
        F.col("common.word").alias("common_words"),
        _append_other_count(F.col("common.count"), F.col("total")).alias("word_counts"),
    )


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between histograms with the same bins. Neither may be all zeros."""

    def normalize(values: Column) -> Column:
        return bind(
            values,
            lambda bins: bind(
                _array_sum(bins), lambda total: F.transform(bins, lambda n: n / total)
            ),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        normalize(counts),
        normalize(other_counts),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return F.sqrt(
        F.abs(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, references: DataFrame | None = None
) -> DataFrame:
    if references is None:
        references = store(build_language_profiles(docs, rules))
    packed = pack_rows(docs, language=F.col("lang"), text=text_or_empty())
    joined = packed.join(
        references, F.col("language").eqNullSafe(F.col("lang")), "left"
    )
    return apply_with_flattened_row(joined, partial(_with_verdicts, rules=rules))


def _with_verdicts(known: DataFrame, rules: QualityRules) -> DataFrame:
    words = F.col("words")
    n_words = F.col("n_words")
    n_chars = F.col("n_chars")
    with_words = _with_columns_evaluated_once(
        _with_char_class_counts(known), words=split_words(F.col("text"))
    )
    # Compute these counts in a separate step so they use codegen. Inside a lambda they would be interpreted.
    other_counts = (
        F.array_size(F.array_remove(words, F.get("common_words", i)))
        for i in range(rules.common_words)
    )
    with_counts = _with_columns_evaluated_once(
        with_words, n_words=F.size(words).cast("long"), others=F.array(*other_counts)
    )
    common_word_counts = F.transform(
        F.array_compact("others"), lambda count: n_words - count
    )
    class_distance = jensen_shannon_distance(F.col("classes"), F.col("class_counts"))
    word_distance = jensen_shannon_distance(
        _append_other_count(common_word_counts, n_words), F.col("word_counts")
    )
    with_metrics = _with_columns_evaluated_once(
        with_counts,
        n_dup_lines=_count_duplicate_lines(F.col("text")).cast("long"),
        n_repeat_words=_count_repeated_words(words).cast("long"),
        class_distance=F.when(
            n_chars >= max(1, rules.min_class_characters), class_distance
        ),
        word_distance=F.when(
            n_words >= max(1, rules.min_histogram_words), word_distance
        ),
    )
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    class_failed = _exceeds_distance_limit(
        F.col("class_distance"), rules.max_class_distance, _CLASS_COUNT, n_chars
    )
    word_failed = _exceeds_distance_limit(
        F.col("word_distance"), rules.max_word_distance, rules.common_words + 1, n_words
    )
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | class_failed | word_failed),
        }
    )


def _exceeds_distance_limit(
    distance: Column, limit: float, n_bins: int, sample_size: Column
) -> Column:
    sampling_bias = F.try_divide(F.lit((n_bins - 1) / (8 * math.log(2))), sample_size)
    return (distance * distance > limit**2 + sampling_bias).eqNullSafe(True)


def _with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns through a generator so the optimizer can't inline their expressions downstream."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in exprs.items())))
        ),
    )


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _append_other_count(counts: Column, total: Column) -> Column:
    return bind(counts, lambda bins: F.concat(bins, F.array(total - _array_sum(bins))))


def _with_char_class_counts(texts: DataFrame) -> DataFrame:
    """Add ``n_chars``, ``word_chars``, ``n_symbols`` and the character class counts in ``classes``.

    Classes are stripped one after another, so little text is left to scan once the letters are removed.
    """
    df = texts.withColumn("rest0", remove_whitespace(F.col("text")))
    remainder_cols = ["text", "rest0"]
    for i, char_class in enumerate((_LETTERS, *_CAPITALS_DIGITS_PUNCTUATION), 1):
        df = df.withColumn(
            f"rest{i}", F.regexp_replace(remainder_cols[-1], f"[{char_class}]+", "")
        )
        remainder_cols.append(f"rest{i}")
    lengths = [F.length(name).cast("long") for name in remainder_cols]
    return _with_columns_evaluated_once(
        df,
        n_chars=lengths[0],
        word_chars=lengths[1],
        n_symbols=F.length(
            F.regexp_replace(remainder_cols[-1], f"[^{_SYMBOLS}]+", "")
        ).cast("long"),
        classes=F.array(
            *(before - after for before, after in zip(lengths, lengths[1:])),
            lengths[-1],
        ),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        lines_with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, compared by 64-bit hash. Most texts have no repeats and skip the sort."""

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        window_size = F.lit(_REPEAT_WINDOW)
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(start - F.get(starts, i - 1), window_size),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats,
            bind(bind(F.sort_array(windows), find_repeat_starts), count_covered),
        ).otherwise(0)

    return bind(_hash_windows(words), count_from_hashes)


def _hash_windows(words: Column) -> Column:
    """Hash each window by combining the hashes of the three trigrams that cover it."""

    def hash_with_offsets(offsets: tuple[int, ...], items: Column) -> Column:
        return F.transform(
            items,
            lambda item, i: F.xxhash64(
                item, *(F.get(items, i + offset) for offset in offsets)
            ),
        )

    trigram_hashes = bind(words, partial(hash_with_offsets, (1, 2)))
    n_windows = F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))
    return F.slice(
        bind(trigram_hashes, partial(hash_with_offsets, (3, _REPEAT_WINDOW - 3))),
        1,
        n_windows,
    )
