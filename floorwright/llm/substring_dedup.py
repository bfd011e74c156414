"""Deduplicate substrings across documents, keeping only the first occurrence of each.

Both operators are exact and match windows against the original input, not the partially deduplicated text. See
`repeats` for how they scale.

Null text is treated as empty, and text shorter than the window is unchanged. Rows with a null ``doc_id`` have no
position in the corpus order, so they are neither deduplicated nor matched against. Rows with the same ``doc_id`` don't
count as earlier than one another, so each duplicate row gets the same result as it would on its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwright.llm.batches import ByteSequences, WordSequences
from floorwright.llm.columns import unpack_rows
from floorwright.llm.fm_index import FmIndex
from floorwright.llm.repeat_tasks import RepeatSearch, TaskSizeLimits
from floorwright.llm.repeats import find_repeats, remove_spans
from floorwright.llm.run_length_index import RunLengthIndex


def remove_repeated_words(
    docs: DataFrame, window: int = 20, sizes: TaskSizeLimits = TaskSizeLimits()
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs under a lower ``doc_id`` or earlier in the same document.

    Uses a word-level FM-index per shard, so matching ignores whitespace differences.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal half-open ranges of word indices) and ``kept_text``,
    which preserves the spacing and line breaks of the remaining words.
    """
    search = RepeatSearch(
        WordSequences, FmIndex, window, within_documents=True, sizes=sizes
    )
    deduplicated = remove_spans(
        docs, find_repeats(docs, search), search
    ).withColumnRenamed("n_units", "n_words")
    return unpack_rows(
        deduplicated,
        "n_words",
        "n_removed",
        "removed_spans",
        kept_text=F.col("kept").cast("string"),
    )


def remove_repeated_bytes(
    docs: DataFrame, window: int = 50, sizes: TaskSizeLimits = TaskSizeLimits()
) -> DataFrame:
    """Remove every span of ``window`` UTF-8 bytes that also occurs in a document with a lower ``doc_id``.

    Uses a byte-level run-length index per shard. Spans repeated only within a single document are kept.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges) and ``kept_bytes``, which is
    binary because a span boundary may fall inside a multi-byte character.
    """
    search = RepeatSearch(
        ByteSequences, RunLengthIndex, window, within_documents=False, sizes=sizes
    )
    deduplicated = remove_spans(
        docs, find_repeats(docs, search), search
    ).withColumnRenamed("n_units", "n_bytes")
    return unpack_rows(
        deduplicated, "n_bytes", "n_removed", "removed_spans", kept_bytes=F.col("kept")
    )
