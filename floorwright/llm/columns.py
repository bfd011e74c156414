"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_STRUCT = "row"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(_normalize_whitespace(text), " "), "")


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return F.replace(_normalize_whitespace(text), F.lit(" "), F.lit(""))


def pack_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all columns of ``df`` in the `ROW_STRUCT` struct to avoid name collisions, and add ``working_cols``."""
    return df.select(
        F.struct("*").alias(ROW_STRUCT),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_rows(
    packed_df: DataFrame, *keep_cols: str, **computed_cols: Column
) -> DataFrame:
    """Reverse `pack_rows` and add ``keep_cols`` and ``computed_cols``, replacing original columns of the same name."""
    added_cols = {name: F.col(name) for name in keep_cols} | computed_cols
    passthrough_cols = [
        name
        for name in packed_df.schema[ROW_STRUCT].dataType.names
        if name.lower() not in added_cols
    ]
    return packed_df.select(
        *(F.col(ROW_STRUCT)[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in added_cols.items()),
    )


def unpack_with_fields(packed_df: DataFrame, result: Column) -> DataFrame:
    """Apply `unpack_rows`, adding each field of the ``result`` struct as a column."""
    expanded_df = packed_df.select(ROW_STRUCT, result.alias("result")).select(
        ROW_STRUCT, "result.*"
    )
    return unpack_rows(expanded_df, *expanded_df.columns[1:])


def apply_with_flattened_row(
    packed_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that uses generators, with `ROW_STRUCT` temporarily flattened into numbered columns.

    Spark 4.1 can lose column references when it prunes unused struct fields below a generator.
    """
    alias_to_field = {
        f"carried{index}": name
        for index, name in enumerate(packed_df.schema[ROW_STRUCT].dataType.names)
    }
    working_cols = packed_df.drop(ROW_STRUCT).columns
    result_df = transform(
        packed_df.select(f"{ROW_STRUCT}.*", *working_cols).toDF(
            *alias_to_field, *working_cols
        )
    )
    return result_df.withColumn(
        ROW_STRUCT,
        F.struct(*(F.col(alias).alias(name) for alias, name in alias_to_field.items())),
    )


def _normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace with spaces. Searching for one literal is twice as fast as regex-matching each word."""
    return F.regexp_replace(text, r"[\x09-\x0D]", " ")
