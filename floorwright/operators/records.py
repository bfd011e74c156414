"""Parse, validate and clean percentile files.

A file is a JSON array of records, each with a country and the nine prices ``p10`` to ``p90`` in dollars per ad.
"""

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwright.functions.json_text import parse_object_array, quote_values
from floorwright.functions.object_keys import is_snapshot
from floorwright.functions.prices import apply_price_cap, to_cpm
from floorwright.functions.text import has_text
from floorwright.operators.rows import (
    ensure_min_partitions,
    with_columns_evaluated_once,
)
from floorwright.rules import DEFAULT_RULES, FloorRules
from floorwright.schemas import (
    COUNTRY_FIELD,
    PERCENTILE_RECORD_SCHEMA,
    PRICE_FIELDS_DDL,
    PRICE_COLUMNS,
)

VALID_VERDICT = "OK"

_FIELDS = [COUNTRY_FIELD, *PRICE_COLUMNS]
_STRING_FIELDS_SCHEMA = ", ".join(f"`{name}` string" for name in _FIELDS)
_RECORDS_SCHEMA = f"array<struct<country string, {PRICE_FIELDS_DDL}>>"
_PRICE_PATTERN = r"[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?+|NaN"


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse and validate each ``body``, adding the results as columns. Invalid input never fails the job.

    ``verdict`` is the first match among ``MALFORMED`` (not exactly one JSON array of objects), ``MISSING_FIELD``
    (a field is absent from every record; see ``missing_fields``), ``BAD_PRICE`` (a price is not a finite number,
    NaN or null) and ``OK``. ``record_count`` is the array length. ``records`` is null unless the verdict is ``OK``.
    """
    temp_columns, output_columns = _build_parse_columns()
    parsed = snapshots
    for name, expr in temp_columns.items():
        parsed = parsed.withColumn(name, expr)
    return with_columns_evaluated_once(parsed, **output_columns).drop(*temp_columns)


def parse_all_snapshots(objects: DataFrame) -> DataFrame:
    """Apply `parse_snapshots` to every percentile file in a scan of the object store."""
    return parse_snapshots(ensure_min_partitions(objects.filter(is_snapshot())))


def is_valid_snapshot() -> Column:
    """Return whether a parsed snapshot passed validation."""
    return F.col("verdict") == VALID_VERDICT


def is_usable() -> Column:
    """Return whether a parsed snapshot yields any floor: it is valid and has a record with a country and a price."""
    prices_sql = ", ".join(f"nanvl(record.{name}, NULL)" for name in PRICE_COLUMNS)
    priced_countries = F.expr(
        f"filter(records, record -> coalesce({prices_sql}) IS NOT NULL).country"
    )
    return is_valid_snapshot() & F.exists(priced_countries, has_text)


def step_count(record_col: str) -> Column:
    """Count the ladder steps that a record contributes: one per non-null price, or 0 if it has no country."""
    return F.when(
        has_text(f"{record_col}.country"),
        F.size(F.array_compact(F.array(*_prices(record_col)))),
    ).otherwise(0)


def explode_records(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode valid snapshots into one row per record: ``obj_key``, ``row_pos``, ``extra_cols``, country and prices."""
    records = parsed.select(
        "obj_key", *extra_cols, F.posexplode("records").alias("row_pos", "record")
    )
    return records.select(
        "obj_key", "row_pos", *extra_cols, "record.country", *_prices("record")
    )


def explode_country_records(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply `explode_records` and drop null or blank countries. Country case and whitespace are preserved."""
    return explode_records(parsed, *extra_cols).filter(has_text("country"))


def get_first_records(parsed: DataFrame) -> DataFrame:
    """Return the prices of the first record per snapshot and country."""
    first_prices = [F.min_by(name, "row_pos").alias(name) for name in PRICE_COLUMNS]
    return (
        explode_country_records(parsed).groupBy("obj_key", "country").agg(*first_prices)
    )


def get_min_medians(parsed: DataFrame) -> DataFrame:
    """Return the minimum positive median (``p50``) per snapshot and country."""
    positive_medians = explode_country_records(parsed).filter(F.col("p50") > 0)
    return positive_medians.groupBy("obj_key", "country").agg(F.min("p50").alias("p50"))


def with_floor_prices(
    records: DataFrame, rules: FloorRules = DEFAULT_RULES
) -> DataFrame:
    """Convert the prices in ``records`` to capped CPM."""
    return records.withColumns(
        {
            name: apply_price_cap(to_cpm(F.col(name)), rules.cap, rules.cap_setback)
            for name in PRICE_COLUMNS
        }
    )


@cache
def _build_parse_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the temporary columns, in dependency order, and the output columns.

    Cached because the expressions are slow to build and streaming jobs need them for every micro-batch.
    """
    body = F.col("body")
    typed_records = F.col("_typed")
    string_records = F.col("_texts")
    records = F.col("_records")
    missing_fields = F.col("_missing")
    verdict = F.col("_verdict")
    temp_columns = {
        "_typed": parse_object_array(body, PERCENTILE_RECORD_SCHEMA),
        # Parsing prices as strings takes three times as long, so only fall back to it when typed parsing fails.
        "_texts": F.when(
            typed_records.isNull(),
            parse_object_array(quote_values(body, "NaN"), _STRING_FIELDS_SCHEMA),
        ),
        "_records": F.coalesce(
            typed_records.cast(_RECORDS_SCHEMA),
            string_records.try_cast(_RECORDS_SCHEMA),
        ),
        "_missing": _has_missing_fields("_records", "body"),
        "_verdict": (
            F.when(records.isNull(), "MALFORMED")
            .when(missing_fields != "", "MISSING_FIELD")
            .when(
                _has_non_numeric_prices("_texts") | _has_infinite_prices("_records"),
                "BAD_PRICE",
            )
            .otherwise(VALID_VERDICT)
        ),
    }
    output_columns = {
        "verdict": verdict,
        "record_count": F.array_size(records).cast("bigint"),
        "missing_fields": F.when(verdict == "MISSING_FIELD", missing_fields),
        "records": F.when(verdict == VALID_VERDICT, records),
    }
    return temp_columns, output_columns


def _prices(record_col: str) -> list[Column]:
    return [
        F.expr(f"nanvl({record_col}.{name}, NULL) AS {name}") for name in PRICE_COLUMNS
    ]


def _all_prices(records_col: str) -> Column:
    return F.concat(*(f"{records_col}.{name}" for name in PRICE_COLUMNS))


def _has_non_numeric_prices(string_records_col: str) -> Column:
    """Return whether any price string is non-numeric.

    A cast alone would also accept ``1d`` or ``0x1p3``. A single regex match over all of a file's prices is fastest.
    """
    prices = F.array_prepend(_all_prices(string_records_col), "0")
    return F.array_join(prices, "").contains(",") | ~F.array_join(prices, ",").rlike(
        rf"\A0(?:,(?:{_PRICE_PATTERN}))*+\z"
    )


def _has_infinite_prices(records_col: str) -> Column:
    return F.arrays_overlap(_all_prices(records_col), F.lit([math.inf, -math.inf]))


def _has_missing_fields(records_col: str, body_col: str) -> Column:
    """Return the comma-separated names of fields absent from every record, or an empty string if there are none.

    A struct can't distinguish an absent field from a null one, so a file with no complete record is parsed again.
    """
    is_complete = " AND ".join(
        f"record.{name} IS NOT NULL" for name in ["country", *PRICE_COLUMNS]
    )
    present_fields = F.flatten(
        F.transform(F.from_json(body_col, "array<map<string, string>>"), F.map_keys)
    )
    missing_fields = F.array_join(F.array_except(F.lit(_FIELDS), present_fields), ",")
    return F.when(
        F.expr(f"exists({records_col}, record -> {is_complete})"), ""
    ).otherwise(missing_fields)
