"""Split parsed percentile files into clean records and rejects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorwright.functions.json_text import to_json_object
from floorwright.functions.text import has_text
from floorwright.operators.records import (
    explode_records,
    explode_country_records,
    is_valid_snapshot,
    with_floor_prices,
)
from floorwright.rules import DEFAULT_RULES, FloorRules
from floorwright.schemas import COUNTRY_FIELD, PRICE_COLUMNS

DAY_COLUMN = "modified_day"


def drop_valid_bodies(parsed: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid files, since only rejects need the raw text."""
    return parsed.withColumn("body", F.when(~is_valid_snapshot(), F.col("body")))


def clean_records(parsed: DataFrame, rules: FloorRules = DEFAULT_RULES) -> DataFrame:
    """Return records that have a country, in capped CPM, with their file's owner and modification time and date."""
    records = explode_country_records(parsed, "customer_id", "app_id", "last_modified")
    return with_floor_prices(records, rules).withColumn(
        DAY_COLUMN, F.to_date("last_modified")
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Return the files and records (at ``row_pos``) that `clean_records` excludes, with a ``reason`` and ``body``."""
    rejected_files = parsed.filter(~is_valid_snapshot()).select(
        "obj_key", F.col("verdict").alias("reason"), "body"
    )
    rejected_records = (
        explode_records(parsed)
        .filter(F.col("country").isNull() | ~has_text("country"))
        .select(
            "obj_key",
            "row_pos",
            F.when(F.col("country").isNull(), "NO_COUNTRY")
            .otherwise("BLANK_COUNTRY")
            .alias("reason"),
            to_json_object(F.col("country").alias(COUNTRY_FIELD), *PRICE_COLUMNS).alias(
                "body"
            ),
        )
    )
    return rejected_records.unionByName(rejected_files, allowMissingColumns=True)
