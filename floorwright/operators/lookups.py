"""Resolve a batch of point lookups, each with its own list of optional fields, in a single join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwright.operators.skew import salted_join
from floorwright.operators.units import deduplicate_units
from floorwright.schemas import ARRAY_SETTING_COLUMNS, OPTIONAL_EXPERIMENT_FIELDS

UNIT_FIELDS = ["ad_format", "package_name", "name", "disabled"]
EXPERIMENT_FIELDS = ["experiment_name", "disabled"]


def look_up_units(lookups: DataFrame, units: DataFrame) -> DataFrame:
    """Resolve each ``ad_unit`` lookup and add ``fields_param``, its field list formatted for the ad service."""
    field_names = F.array_compact("field_list")
    fields_param = F.when(
        F.array_size(field_names) > 0, F.array_join(field_names, ",")
    ).alias("fields_param")
    documents = deduplicate_units(
        units, *UNIT_FIELDS, *ARRAY_SETTING_COLUMNS
    ).withColumnRenamed("id", "ad_unit_id")
    return _resolve_lookups(lookups, "ad_unit", documents).select(
        "lookup_id",
        "ad_unit_id",
        "found",
        fields_param,
        *UNIT_FIELDS,
        *map(_field_if_requested, ARRAY_SETTING_COLUMNS)
    )


def look_up_experiments(lookups: DataFrame, experiments: DataFrame) -> DataFrame:
    """Resolve each ``experiment`` lookup."""
    return _resolve_lookups(lookups, "experiment", experiments).select(
        "lookup_id",
        "ad_unit_id",
        "found",
        *EXPERIMENT_FIELDS,
        *map(_field_if_requested, OPTIONAL_EXPERIMENT_FIELDS)
    )


def _resolve_lookups(
    lookups: DataFrame, doc_kind: str, documents: DataFrame
) -> DataFrame:
    filtered_lookups = lookups.filter(F.col("doc_kind") == doc_kind)
    flagged_docs = documents.withColumn("found", F.lit(True))
    return salted_join(
        filtered_lookups, flagged_docs, ["ad_unit_id"], "left", spread_by="lookup_id"
    ).fillna({"found": False})


def _field_if_requested(field: str) -> Column:
    return F.when(F.array_contains("field_list", field), F.col(field)).alias(field)
