"""Parse an account's ad units from the service's paginated JSON arrays, where order is implied by position.

A *listing* is all pages for one ``customer_id`` and ``stage``. It is *complete* if every call succeeded and returned
exactly one array of objects. Incomplete listings are rejected entirely, because a missing unit would shift all
subsequent units to the wrong floors.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorwright.functions.json_text import (
    member_names,
    object_texts,
    parse_typed_object,
    drop_members,
)
from floorwright.operators.rows import (
    repartition_for_compute,
    ensure_min_partitions,
    with_columns_evaluated_once,
)
from floorwright.operators.skew import salted_join
from floorwright.operators.sliced_window import SlicedWindow, group_total, sum_preceding
from floorwright.schemas import KNOWN_FIELDS, UNIT_DOCUMENT_SCHEMA
from floorwright.workspace import materialize

BEFORE, AFTER = "before", "after"

# Holds a unit's raw JSON from the service, since typed columns can't store unknown fields or mistyped values.
ORIGINAL_JSON_COL = "original_json"

_LISTING_KEY = ["customer_id", "stage"]


def is_success_status(status_code: Column) -> Column:
    """Return whether a call received a response with a non-error HTTP status."""
    return status_code.isNotNull() & ~status_code.between(400, 599)


def parse_unit_json(document: Column, *fields: str) -> Column:
    """Parse ``fields`` (default: all known fields) from a unit's JSON. Missing or mistyped fields are null."""
    selected_fields = [
        field
        for field in StructType.fromDDL(UNIT_DOCUMENT_SCHEMA)
        if field.name in (fields or KNOWN_FIELDS)
    ]
    return parse_typed_object(document, StructType(selected_fields))


@dataclass(frozen=True)
class Listings:
    """Parsed service listings and the DataFrames derived from them.

    Attributes:
        parsed: The materialized pages, each with its ``documents``, or its raw ``body`` if the call or parsing failed.
    """

    parsed: DataFrame

    @classmethod
    def of(cls, pages: DataFrame) -> "Listings":
        """Parse a scan with the ``service_listings`` schema. A malformed body never fails the job."""
        documents = F.when(
            is_success_status(F.col("status_code")), object_texts(F.col("body"))
        )
        parsed = with_columns_evaluated_once(
            ensure_min_partitions(pages), documents=documents
        )
        doc_count = F.array_size("documents").cast("bigint")
        return cls(
            materialize(
                parsed.withColumns(
                    {
                        "count": doc_count,
                        "body": F.when(doc_count.isNull(), F.col("body")),
                    }
                )
            )
        )

    def covering(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Filter ``df`` to the rows whose ``customer_id`` has a complete listing."""
        accounts = self._places.filter("is_complete").select("customer_id").distinct()
        return salted_join(df, accounts, ["customer_id"], "semi", spread_by=spread_by)

    def units(self) -> DataFrame:
        """Return documents that have an id, from complete listings, as ``ad_units`` rows with `ORIGINAL_JSON_COL`.

        Each row also has its ``stage``, its ``doc_pos`` in the listing, and the names of its ``extra_fields``.
        """
        return self._documents.dropna(subset="id")

    def rejects(self) -> DataFrame:
        """Return what `units` excludes, with a ``reason``: pages of incomplete listings and documents with no id."""
        reason = (
            F.when(F.col("status_code").isNull(), "NO_ANSWER")
            .when(~is_success_status(F.col("status_code")), "REFUSED")
            .when(F.col("count").isNull(), "MALFORMED")
            .otherwise("OTHER_PAGE_BAD")
        )
        incomplete = self.parsed.join(
            self._places.filter(~F.col("is_complete")), "page_id", "semi"
        )
        rejected_pages = incomplete.select(
            *_LISTING_KEY, "page_id", reason.alias("reason"), "status_code", "body"
        )
        docs_without_id = self._documents.filter(F.col("id").isNull()).withColumn(
            "reason", F.lit("NO_ID")
        )
        rejected_docs = docs_without_id.select(
            *_LISTING_KEY,
            "page_id",
            "doc_pos",
            "reason",
            F.col(ORIGINAL_JSON_COL).alias("body"),
        )
        return rejected_docs.unionByName(rejected_pages, allowMissingColumns=True)

    @cached_property
    def _places(self) -> DataFrame:
        """Each page's start offsets within its listing and its stage, and whether its listing is complete."""
        pages = self.parsed.select(*_LISTING_KEY, "page_id", "count")
        doc_count = F.col("count")
        listing_offsets = SlicedWindow(_LISTING_KEY, ["page_id"]).add(
            pages,
            first_doc=sum_preceding(doc_count),
            bad_pages=group_total(doc_count.isNull().cast("int")),
        )
        stage_offsets = SlicedWindow(["stage"], ["page_id"]).add(
            listing_offsets, first_unit=sum_preceding(doc_count)
        )
        return materialize(
            stage_offsets.withColumn("is_complete", F.col("bad_pages") == 0)
        )

    @cached_property
    def _documents(self) -> DataFrame:
        offsets = self._places.filter("is_complete").select(
            "page_id", "first_doc", "first_unit"
        )
        exploded = self.parsed.join(offsets, "page_id").select(
            "*", F.posexplode("documents").alias("at", ORIGINAL_JSON_COL)
        )
        positions = {
            f"{kind}_pos": F.col(f"first_{kind}") + F.col("at")
            for kind in ("doc", "unit")
        }
        indexed = exploded.withColumns(positions).select(
            *_LISTING_KEY, "page_id", *positions, ORIGINAL_JSON_COL
        )
        original_json = F.col(ORIGINAL_JSON_COL)
        extra_fields = F.col("extra_fields")
        typed_docs = with_columns_evaluated_once(
            repartition_for_compute(indexed, "unit_pos", scan=self.parsed),
            unit=parse_unit_json(original_json),
            extra_fields=F.array_except(
                member_names(original_json), F.lit(KNOWN_FIELDS)
            ),
        )
        extra_json = F.when(
            F.size(extra_fields) > 0, drop_members(original_json, KNOWN_FIELDS)
        )
        return materialize(
            typed_docs.select(
                *indexed.columns, "unit.*", extra_fields, extra_json.alias("extra_json")
            )
        )
