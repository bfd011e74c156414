"""Strict JSON parsing and lossless serialization.

When reading values as strings, Spark's parser reformats numbers and can't distinguish the string ``"true"`` from the
boolean ``true``. Where that matters, the document is *tagged* first: every string, including keys, is prefixed with
``s``, and every number is quoted. The first character of a value read as a string then identifies its JSON type.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from floorwright.functions.arrays import bind

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_MEMBERS_SCHEMA = "map<string, string>"


def parse_object_array(text: Column, fields: str) -> Column:
    """Parse ``text`` into structs of ``fields``, or null unless it is exactly one JSON array of conforming objects.

    On its own, ``from_json`` accepts a single object, ignores trailing content and silently drops values of the wrong
    type. Parsing the text between two sentinel elements detects all three cases. The sentinels store the text's hash
    in the first field, which must be a string, so the input can't spoof them through JSON injection.
    """
    key = StructType.fromDDL(fields).names[0]
    schema = f"values array<array<struct<{fields}>>>, misfit string"
    options = {"columnNameOfCorruptRecord": "misfit"}

    def parse(raw: Column, digest: Column) -> Column:
        def unwrap(document: Column) -> Column:
            before, elements, after = (F.get(document["values"], i) for i in range(3))
            is_single_value = (
                (F.size(document["values"]) == 3)
                & (before[key] == digest)
                & (after[key] == digest)
            )
            return F.when(
                document["misfit"].isNull()
                & is_single_value
                & F.forall(elements, F.isnotnull),
                elements,
            )

        sentinel = F.concat(F.lit(f'[{{"{key}": "'), digest[0], F.lit('"}]'))
        wrapped = F.concat(
            F.lit('{"values": ['),
            sentinel,
            F.lit(","),
            raw,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )
        return bind(
            F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS | options), unwrap
        )

    return bind(
        text,
        lambda raw: bind(
            F.array(F.xxhash64(raw).cast("string")), lambda digest: parse(raw, digest)
        ),
    )


def parse_typed_object_array(text: Column, schema: StructType) -> Column:
    """Parse like `parse_object_array`, but on a type mismatch at any depth, set only that value to null.

    String fields accept unquoted numbers verbatim. If an object has duplicate keys, the last value is used.
    """
    return F.transform(
        parse_object_array(_tag_strings(text), _to_tagged_string_schema(schema)),
        lambda element: _cast_fields(element, schema),
    )


def parse_typed_object(text: Column, schema: StructType) -> Column:
    """Parse one valid JSON object using the casting rules of `parse_typed_object_array`."""
    return bind(_tag_strings(text), lambda tagged: _typed(tagged, schema))


def object_texts(text: Column) -> Column:
    """Return each element's JSON with numbers kept verbatim, or null unless ``text`` is exactly one array of objects."""
    elements = F.transform(
        F.from_json(_tag_strings(text), "array<string>", _STRICT_JSON_OPTIONS),
        _untag_strings,
    )
    return F.when(parse_object_array(text, "any string").isNotNull(), elements)


def member_names(document: Column) -> Column:
    """Return the sorted, distinct keys of a valid JSON object."""
    return F.sort_array(
        F.array_distinct(F.map_keys(F.from_json(document, _MEMBERS_SCHEMA)))
    )


def drop_members(document: Column, names: Sequence[str]) -> Column:
    """Remove the keys that exactly match ``names`` from a valid JSON object, leaving all other values unchanged."""

    def quote(value: Column) -> Column:
        return F.btrim(F.to_json(F.array(value)), F.lit("[]"))

    def serialize_member(member: Column) -> Column:
        value = member["value"]
        is_raw_json = value.rlike(r"\A[{\[tf]")
        return F.concat(
            quote(member["key"]),
            F.lit(":"),
            F.when(is_raw_json, value).otherwise(quote(value)),
        )

    members = F.map_entries(F.from_json(_tag_strings(document), _MEMBERS_SCHEMA))
    remaining = F.filter(
        members, lambda member: ~member["key"].isin([f"s{name}" for name in names])
    )
    return _untag_strings(
        F.concat(
            F.lit("{"),
            F.array_join(F.transform(remaining, serialize_member), ","),
            F.lit("}"),
        )
    )


def merge_objects(left: Column, right: Column) -> Column:
    """Concatenate the members of two JSON objects into one. Neither input may be padded with whitespace."""
    members = (
        F.nullif(F.regexp_extract(document, r"(?s)\A\{(.*)\}\z", 1), F.lit(""))
        for document in (left, right)
    )
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def set_member(document: Column, name: str, value: Column) -> Column:
    """Add or replace one member of a valid JSON object."""
    return merge_objects(
        drop_members(document, [name]), to_json_object(value.alias(name))
    )


def quote_values(text: Column, pattern: str) -> Column:
    """Quote each unquoted JSON value that matches ``pattern``."""
    return F.regexp_replace(
        text, rf"{_STRING_PATTERN}|({pattern})(?=\s*+[,\]}}])", '"$1$2"'
    )


def to_json_object(*fields: Column | str) -> Column:
    """Serialize ``fields`` as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _tag_strings(text: Column) -> Column:
    return quote_values(
        F.regexp_replace(text, _STRING_PATTERN, '"s$1"'), _NUMBER_PATTERN
    )


def _untag_strings(text: Column) -> Column:
    return F.regexp_replace(text, r'(")s((?:[^"\\]++|\\.)*+")|"([^"]*+)"', "$1$2$3")


def _to_tagged_string_schema(schema: StructType) -> str:
    return ", ".join(f"`s{name}` string" for name in schema.fieldNames())


def _cast_fields(tagged: Column, schema: StructType) -> Column:
    return F.struct(
        *(
            _typed(tagged[f"s{field.name}"], field.dataType).alias(field.name)
            for field in schema
        )
    )


def _typed(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = bind(
            F.from_json(value, _to_tagged_string_schema(data_type)),
            lambda tagged: _cast_fields(tagged, data_type),
        )
        return F.when(value.startswith("{"), fields)
    if isinstance(data_type, ArrayType):
        items = F.transform(
            F.from_json(value, "array<string>"),
            lambda item: _typed(item, data_type.elementType),
        )
        return F.when(value.startswith("["), items)
    if isinstance(data_type, StringType):
        return F.when(value.startswith("s"), F.substr(value, F.lit(2))).when(
            value.rlike(r"\A[-0-9]"), value
        )
    matches_type = (
        value.isin("true", "false")
        if isinstance(data_type, BooleanType)
        else value.rlike(r"\A-?[0-9]+\z")
    )
    return F.when(matches_type, value.try_cast(data_type))
