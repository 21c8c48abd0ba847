"""Parsers for landing zone files, whose full contents are stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from galebook.functions.values import let
from galebook.schemas import TEXT, build_document_schema, build_schema

# Quotes inside a quoted CSV value are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"escape": '"'}

# Patterns for a CSV record (up to an unquoted line ending), a CSV field with its leading comma, and a
# JSON string. Possessive quantifiers avoid backtracking and stack overflows on long inputs.
CSV_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++'
CSV_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'
JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# Disable the non-standard JSON syntax that Spark accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# An object's top-level members as strings. Nested values are kept as unparsed JSON.
JSON_MEMBERS_TYPE = MapType(TEXT, TEXT)

# Maps a value's first character to its JSON type, once all strings have been prefixed with "s".
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def split_csv_records(body: Column) -> Column:
    """Split CSV text into an array of raw records, including the header and skipping empty lines."""
    return F.regexp_extract_all(body, F.lit(CSV_RECORD), 0)


def parse_csv_fields(record: Column, schema: StructType) -> Column:
    """Parse a CSV record by position. Empty and missing fields are null; extra fields are ignored."""
    return F.from_csv(record, schema.simpleString(), CSV_DIALECT)


def parse_csv_values(record: Column) -> Column:
    """Parse a CSV record with any number of fields into an array. Empty fields are null."""

    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'),
            F.when(field.startswith('"'), unescaped).otherwise(field),
        )

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD)),
        unquote_field,
    )


def parse_json_objects(objects_text: Column) -> Column:
    """Parse comma-separated, well-formed JSON objects into an array of maps. Return null for any other input.

    Spark's parser stops at the first complete value and ignores trailing content. To detect this, the
    text is wrapped in an array with a sentinel, which must be the last element parsed.
    """
    sentinel = F.xxhash64(objects_text).cast("string")
    array_json = F.concat(
        F.lit("["), objects_text, F.lit(',{"":"'), sentinel, F.lit('"}]')
    )

    def validate_and_strip_sentinel(objects: Column) -> Column:
        is_valid = (F.try_element_at(objects, F.lit(-1))[""] == sentinel) & F.forall(
            objects, lambda obj: obj.isNotNull()
        )
        return F.when(is_valid, F.slice(objects, 1, F.size(objects) - 1))

    return let(
        F.from_json(array_json, ArrayType(JSON_MEMBERS_TYPE), STRICT_JSON),
        validate_and_strip_sentinel,
    )


def is_json_object(body: Column) -> Column:
    """Check whether ``body`` is exactly one well-formed JSON object. Never returns null."""
    return F.array_size(parse_json_objects(body)).eqNullSafe(1)


def parse_json_records(body: Column, record_type: DataType) -> Column:
    """Parse ``result.records`` of a well-formed document as an array of ``record_type``. Non-objects become null.

    A single non-object element makes Spark return null for the whole array. Only then are elements parsed individually.
    """
    return _parse_objects_with_fallback(
        _parse_records(body, record_type), _parse_records(body, TEXT), body, record_type
    )


def count_json_records(body: Column) -> Column:
    """Return the length of ``result.records`` in a well-formed document, or null if there is no such array."""
    return F.array_size(_parse_records(body, TEXT))


def infer_json_member_types(body: Column) -> Column:
    """Return the ``field_name`` and ``json_type`` of every member of each object in ``result.records``."""
    type_by_prefix = F.create_map(
        *(F.lit(text) for entry in _JSON_TYPES.items() for text in entry)
    )

    def describe_member(member: Column) -> Column:
        json_type = F.coalesce(
            F.try_element_at(type_by_prefix, F.left(member["value"], F.lit(1))),
            F.lit("number"),
        )
        return F.struct(
            F.substr(member["key"], F.lit(2)).alias("field_name"),
            F.when(member["value"].isNull(), "null")
            .otherwise(json_type)
            .alias("json_type"),
        )

    records = _parse_objects_with_fallback(
        _parse_records_with_string_markers(body, JSON_MEMBERS_TYPE),
        _parse_records_with_string_markers(body, TEXT),
        body,
        JSON_MEMBERS_TYPE,
    )
    return F.transform(
        records, lambda members: F.transform(F.map_entries(members), describe_member)
    )


def _parse_records(body: Column, record_type: DataType) -> Column:
    return F.from_json(body, build_document_schema(record_type), STRICT_JSON)["result"][
        "records"
    ]


def _parse_records_with_string_markers(body: Column, record_type: DataType) -> Column:
    """Parse records with all keys and strings prefixed by ``s``, to distinguish strings from other values read as text."""
    document_schema = build_schema(
        {"sresult": build_schema({"srecords": ArrayType(record_type)})}
    )
    return F.from_json(
        F.regexp_replace(body, JSON_STRING, '"s$1"'), document_schema, STRICT_JSON
    )["sresult"]["srecords"]


def _parse_objects_with_fallback(
    parsed_records: Column, raw_records: Column, body: Column, record_type: DataType
) -> Column:
    def parse_if_object(text: Column, marked_text: Column) -> Column:
        return F.when(marked_text.startswith("{"), F.from_json(text, record_type))

    return F.coalesce(
        parsed_records,
        F.zip_with(
            raw_records, _parse_records_with_string_markers(body, TEXT), parse_if_object
        ),
    )
