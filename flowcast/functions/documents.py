"""Strict parsing of JSON documents against a declared schema, inside the JVM.

Plain ``from_json`` is permissive: it coerces the number 319 to the string "319" and ignores anything after the first
object. This module first parses fields as variants, which preserve their JSON type, and casts them afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

_SENTINEL_FIELD = "_end_of_document"
_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_json_object(text: Column, fields: Iterable[str]) -> Column:
    """Return a struct of the top-level ``fields`` as variants, or null unless ``text`` is exactly one JSON object.

    For duplicate keys, the last value is used. The result is a single-row generator expression, which prevents Spark
    from inlining the parse into every filter on its fields.
    """
    # Parse the text as the first element of an array whose second element is a sentinel. The sentinel holds the text's
    # own hash, so the input cannot forge it; finding it at index 1 proves that the object has no trailing content.
    sentinel_hash = xxhash64(text)
    wrapped = concat(
        lit('{"items":['),
        text,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        sentinel_hash.cast("string"),
        lit("}]}"),
    )
    item_schema = ", ".join(f"`{name}` variant" for name in (*fields, _SENTINEL_FIELD))
    parsed = from_json(
        wrapped,
        f"items array<struct<{item_schema}>>, {_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(wrapper: Column) -> Column:
        document = get(wrapper["items"], 0)
        sentinel = get(wrapper["items"], 1)
        is_single_object = (
            cast_variant(sentinel[_SENTINEL_FIELD], "bigint") == sentinel_hash
        )
        return when(
            is_single_object,
            document.withField(
                _CORRUPT_RECORD_COLUMN, wrapper[_CORRUPT_RECORD_COLUMN].isNotNull()
            ),
        )

    return explode(transform(array(parsed), extract_single_object))


def has_expected_types(document: Column, expected_types: Mapping[str, str]) -> Column:
    """Return whether each field is missing, JSON null or of its expected type: ``string`` or ``bigint`` (64-bit)."""
    # A value that cannot be parsed as a variant, such as an object with duplicate keys, would otherwise look missing.
    is_valid = ~document[_CORRUPT_RECORD_COLUMN]
    for name, data_type in expected_types.items():
        is_valid &= document[name].isNull() | schema_of_variant(document[name]).isin(
            "VOID", data_type.upper()
        )
    return is_valid


def cast_variant(variant: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, returning null if the cast fails."""
    return try_variant_get(variant, "$", data_type)
