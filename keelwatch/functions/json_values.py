"""Typed access to schemaless JSON through Spark's variant type.

Every accessor checks the JSON type first, so quoted numbers and booleans are never coerced to numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.functions.numeric import as_column

# Maps the first two letters of a variant's Spark type name (BIGINT, DECIMAL, DOUBLE, etc.) to its JSON type.
_KINDS = {
    "BI": "number",
    "DE": "number",
    "DO": "number",
    "ST": "string",
    "BO": "boolean",
    "AR": "array",
    "OB": "object",
}


def parse(json_col: Column | str, data_type: str = "variant") -> Column:
    """Parse a JSON string, returning null unless it is exactly one JSON value of type ``data_type``.

    Spark's parser ignores trailing content after the first value, so the string is parsed both as an object member and
    as an array element. Only trailing whitespace is valid in both contexts. Flat objects are parsed only once.
    """
    no_trailing = _is_flat_object(json_col) | _is_one_element(json_col)
    return F.try_variant_get(
        F.try_parse_json(F.when(no_trailing, _wrap_in_object(json_col))),
        "$.v",
        data_type,
    )


def is_single_value(json_col: Column | str) -> Column:
    """Check whether a string is exactly one JSON value, without building a variant."""
    return (
        _is_one_element(json_col)
        & F.isnotnull(F.json_object_keys(_wrap_in_object(json_col)))
    ).eqNullSafe(True)


def members(json_col: Column | str) -> Column:
    """Parse a JSON string into a map of its top-level fields, or null if it is not an object."""
    return parse(json_col, "map<string,variant>")


def is_json_type(value: Column, *json_types: str) -> Column:
    """Check whether a variant has one of the given JSON types."""
    return _type_prefix(value).isin(
        [prefix for prefix, name in _KINDS.items() if name in json_types]
    )


def kind(value: Column) -> Column:
    """Return the JSON type of a variant: number, string, boolean, array, object or null."""
    entries = (F.lit(part) for entry in _KINDS.items() for part in entry)
    return F.coalesce(
        F.try_element_at(F.create_map(*entries), _type_prefix(value)), F.lit("null")
    )


def number(value: Column) -> Column:
    """Return the variant as a double if it is a JSON number, otherwise null."""
    return F.when(is_json_type(value, "number"), value.try_cast("double"))


def text(value: Column) -> Column:
    """Return the decoded string if the variant is a JSON string, otherwise null."""
    return F.when(is_json_type(value, "string"), value.try_cast("string"))


def extract_string_fields(json_col: Column | str, *keys: str) -> Column:
    """Extract the given top-level string fields into a struct, parsing the JSON only once."""
    return F.transform(
        F.array(members(json_col)),
        lambda fields: F.struct(*(text(fields[key]).alias(key) for key in keys)),
    )[0]


def canonicalize_object(json_col: Column | str) -> Column:
    """Serialize a JSON object with sorted keys and no extra whitespace or escapes. Return null for other input."""
    return F.transform(
        F.array(parse(json_col)),
        lambda value: F.when(is_json_type(value, "object"), F.to_json(value)),
    )[0]


def _is_flat_object(json_col: Column | str) -> Column:
    """Check whether a string starts with ``{`` and its only ``}`` is the last byte, ruling out trailing content."""
    text = as_column(json_col)
    return text.startswith("{") & (
        F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1
    )


def _is_one_element(json_col: Column | str) -> Column:
    return (
        F.json_array_length(F.concat(F.lit("["), as_column(json_col), F.lit("]"))) == 1
    )


def _wrap_in_object(json_col: Column | str) -> Column:
    return F.concat(F.lit('{"v":'), as_column(json_col), F.lit("}"))


def _type_prefix(value: Column) -> Column:
    return F.substring(F.schema_of_variant(value), 1, 2)
