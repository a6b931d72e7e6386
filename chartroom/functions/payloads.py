"""Strict validation and lossless extraction for JSON strings."""

from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    size,
    substr,
    to_json,
    transform,
    when,
)

# Spark accepts single quotes and NaN by default, but neither is valid JSON.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _parse_with_sentinel(
    text: Column, opening: str, closing: str, *fields: str
) -> Column:
    """Parse the text as the ``value`` of a wrapper object ending in an ``end_of_frame`` sentinel.

    The parser ignores trailing content after the first JSON value. The sentinel forces it to
    consume the whole text.
    """
    prefix = f'{{"value":{opening}'
    suffix = f'{closing},"end_of_frame":true}}'
    schema = ", ".join(["end_of_frame boolean", *fields])
    return from_json(
        concat(lit(prefix), text, lit(suffix)), schema, STRICT_JSON_OPTIONS
    )


def is_valid_json(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON value; false for null."""
    # Only a single JSON value parses both as an object member and as the contents of an array.
    as_member = _parse_with_sentinel(text, "", "")
    as_element = _parse_with_sentinel(text, "[", "]")
    return (
        as_member["end_of_frame"].isNotNull() & as_element["end_of_frame"].isNotNull()
    )


def parse_json_array(text: Column, path: str, element_type: str = "string") -> Column:
    """Extract the array at a dotted path in a single parse. Objects read as strings remain JSON.

    Return null if the text is not valid JSON, has no array at that path, or the elements do not
    match ``element_type``.
    """
    keys = path.split(".")
    schema = f"array<{element_type}>"
    for key in reversed(keys):
        schema = f"struct<{key}:{schema}>"

    def extract_array(wrapper: Column) -> Column:
        is_valid = (
            wrapper["end_of_frame"]
            & wrapper["unreadable"].isNull()
            & (size(wrapper["value"]) == 1)
        )
        return when(is_valid, reduce(getitem, keys, wrapper["value"][0]))

    parsed = _parse_with_sentinel(
        text, "[", "]", f"value array<{schema}>", "unreadable string"
    )
    # Bind the result to a lambda variable to avoid re-parsing the JSON on every reference.
    return transform(array(parsed), extract_array)[0]


def to_json_with_raw_field(record: Column, field_name: str, raw_json: Column) -> Column:
    """Serialize the non-empty struct ``record`` as a JSON line, adding a pre-serialized field."""
    members = substr(to_json(record), lit(2))
    return concat(lit(f'{{"{field_name}":'), raw_json, lit(","), members)
