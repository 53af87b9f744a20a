"""Strict parsing of JSON files that may be empty, truncated or have trailing content."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, from_json, lit, size, transform, when

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` if it is exactly one complete JSON value of the schema's type, else return null.

    Plain ``from_json`` ignores anything after the first value and returns a struct of nulls for
    malformed input. Wrapping the text in an envelope detects both cases, because the trailing
    sentinel field is only parsed if everything before it is well-formed.
    """
    envelope = from_json(
        concat(lit('{"values":['), text, lit('],"closed":true}')),
        f"values array<{schema}>, closed boolean",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the result to a lambda variable via a one-element array so the text is parsed only once.
    return transform(
        array(envelope),
        lambda parsed: when(
            parsed["closed"] & (size(parsed["values"]) == 1), parsed["values"][0]
        ),
    )[0]


def parse_json_array(text: Column, element_schema: str) -> Column:
    """Parse a complete JSON array of objects, or return null. Non-object elements get null fields."""
    return transform(
        parse_json_strict(text, "array<string>"),
        lambda item: from_json(item, element_schema, _STRICT_JSON_OPTIONS),
    )
