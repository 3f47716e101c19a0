"""Strict parsing of numeric fields in JSON payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, json_array_length, lit, to_json

from tallywatch.functions.conditions import null_as_false
from tallywatch.functions.numbers import finite_or_null

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object.

    ``from_json`` ignores content after the first value, so the text is parsed both as an array
    element and as an object member. No trailing content is valid in both contexts.
    """
    array_length = json_array_length(concat(lit("["), text, lit("]")))
    parsed_wrapper = from_json(
        concat(lit('{"member":'), text, lit("}")),
        "member struct<any:string>, damaged string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "damaged"},
    )
    return null_as_false(
        (array_length == 1)
        & parsed_wrapper["member"].isNotNull()
        & parsed_wrapper["damaged"].isNull()
    )


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named top-level fields into a struct of variants.

    If a key is duplicated, its last value is used.
    """
    return from_json(
        text,
        ", ".join(f"`{name}` variant" for name in field_names),
        _STRICT_JSON_OPTIONS,
    )


def parse_json_number(variant: Column) -> Column:
    """Convert a variant holding a finite JSON number to a double.

    Returns null for anything else, including quoted numbers and booleans.
    """
    return finite_or_null(to_json(variant).try_cast("double"))
