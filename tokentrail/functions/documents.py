"""Strictly typed access to JSON documents.

`from_json` coerces numbers and objects to strings when the schema asks for a string. Variants
preserve each value's JSON type, so type mismatches can be detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    md5,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)


def parse_json_document(text: Column) -> Column:
    """Parse `text` as a variant; return null unless the entire string is a single JSON value."""
    # The parser ignores trailing content, so wrap the text in an array followed by a sentinel.
    # The sentinel is second only after exactly one value, and the text cannot forge its own digest.
    sentinel = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))

    def unwrap_if_valid(values: Column) -> Column:
        return when(
            try_variant_get(values, "$[1]", "string") == sentinel,
            get_variant_field(values, "$[0]"),
        )

    return transform(array(wrapped), unwrap_if_valid)[0]


def get_variant_field(document: Column, path: str) -> Column:
    return try_variant_get(document, path, "variant")


def get_string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def get_integer_digits(value: Column) -> Column:
    """Return a JSON integer as a string, or null for any other type."""
    # Integers beyond 64 bits are parsed as decimals of 19 or more digits.
    is_integer = schema_of_variant(value).rlike(
        r"\A(BIGINT|DECIMAL\((19|[23][0-9]),0\))\z"
    )
    return when(is_integer, value.cast("string"))
