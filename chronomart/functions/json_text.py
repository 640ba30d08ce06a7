"""Helpers for JSON stored in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(*fields: Column | str) -> Column:
    """Serialise the fields as a JSON object with one key per field, including null values."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def json_field(document: Column | str, key: str) -> Column:
    """Extract a top-level key's value as a string, or null for a missing key or a JSON null."""
    return F.get_json_object(document, f"$['{key}']")


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never returns null.

    ``from_json`` ignores anything after the first value and returns partial results for truncated
    input. The text is therefore wrapped in an outer object that ends with a checksum field, and is
    valid only if the parser reads one object and then the checksum, with no other key in between.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"body":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(wrapped, "body array<struct<>>, seal bigint", _STRICT_SYNTAX)
    is_fully_parsed = parsed.eqNullSafe(
        F.struct(F.array(F.struct()).alias("body"), checksum.alias("seal"))
    )
    # Only a closing bracket can escape the wrapper, so most rows skip the second parse.
    return is_fully_parsed & (
        ~text.contains("]") | (F.size(F.json_object_keys(wrapped)) == 2)
    )
