"""Strict JSON parsing with variants, which distinguish a null field from a missing one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.times import kickoff_time

MAX_NAME_LENGTH = 255


def json_member(value: Column, path: str) -> Column:
    """Return the variant at `path`: SQL null if it is missing, variant null if it is JSON null."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def json_text(value: Column) -> Column:
    """Serialize a variant to a JSON string."""
    return F.coalesce(F.to_json(value), F.lit("null"))


def to_json_array(elements: Column) -> Column:
    """Join serialized JSON values into a JSON array string."""
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))


def as_id(value: Column) -> Column:
    """Parse a quoted or unquoted number as a 64-bit integer, or null if it is not one."""
    # Go through a string, since a direct cast would turn both 1.5 and true into 1.
    text = value.try_cast("string")
    number = text.try_cast("decimal(38,19)")
    fallback = F.when(number == F.floor(number), number.try_cast("bigint"))
    return F.coalesce(text.try_cast("bigint"), fallback)


def as_number(value: Column) -> Column:
    """Parse a quoted or unquoted number as a 32-bit integer, or null if it is not one."""
    return as_id(value).try_cast("int")


def as_name(value: Column) -> Column:
    """Return the value if it is a string of at most `MAX_NAME_LENGTH` characters, else null."""
    text = value.try_cast("string")
    is_string = F.schema_of_variant(value) == "STRING"
    return F.when(is_string & (F.length(text) <= MAX_NAME_LENGTH), text)


def as_time(value: Column) -> Column:
    """Parse an ISO 8601 date-time as a wall-clock timestamp, or null if it is invalid."""
    return kickoff_time(value.try_cast("string"))
