"""Strict JSON parsing: no trailing content, non-standard syntax or type coercion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachtally.functions.raw_times import parse_iso_timestamp

_WHITESPACE = " \t\r\n"


def parse_with_sentinel(text: Column) -> Column:
    """Parse `text` wrapped in a JSON array, with its own hash appended as a sentinel.

    Spark's parsers stop after the first value and ignore trailing content. The text cannot forge
    its own hash, so the sentinel is the second element only if the text is exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )


def is_valid_json_object(text: Column, parsed: Column) -> Column:
    """Check via its `parsed` variant that `text` is one valid JSON object with unique keys."""
    is_single_value = F.try_variant_get(parsed, "$[1]", "long") == F.xxhash64(text)
    is_object = F.ltrim(text, F.lit(_WHITESPACE)).startswith("{")
    return F.coalesce(is_single_value & is_object, F.lit(False))


def get_json_field(parsed: Column, name: str) -> Column:
    """Return a top-level field of the parsed object as a variant; null if it is missing."""
    return F.try_variant_get(parsed, f"$[0].{name}", "variant")


def as_text(member: Column) -> Column:
    """Extract an unescaped JSON string; null for any other value."""
    return F.when(F.schema_of_variant(member) == "STRING", member.try_cast("string"))


def as_integer(member: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits; null for other values such as `"7"` or `7.0`."""
    return F.when(F.schema_of_variant(member) == "BIGINT", member.try_cast("long"))


def as_wall_clock(member: Column) -> Column:
    """Parse a JSON timestamp string with `parse_iso_timestamp`; null for any other value."""
    return parse_iso_timestamp(member.try_cast("string"))
