"""Parsers for JSON values stored in variant columns.

Variants preserve distinctions that a typed `from_json` loses: a missing key is SQL null, a JSON
`null` is a value, and `"12"` differs from `12`. Feed validation depends on all three. Numbers and
booleans are parsed from their JSON text, which is stricter and faster than casting the variant.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from buslake.functions import text

_ISO_INSTANT_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"
)


def build_object_schema(keys: Iterable[str], **nested_types: str) -> str:
    """Build a struct schema string with `keys` as variant fields and `nested_types` as specified."""
    fields = {**dict.fromkeys(keys, "variant"), **nested_types}
    return f"struct<{', '.join(f'{key}: {data_type}' for key, data_type in fields.items())}>"


def is_given(value: Column) -> Column:
    """Check that the key is present and its value is not JSON `null`."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_object_array(elements: Column) -> Column:
    """Check that a value cast to an array of structs or maps was an array of JSON objects only."""
    return F.coalesce(F.forall(elements, F.isnotnull), F.lit(False))


def as_text(value: Column) -> Column:
    """Return strings unchanged, JSON `null` as SQL null, and any other value as its JSON text."""
    return value.try_cast("string")


def as_integer(value: Column, data_type: str = "int") -> Column:
    """Parse a quoted or unquoted integer that fits in `data_type`."""
    return F.regexp_extract(F.to_json(value), r'\A"?(-?[0-9]+)"?\z', 1).try_cast(
        data_type
    )


def as_code(value: Column) -> Column:
    """Parse a line code, stop code or fleet number as a bigint."""
    return as_integer(value, "bigint")


def as_number(value: Column) -> Column:
    """Parse a JSON number, returning null for quoted numbers and booleans."""
    return text.number(F.to_json(value))


def as_boolean(value: Column) -> Column:
    """Parse JSON `true` or `false`, returning null for strings and numbers."""
    return text.flag(F.to_json(value), "true", "false")


def as_clock_time(value: Column) -> Column:
    """Convert a valid `HH:mm` string to `HH:mm:ss`."""
    return text.clock_time(as_text(value))


def as_instant(value: Column) -> Column:
    """Parse an ISO-8601 timestamp, requiring an offset so the session time zone has no effect."""
    iso_string = F.regexp_extract(as_text(value), _ISO_INSTANT_PATTERN, 0)
    return F.regexp_replace(iso_string, r"\A.{16}(?!:)", "$0:00").try_cast("timestamp")


def as_cell(value: Column) -> Column:
    """Format a value as a raw CSV field: like `as_text`, but with booleans as True and False."""
    string_value = as_text(value)
    is_boolean = string_value.isin("true", "false") & (F.to_json(value) == string_value)
    return F.when(is_boolean, F.initcap(string_value)).otherwise(string_value)
