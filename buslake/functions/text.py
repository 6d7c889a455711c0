"""Strict string parsers. Each returns null unless the input exactly matches its expected format."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_match(text: Column, pattern: str) -> Column:
    """Check that the entire string matches `pattern`; unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional minus sign as an integer that fits in `data_type`."""
    return F.when(full_match(text, "-?[0-9]+"), text.try_cast(data_type))


def code(text: Column) -> Column:
    """Parse a line code, stop code or fleet number as a bigint."""
    return integer(text, "bigint")


def passenger_count(text: Column) -> Column:
    """Parse a 32-bit integer, allowing the `.0` suffix that spreadsheet exports add."""
    integer_part = F.substring_index(text, ".", 1)
    return F.when(full_match(text, r"-?[0-9]+(?:\.0)?"), integer_part.try_cast("int"))


def number(text: Column) -> Column:
    """Parse a floating-point number."""
    return text.try_cast("double")


def price(text: Column) -> Column:
    """Parse a plain decimal number with no exponent or thousands separators."""
    is_decimal = full_match(text, r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)")
    return F.when(is_decimal, text.try_cast("decimal(12,6)"))


def flag(text: Column, yes: str = "True", no: str = "False") -> Column:
    """Parse a boolean by exact match against the `yes` and `no` literals."""
    return F.when(text == yes, True).when(text == no, False)


def _is_clock_time(text: Column) -> Column:
    return full_match(text, "(?:[01][0-9]|2[0-3]):[0-5][0-9]")


def clock_time(text: Column) -> Column:
    """Convert `HH:mm` (00:00 to 23:59) to the `HH:mm:ss` format that SQL time columns expect."""
    return F.when(_is_clock_time(text), F.concat(text, F.lit(":00")))


def time_of_day(text: Column) -> Column:
    """Convert `HH:mm` like `clock_time`, but also pass a valid `HH:mm:ss` through unchanged."""
    has_seconds = _is_clock_time(text.substr(1, 5)) & full_match(
        text, ".{5}:[0-5][0-9]"
    )
    return F.when(has_seconds, text).otherwise(clock_time(text))


def parse_clock_minutes(text: Column) -> Column:
    """Parse `HH:mm` (00:00 to 23:59) into minutes since midnight."""
    minutes = text.substr(1, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast("int")
    return F.when(_is_clock_time(text), minutes)


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    return F.when(year != "0000", F.concat_ws("-", year, month, day).try_cast("date"))


def service_date(text: Column) -> Column:
    """Parse a valid calendar date in `dd/MM/yyyy` format."""
    date = _try_make_date(text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(full_match(text, "[0-9]{2}/[0-9]{2}/[0-9]{4}"), date)


def compact_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyyMMdd` format."""
    date = _try_make_date(text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(full_match(text, "[0-9]{8}"), date)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, unescaping doubled quotes; null if malformed."""
    field_pattern = r'("(?:[^"]++|"")*+"|(?:[^",][^,]*+)?+),'
    terminated_line = F.concat(line, F.lit(","))

    def unquote(text: Column) -> Column:
        unescaped = F.replace(
            text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
        )
        return empty_to_null(F.when(text.startswith('"'), unescaped).otherwise(text))

    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(field_pattern), 1), unquote
    )
    return F.when(full_match(terminated_line, f"(?:{field_pattern})++"), fields)
