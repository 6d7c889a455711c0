"""Parse the static GTFS agency, calendar and fare files, which may contain unresolved merge conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.functions import text
from buslake.operators import screening
from buslake.operators.columns import with_columns_evaluated_once
from buslake.operators.screening import INTEGER, TEXT, Field, Rule

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_FLAG_RULE = Rule(lambda value: text.flag(value, "1", "0"), "not_flag")
_DATE_RULE = Rule(text.compact_date, "not_date")
_PRICE_RULE = Rule(text.price, "not_decimal")

# GTFS columns and their validation rules for each file, in column order.
FILE_SCHEMAS = {
    "agency.txt": dict.fromkeys(
        ("agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang"),
        TEXT,
    ),
    "calendar.txt": {
        "service_id": TEXT,
        **dict.fromkeys(WEEKDAYS, _FLAG_RULE),
        "start_date": _DATE_RULE,
        "end_date": _DATE_RULE,
    },
    "fare_attributes.txt": {
        "fare_id": TEXT,
        "price": _PRICE_RULE,
        "currency_type": TEXT,
        "payment_method": INTEGER,
        "transfers": INTEGER,
        "transfer_duration": INTEGER,
    },
}


def parse_records(lines: DataFrame, file_name: str) -> DataFrame:
    """Split a file's lines into CSV `fields`, skipping blank lines, conflict markers and headers."""
    line = F.col("line_text")
    content_lines = lines.filter(
        (F.col("file_name") == file_name)
        & (line != "")
        & ~line.rlike("^(<{7}|={7}|>{7})")
    )
    parsed = with_columns_evaluated_once(content_lines, fields=text.csv_fields(line))
    is_header = F.get("fields", 0).isin(
        [next(iter(schema)) for schema in FILE_SCHEMAS.values()]
    )
    return parsed.filter(~is_header.eqNullSafe(True))


def validate_file(lines: DataFrame, file_name: str) -> DataFrame:
    """Cast and validate a file's records, keeping both sides of any merge conflict."""
    schema = FILE_SCHEMAS[file_name]
    reason = F.when(F.isnull("fields"), "broken_quotes").when(
        F.size("fields") != len(schema), "wrong_field_count"
    )
    records = screening.reject(
        parse_records(lines, file_name), reason, F.col("line_text")
    )
    extracted = records.withColumns(
        {name: F.get("fields", index) for index, name in enumerate(schema)}
    )
    fields = [Field(name, name, rule) for name, rule in schema.items()]
    validated = screening.cast_and_validate(extracted, fields, F.col("line_text"))
    return validated.select("file_name", *schema, "reason", "record")


def get_valid_records(lines: DataFrame, file_name: str) -> DataFrame:
    """Return a file's distinct accepted records. Differing records with the same ID are all kept."""
    return screening.accepted(validate_file(lines, file_name)).distinct()
