"""Helpers for building and parsing route signs, file names and object keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from buslake.functions import clock, text

# Portuguese month names used in published ridership file names.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)


def route_sign(prefix: Column, suffix: Column) -> Column:
    """Build the catalogue route sign by joining both parts with a comma, skipping a missing part."""
    return F.concat_ws(",", text.empty_to_null(prefix), suffix.cast("string"))


def route_prefix(route_name: Column) -> Column:
    """Extract the route sign used in ridership files: the first six characters of the route name."""
    return F.substring(route_name, 1, 6)


def route_key(sign: Column) -> Column:
    """Normalize a route sign to upper-case ASCII letters and digits for joins across sources."""
    return text.empty_to_null(F.upper(F.regexp_replace(sign, "[^A-Za-z0-9]", "")))


def parquet_name(file_name: Column, *extensions: str) -> Column:
    """Return a raw file's name in downstream layers, replacing any of `extensions` with `.parquet`."""
    return F.regexp_replace(file_name, rf"\.(?:{'|'.join(extensions)})\z", ".parquet")


def poll_file_name(prefix: str, instant: Column | str) -> Column:
    """Build a poll's raw file name from `prefix` and its local timestamp."""
    return F.concat(F.lit(f"{prefix}_"), clock.minute_stamp(instant), F.lit(".json"))


def poll_instant(file_name: Column) -> Column:
    """Parse the instant from a name ending in `_yyyyMMdd_HHmm.<extension>`, or return null."""
    raw_timestamp = F.regexp_extract(file_name, r"_([0-9]{8}_[0-9]{4})\.[a-z]+\z", 1)
    formatted_timestamp = F.regexp_replace(
        raw_timestamp, "(....)(..)(..)_(..)(..)", "$1-$2-$3 $4:$5:00"
    )
    return clock.wall_time_to_instant(formatted_timestamp.try_cast("timestamp_ntz"))


def workbook_name(year: int, month: int) -> str:
    """Return the published file name of a monthly ridership workbook."""
    return f"Consolidado {month:02d}-{MONTH_NAMES[month - 1]}-{year:04d}.xls"


def workbook_url(base_url: str, folder: Column, file_name: Column) -> Column:
    """Build a workbook URL, percent-encoding only spaces to match the publisher's format."""
    return F.replace(
        F.concat_ws("/", F.lit(base_url), folder, file_name), F.lit(" "), F.lit("%20")
    )


def period_from_name(file_name: Column, *extensions: str) -> dict[str, Column]:
    """Extract `ano` and `mes` from `Consolidado MM-<Month>-yyyy.<extension>`; null if no match."""
    pattern = (
        rf"\AConsolidado ([0-9]{{2}})-[^-]+-([0-9]{{4}})\.(?:{'|'.join(extensions)})\z"
    )
    return {
        "ano": text.empty_to_null(F.regexp_extract(file_name, pattern, 2)),
        "mes": text.empty_to_null(F.regexp_extract(file_name, pattern, 1)),
    }


def base_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def decoded_path(uri: Column) -> Column:
    """Decode a percent-encoded path from Spark's file metadata, preserving plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def partition_from_path(path: Column, name: str) -> Column:
    """Extract the partition value from the first exact `name=digits` path segment, or return null."""
    return text.empty_to_null(
        F.regexp_extract(path, rf"(?:\A|/){name}=([0-9]+)(?:/|\z)", 1)
    )
