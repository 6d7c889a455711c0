"""Date and time helpers for the network's local time zone, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from buslake.functions import text

LOCAL_TIMEZONE = "America/Sao_Paulo"
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
MINUTES_PER_DAY = 1_440
POLL_INTERVAL_SECONDS = 120


def _local_seconds(instant: Column | str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(instant, LOCAL_TIMEZONE))


def _date_from_seconds(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def local_date(instant: Column | str) -> Column:
    """Return the local calendar date, accounting for historical daylight saving time."""
    return _date_from_seconds(_local_seconds(instant))


def local_minutes(instant: Column | str) -> Column:
    """Return the whole minutes since local midnight."""
    return (F.pmod(_local_seconds(instant), F.lit(SECONDS_PER_DAY)) / 60).cast("int")


def local_hour(instant: Column | str) -> Column:
    """Return the local hour, from 0 to 23."""
    return (local_minutes(instant) / 60).cast("int")


def wall_time(instant: Column | str, zone: str = LOCAL_TIMEZONE) -> Column:
    """Convert an instant to wall-clock time in `zone`, as a `timestamp_ntz`."""
    micros = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return F.timestamp_add(
        "MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def wall_time_to_instant(local_time: Column, zone: str = LOCAL_TIMEZONE) -> Column:
    """Convert a wall-clock time in `zone` to an instant; the inverse of `wall_time`."""
    return F.concat(local_time.cast("string"), F.lit(f" {zone}")).try_cast("timestamp")


def _zero_pad(number: Column, width: int = 2) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def partition_values(instant: Column | str) -> dict[str, Column]:
    """Return the zero-padded local year, month, day and hour used to partition the lake."""
    date = local_date(instant)
    return {
        "ano": _zero_pad(F.year(date), 4),
        "mes": _zero_pad(F.month(date)),
        "dia": _zero_pad(F.dayofmonth(date)),
        "hora": _zero_pad(local_hour(instant)),
    }


def minute_stamp(instant: Column | str) -> Column:
    """Format an instant as local `yyyyMMdd_HHmm`, the timestamp used in poll file names."""
    year, month, day, hour = partition_values(instant).values()
    return F.concat(
        year, month, day, F.lit("_"), hour, _zero_pad(local_minutes(instant) % 60)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def epoch_minute(instant: Column | str) -> Column:
    """Return the whole minutes since the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / 60)


def wait_minutes(captured_at: Column, arrival: Column) -> Column:
    """Return the minutes from a poll to a local `HH:mm` arrival time, wrapping around midnight.

    The result is null if the arrival cannot be parsed or is 12 or more hours ahead, which is
    treated as a time in the past.
    """
    wait = F.pmod(
        text.parse_clock_minutes(arrival) - local_minutes(captured_at),
        F.lit(MINUTES_PER_DAY),
    )
    return F.when(wait < MINUTES_PER_DAY // 2, wait)
