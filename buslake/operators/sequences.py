"""Time-ordered window operations per key, without sorting a whole key in one task.

Each key's rows are partitioned into time slices. Rows near a slice boundary are replicated to the
adjacent slice as context, so a window over one slice covers the full lookback or lookahead range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from buslake.functions.clock import MICROS_PER_SECOND, seconds_between

# Slice width as a multiple N of the lookback interval, so about 1 in N rows is replicated.
_SLICE_LOOKBACK_MULTIPLE = 6
_HOUR_S = 3600


def _assign_time_slices(df: DataFrame, micros: Column, lookback_s: int) -> DataFrame:
    """Add `slice`, replicating rows to the next slice if they are within `lookback_s` of its start."""
    width = lookback_s * MICROS_PER_SECOND * _SLICE_LOOKBACK_MULTIPLE
    offset = F.pmod(micros, F.lit(width))
    context_flags = F.when(
        offset >= width - lookback_s * MICROS_PER_SECOND, F.lit([False, True])
    ).otherwise(F.lit([False]))
    slice_start = micros - offset + F.when(F.col("_is_context"), width).otherwise(0)
    return df.withColumn("_is_context", F.explode(context_flags)).withColumn(
        "slice", slice_start
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_s: int,
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add values from the key's previous row, if it is at most `lookback_s` seconds older.

    Adds `gap_s`, and `previous_<name>` for each column in `value_cols`; all are null if there is
    no such row. The result stays partitioned by the keys and the added `slice`.
    """
    window = Window.partitionBy(*keys, "slice").orderBy(time_col)
    gap = seconds_between(F.lag(time_col).over(window), time_col)
    lag_cols = {
        "gap_s": gap,
        **{f"previous_{name}": F.lag(name).over(window) for name in value_cols},
    }
    return (
        _assign_time_slices(df, F.unix_micros(time_col), lookback_s)
        .withColumns(lag_cols)
        .withColumns(
            {
                name: F.when(F.col("gap_s") <= lookback_s, F.col(name))
                for name in lag_cols
            }
        )
        .filter(~F.col("_is_context"))
        .drop("_is_context")
    )


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookahead_s: int,
) -> DataFrame:
    """Add `seconds_ahead`, the time from each row to its key's next event (a forward as-of join).

    Both sides must have the timestamp column `time_col`. An event at the same timestamp matches.
    The result is null if no event follows within `lookahead_s` seconds. Uses a union and a window,
    so row-event pairs are never generated.
    """
    event_times = events.select(*keys, time_col, F.col(time_col).alias("_event"))
    combined = df.unionByName(event_times, allowMissingColumns=True)
    desc_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(F.desc(time_col), F.isnull("_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seconds_ahead = F.col("seconds_ahead")
    return (
        _assign_time_slices(combined, -F.unix_micros(time_col), lookahead_s)
        .withColumn(
            "seconds_ahead",
            seconds_between(time_col, F.min("_event").over(desc_window)),
        )
        .filter(F.isnull("_event") & ~F.col("_is_context"))
        .select(
            *df.columns,
            F.when(seconds_ahead <= lookahead_s, seconds_ahead).alias("seconds_ahead"),
        )
    )


def _build_hourly_windows(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Return `df` with `_hour`, a window per key and hour, and a window per key ordered by hour."""
    return (
        df.withColumn("_hour", F.floor(F.unix_seconds(time_col) / _HOUR_S)),
        Window.partitionBy(*keys, "_hour").orderBy(time_col),
        Window.partitionBy(*keys).orderBy("_hour"),
    )


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add `previous` and `next` structs with the `time_col` and `value_cols` of the adjacent rows.

    There is no limit on the time gap. Timestamps must be unique within a key. Only the first and
    last row of each hour go through the key-wide window, which runs in a single task.
    """
    hourly, hour_window, key_window = _build_hourly_windows(df, keys, time_col)
    row = F.struct(time_col, *value_cols)
    boundaries = hourly.groupBy(*keys, "_hour").agg(
        F.lag(F.max(row)).over(key_window).alias("_before"),
        F.lead(F.min(row)).over(key_window).alias("_after"),
    )
    adjacent_cols = {
        "previous": F.lag(row).over(hour_window),
        "next": F.lead(row).over(hour_window),
    }
    with_adjacent = hourly.withColumns(adjacent_cols)
    return with_adjacent.join(boundaries, [*keys, "_hour"]).select(
        *df.columns,
        F.coalesce("previous", "_before").alias("previous"),
        F.coalesce("next", "_after").alias("next"),
    )


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    condition: Column,
    output_col: str,
) -> DataFrame:
    """Add an inclusive running count per key of rows matching `condition`, computed hour by hour."""
    hourly, hour_window, key_window = _build_hourly_windows(df, keys, time_col)
    counted = hourly.withColumn(output_col, F.count_if(condition).over(hour_window))
    hour_offsets = counted.groupBy(*keys, "_hour").agg(
        (F.sum(F.max(output_col)).over(key_window) - F.max(output_col)).alias(
            "_earlier"
        )
    )
    running_count = (F.col("_earlier") + F.col(output_col)).alias(output_col)
    return counted.join(hour_offsets, [*keys, "_hour"]).select(
        *df.columns, running_count
    )
