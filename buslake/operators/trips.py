"""Sessionize vehicle GPS fixes into trips: continuous runs on one line and direction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslake.operators.fixes import FIX_KEY, MAX_GAP_S
from buslake.operators.sequences import with_previous

_SLICE_KEY = ["prefixo_veiculo", "slice"]


def with_trip_numbers(fixes: DataFrame) -> DataFrame:
    """Add `trip_no` (1-based, per vehicle) and `previous_fix_at` to deduplicated fixes.

    A new trip starts when the line changes or after a signal gap. Trip starts are counted within
    time slices, and a second, small window over the slices supplies each slice's starting offset
    and preceding fix.
    """
    time_col = "horario_localizacao"
    lagged = with_previous(
        fixes, ["prefixo_veiculo"], time_col, MAX_GAP_S, ["codigo_linha"]
    )
    is_trip_start = ~F.col("codigo_linha").eqNullSafe(F.col("previous_codigo_linha"))
    slice_window = Window.partitionBy(_SLICE_KEY).orderBy(time_col)
    counted = lagged.withColumns(
        {
            "starts": F.count_if(is_trip_start).over(slice_window),
            "fix_before": F.lag(time_col).over(slice_window),
        }
    )
    vehicle_window = Window.partitionBy("prefixo_veiculo").orderBy("slice")
    slice_offsets = (
        counted.groupBy(_SLICE_KEY)
        .agg(F.max("starts").alias("starts"), F.max(time_col).alias("last_fix"))
        .select(
            *_SLICE_KEY,
            (F.sum("starts").over(vehicle_window) - F.col("starts")).alias(
                "earlier_starts"
            ),
            F.lag("last_fix").over(vehicle_window).alias("earlier_fix"),
        )
    )
    return counted.join(slice_offsets, _SLICE_KEY).select(
        *fixes.columns,
        (F.col("earlier_starts") + F.col("starts")).cast("int").alias("trip_no"),
        F.coalesce("fix_before", "earlier_fix").alias("previous_fix_at"),
    )


def get_trip_fixes(positions: DataFrame) -> DataFrame:
    """Deduplicate in-service fixes by vehicle and time, keep the lowest line code, and number trips."""
    in_service = positions.dropna(subset=[*FIX_KEY, "codigo_linha"]).groupBy(FIX_KEY)
    return with_trip_numbers(
        in_service.agg(F.min("codigo_linha").alias("codigo_linha"))
    )
