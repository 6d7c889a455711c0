"""Export the observed bus service as a static timetable feed in the GTFS layout."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.functions import clock, geo, text
from buslake.operators.arrivals import STOP_RADIUS_M, CATALOGUE_STOP
from buslake.operators.fixes import FIX_KEY, VEHICLE_LOCATION, filter_valid_fixes
from buslake.operators.proximity import join_within_radius
from buslake.operators.sequences import with_adjacent_rows, with_running_count
from buslake.operators.skew import join_with_aggregate
from buslake.operators.trips import get_trip_fixes
from buslake.session import materialize, side_by_side
from buslake.storage import files

_TIME_COLUMN = "horario_localizacao"

# Each entry is (referencing file, key column, referenced file).
_FOREIGN_KEYS = (
    ("stop_times", "trip_id", "trips"),
    ("stop_times", "stop_id", "stops"),
    ("trips", "route_id", "routes"),
    ("trips", "service_id", "calendar_dates"),
)


class ReferentialIntegrityError(RuntimeError):
    """A foreign key in the export does not match exactly one row in the referenced file."""


def _match_fixes_to_stops(positions: DataFrame, line_stops: DataFrame) -> DataFrame:
    """Match each trip's GPS fixes to the nearest stop in range, dropping unmatched fixes."""
    join_keys = [*FIX_KEY, "codigo_linha"]
    stops = line_stops.select(
        "codigo_linha", "codigo_parada", *CATALOGUE_STOP
    ).distinct()
    candidates = join_within_radius(
        filter_valid_fixes(positions),
        VEHICLE_LOCATION,
        stops,
        CATALOGUE_STOP,
        STOP_RADIUS_M,
        join_keys[-1:],
    )
    nearest = candidates.groupBy(join_keys).agg(
        F.min(F.struct("distance_m", "codigo_parada")).alias("stop")
    )
    return nearest.join(get_trip_fixes(positions), join_keys).select(
        F.concat_ws("-", "prefixo_veiculo", "trip_no").alias("trip_id"),
        F.col("codigo_linha").alias("route_id"),
        F.col("stop.codigo_parada").alias("stop_id"),
        _TIME_COLUMN,
    )


def get_observed_calls(positions: DataFrame, line_stops: DataFrame) -> DataFrame:
    """Return the stop calls of trips with at least two, merging consecutive fixes at a stop."""
    stop_fixes = materialize(_match_fixes_to_stops(positions, line_stops))
    with_neighbours = with_adjacent_rows(
        stop_fixes, ["trip_id"], _TIME_COLUMN, ["stop_id"]
    )
    is_new_stop = ~F.col("stop_id").eqNullSafe(F.col("previous.stop_id"))
    calls = (
        with_running_count(
            with_neighbours, ["trip_id"], _TIME_COLUMN, is_new_stop, "stop_sequence"
        )
        .groupBy("trip_id", "stop_sequence", "route_id", "stop_id")
        .agg(
            F.min(_TIME_COLUMN).alias("arrival"), F.max(_TIME_COLUMN).alias("departure")
        )
    )
    calls = materialize(calls)
    trips = calls.groupBy("trip_id").agg(
        clock.local_date(F.min("arrival")).alias("service_date"),
        F.count("*").alias("calls"),
    )
    return join_with_aggregate(
        calls, trips.filter("calls >= 2").drop("calls"), "trip_id"
    )


def _service_time(time_column: str) -> Column:
    """Format a timestamp as `HH:mm:ss` since service date noon minus 12h; hours may exceed 23."""
    noon = clock.wall_time_to_instant(
        F.concat(F.col("service_date").cast("string"), F.lit(" 12:00:00"))
    )
    seconds = (
        F.unix_seconds(time_column) - F.unix_seconds(noon) + clock.SECONDS_PER_DAY // 2
    )
    parts = F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60
    return F.format_string("%02d:%02d:%02d", *parts).alias(f"{time_column}_time")


def _build_feed_files(calls: DataFrame, line_stops: DataFrame) -> dict[str, DataFrame]:
    service_id = F.replace(F.col("service_date").cast("string"), F.lit("-")).alias(
        "service_id"
    )
    trips = calls.filter("stop_sequence = 1").select("route_id", service_id, "trip_id")
    routes, services = (
        trips.select(key).distinct() for key in ("route_id", "service_id")
    )
    coordinates = [F.min(F.struct(*CATALOGUE_STOP))[axis] for axis in CATALOGUE_STOP]
    stops = line_stops.groupBy("codigo_parada").agg(F.max("nome_parada"), *coordinates)
    stops = stops.toDF("stop_id", "stop_name", "stop_lat", "stop_lon")
    time_columns = _service_time("arrival"), _service_time("departure")
    # In GTFS, route type 3 is a bus, and exception type 1 adds a date to a service.
    return {
        "routes": routes.selectExpr(
            "*", "route_id AS route_short_name", "3 AS route_type"
        ),
        "stops": stops.join(calls.select("stop_id").distinct(), "stop_id", "left_semi"),
        "trips": trips,
        "calendar_dates": services.selectExpr(
            "*", "service_id AS date", "1 AS exception_type"
        ),
        "stop_times": calls.select(
            "trip_id", *time_columns, "stop_id", "stop_sequence"
        ),
    }


def check_referential_integrity(spark: SparkSession, export_dir: str) -> None:
    """Raise unless every referenced trip, stop, route and service is defined exactly once."""

    def check_foreign_key(source: str, key: str, target: str) -> None:
        source_df, target_df = (
            files.read_csv(spark, f"{export_dir}/{name}", [key])
            for name in (source, target)
        )
        unique_keys = target_df.groupBy(key).count().filter("count = 1")
        if (
            not source_df.select(key)
            .distinct()
            .join(unique_keys, key, "left_anti")
            .isEmpty()
        ):
            raise ReferentialIntegrityError(
                f"{source} has a {key} that is not in {target} exactly once"
            )

    side_by_side(
        spark,
        [partial(check_foreign_key, *foreign_key) for foreign_key in _FOREIGN_KEYS],
    )


def export_timetable(
    positions: DataFrame, line_stops: DataFrame, export_dir: str
) -> Mapping[str, int]:
    """Overwrite the feed's five CSV datasets, validate them, and return their row counts."""
    spark = positions.sparkSession
    valid_stops = line_stops.filter(
        F.isnotnull("codigo_parada") & geo.has_valid_coordinates(CATALOGUE_STOP)
    )
    feed = _build_feed_files(
        materialize(get_observed_calls(positions, valid_stops)), valid_stops
    )
    write_tasks = [
        partial(files.replace_csv, df, f"{export_dir}/{name}")
        for name, df in feed.items()
    ]
    row_counts = dict(zip(feed, side_by_side(spark, write_tasks)))
    check_referential_integrity(spark, export_dir)
    return row_counts


def read_calls(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export's stop calls, joined with each trip's route and service date."""

    def read_feed_file(name: str, *columns: str) -> DataFrame:
        return files.read_csv(spark, f"{export_dir}/{name}", columns).drop("row_no")

    time_columns = "arrival_time", "departure_time"
    return (
        read_feed_file("trips", "trip_id", "route_id", "service_id")
        .join(read_feed_file("calendar_dates", "service_id", "date"), "service_id")
        .join(
            read_feed_file(
                "stop_times", "trip_id", "stop_sequence", "stop_id", *time_columns
            ),
            "trip_id",
        )
        .select(
            "trip_id",
            F.col("stop_sequence").cast("int"),
            *(F.col(id_column).cast("bigint") for id_column in ("route_id", "stop_id")),
            text.compact_date(F.col("date")).alias("service_date"),
            *time_columns,
        )
    )
