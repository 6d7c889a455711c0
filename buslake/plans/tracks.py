"""Build one clean track per vehicle by deduplicating GPS fixes across polls of both feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buslake.functions import clock, geo
from buslake.functions.geo import Point
from buslake.operators import screening
from buslake.operators.fixes import FIX_KEY, MAX_SPEED_KMH, VEHICLE_LOCATION
from buslake.operators.sequences import with_adjacent_rows
from buslake.plans.snapshots import DAY_PARTITIONS, with_partition_columns
from buslake.plans.stages import StageReport, report_stage, quarantine_rejected
from buslake.session import materialize
from buslake.storage import files
from buslake.storage.lake import Lake

DATASET = "trajetos"

_FIX_TIME_COLUMN = "horario_localizacao"
_REPORT_COLUMNS = [*FIX_KEY, "codigo_linha", *VEHICLE_LOCATION, "captured_at"]
_TRACKS_SCHEMA = """
    prefixo_veiculo bigint, horario_localizacao timestamp, codigo_linha bigint,
    latitude_veiculo double, longitude_veiculo double, first_seen timestamp, feeds string"""


def validate_reports(positions: DataFrame, predictions: DataFrame) -> DataFrame:
    """Union both feeds and reject rows without a valid vehicle ID, timestamp or location."""
    reports = positions.select(
        *_REPORT_COLUMNS, "nome_arquivo", F.lit("positions").alias("feed")
    ).union(predictions.select(*_REPORT_COLUMNS, "nome_arquivo", F.lit("predictions")))
    reason = (
        F.when(F.isnull("prefixo_veiculo"), "no_vehicle")
        .when(F.isnull(_FIX_TIME_COLUMN), "no_time")
        .when(F.col(_FIX_TIME_COLUMN) > F.col("captured_at"), "future_fix")
        .when(
            ~F.coalesce(geo.has_valid_coordinates(VEHICLE_LOCATION), F.lit(False)),
            "not_located",
        )
    )
    return screening.reject(
        reports, reason, screening.to_json_record(*_REPORT_COLUMNS, "feed")
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the first report per vehicle and timestamp, adding `feeds` and a `reports` count."""
    line_code = F.col("codigo_linha")
    sort_key = F.struct(
        F.col("captured_at").alias("first_seen"),
        *VEHICLE_LOCATION,
        line_code.isNull(),
        line_code,
    )
    feeds = F.when(F.min("feed") == F.max("feed"), F.min("feed")).otherwise("both")
    fixes = reports.groupBy(FIX_KEY).agg(
        F.min(sort_key).alias("first"),
        feeds.alias("feeds"),
        F.count("*").alias("reports"),
    )
    first_report_columns = [
        f"first.{name}" for name in ("codigo_linha", *VEHICLE_LOCATION, "first_seen")
    ]
    return fixes.select(*FIX_KEY, *first_report_columns, "feeds", "reports")


def flag_position_jumps(fixes: DataFrame) -> DataFrame:
    """Reject fixes whose implied speed exceeds `MAX_SPEED_KMH` relative to both adjacent fixes."""

    def exceeds_max_speed(neighbour: str) -> Column:
        neighbour_location = Point(
            *(f"{neighbour}.{axis}" for axis in VEHICLE_LOCATION)
        )
        hours = (
            F.abs(
                clock.seconds_between(
                    f"{neighbour}.{_FIX_TIME_COLUMN}", _FIX_TIME_COLUMN
                )
            )
            / 3600
        )
        return (
            geo.distance_m(neighbour_location, VEHICLE_LOCATION) / 1000
            > MAX_SPEED_KMH * hours
        )

    with_neighbours = with_adjacent_rows(
        fixes, ["prefixo_veiculo"], _FIX_TIME_COLUMN, VEHICLE_LOCATION
    )
    reason = F.when(
        exceeds_max_speed("previous") & exceeds_max_speed("next"), "position_jump"
    )
    return screening.reject(
        with_neighbours, reason, screening.to_json_record(*FIX_KEY, *VEHICLE_LOCATION)
    )


def rebuild_tracks(
    positions: DataFrame, predictions: DataFrame, lake: Lake
) -> StageReport:
    """Overwrite the track table from both feeds' history, partitioned by the fix's local date."""
    reports = validate_reports(positions, predictions)
    read, invalid = quarantine_rejected(reports, lake.quarantine(DATASET, "reports"))
    flagged = flag_position_jumps(
        materialize(deduplicate_reports(screening.accepted(reports)))
    )
    fixes = materialize(flagged.drop("previous", "next"))
    fix_date = clock.local_date(_FIX_TIME_COLUMN).cast("string")
    _, jumps = quarantine_rejected(fixes, lake.quarantine(DATASET, "fixes"), fix_date)
    tracks = (
        with_partition_columns(screening.accepted(fixes), _FIX_TIME_COLUMN)
        .drop("hora", "reports")
        .hint("rebalance", *DAY_PARTITIONS)
    )
    written = files.overwrite_parquet(
        tracks, f"{lake.refined}/{DATASET}", DAY_PARTITIONS
    )
    duplicates = fixes.agg(F.sum(F.col("reports") - 1)).first()[0] or 0
    return report_stage(DATASET, "refined", read, written, invalid + jumps, duplicates)


def read_tracks(lake: Lake) -> DataFrame:
    """Read the track table from the refined layer."""
    return files.read_parquet(
        lake.spark, f"{lake.refined}/{DATASET}", StructType.fromDDL(_TRACKS_SCHEMA)
    )
