"""Per-file audits of raw position and prediction data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.functions import json_values
from buslake.operators import positions, predictions, screening
from buslake.operators.ranking import top_n_per_key

PREVIEW_ROWS = 3


def _count_per_file(df: DataFrame, vehicles: str, /, **conditions: Column) -> DataFrame:
    """Count rows matching each condition per file. Invalid files get `reason` and `record` instead."""
    counts_df = df.groupBy("file_name", "file_reason", "file_record").agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    outcome = F.coalesce(
        "file_reason", F.when(F.col(vehicles) > 0, "ok").otherwise("empty")
    )
    return counts_df.select(
        "file_name",
        outcome.alias("outcome"),
        *[
            F.when(F.isnull("file_reason"), F.col(name)).alias(name)
            for name in conditions
        ],
        F.col("file_reason").alias("reason"),
        F.col("file_record").alias("record"),
    )


def _rename_file_reject_columns(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumnsRenamed(
        {"reason": "file_reason", "record": "file_record"}
    )


def _is_first_exploded_row(level: str, *inner_levels: str) -> Column:
    """Return a condition that matches the first exploded row of each element at `level`."""
    is_first = F.isnotnull(f"{level}_index")
    for inner_level in inner_levels:
        is_first &= F.coalesce(f"{inner_level}_index", F.lit(0)) == 0
    return is_first


def audit_positions(files_df: DataFrame) -> DataFrame:
    """Return one row per position file with its validation outcome and line and vehicle counts."""
    validated_df = _rename_file_reject_columns(
        positions.validate_documents(files_df.select("file_name", "body"))
    )
    lines_df = positions.explode_lines(validated_df).withColumn(
        "miscounted", json_values.as_number(F.col("qv")) != F.size("vs")
    )
    return _count_per_file(
        positions.explode_vehicles(lines_df),
        "complete_vehicles",
        lines=_is_first_exploded_row("line", "vehicle"),
        complete_vehicles=_is_first_exploded_row("vehicle") & F.isnull("reason"),
        incomplete_vehicles=F.isnotnull("reason"),
        miscounted_lines=_is_first_exploded_row("line", "vehicle")
        & F.col("miscounted"),
    )


def find_skipped_vehicles(files_df: DataFrame) -> DataFrame:
    """Return the vehicles in valid position files that flattening skips, with 1-based indexes."""
    validated_df = _rename_file_reject_columns(
        positions.validate_documents(files_df.select("file_name", "body"))
    )
    skipped_df = screening.rejected(
        positions.explode_vehicles(positions.explode_lines(validated_df))
    )
    missing_keys = [
        F.when(F.col("vehicle")[key].isNull(), key) for key in positions.VEHICLE_KEYS
    ]
    return skipped_df.select(
        "file_name",
        (F.col("line_index") + 1).alias("line_no"),
        (F.col("vehicle_index") + 1).alias("vehicle_no"),
        "reason",
        F.when(F.isnotnull("vehicle"), F.concat_ws(",", *missing_keys)).alias(
            "missing_keys"
        ),
        "record",
    )


def _explode_predictions(files_df: DataFrame) -> DataFrame:
    validated_df = _rename_file_reject_columns(
        predictions.screen_documents(files_df.select("file_name", "body"))
    )
    return predictions.each_vehicle(
        predictions.explode_stops(predictions.explode_entries(validated_df))
    )


def audit_predictions(files_df: DataFrame) -> DataFrame:
    """Return one row per prediction file with its validation outcome and entry, stop and vehicle counts."""
    presence_checks = [
        json_values.is_given(F.col("vehicle")[key]) for key in predictions.VEHICLE_KEYS
    ]
    return _count_per_file(
        _explode_predictions(files_df),
        "vehicles",
        entries=_is_first_exploded_row("entry", "stop", "vehicle"),
        stops=_is_first_exploded_row("stop", "vehicle"),
        stops_without_vehicles=_is_first_exploded_row("stop")
        & ~_is_first_exploded_row("vehicle"),
        vehicles=_is_first_exploded_row("vehicle"),
        partial_vehicles=_is_first_exploded_row("vehicle") & ~F.least(*presence_checks),
    )


def preview_predictions(
    files_df: DataFrame, rows_per_file: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first predictions of each valid file in document order, without type validation."""
    preview_columns = {
        "codigo_linha": "codigo_linha",
        "codigo_parada": "cp",
        "prefixo_veiculo": "vehicle.p",
        "horario_chegada": "vehicle.t",
    }
    vehicles_df = _explode_predictions(files_df).filter(
        _is_first_exploded_row("vehicle")
    )
    order_by = ["entry_index", "stop_index", "vehicle_index"]
    return top_n_per_key(vehicles_df, ["file_name"], order_by, rows_per_file).select(
        "file_name",
        F.col("place").alias("row_no"),
        *[
            json_values.as_text(F.col(source)).alias(name)
            for name, source in preview_columns.items()
        ],
    )
