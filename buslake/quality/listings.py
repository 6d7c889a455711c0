"""Maintenance reports for a lake with one file per poll, based on a `lake_objects` listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.functions import names
from buslake.operators.skew import join_with_aggregate

_PARTITION_COLUMNS = ("ano", "mes", "dia", "hora")
_POLL_DATE_PATTERN = r"_([0-9]{4})([0-9]{2})([0-9]{2})_[0-9]{4}\.parquet\z"


def select_data_files(objects_df: DataFrame) -> DataFrame:
    """Select non-hidden JSON and Parquet files and add `layer`, `dataset` and `name` columns."""
    segments = F.split("object_key", "/", 3)
    file_name = names.base_name(F.col("object_key"))
    return objects_df.filter(
        file_name.rlike(r"(?s)\A[^._].*\.(?:json|parquet)\z")
    ).withColumns(
        {"layer": F.get(segments, 0), "dataset": F.get(segments, 1), "name": file_name}
    )


def select_raw_documents(objects_df: DataFrame) -> DataFrame:
    """Select the raw layer's JSON files with their partition values and downstream Parquet names."""
    key = F.col("object_key")
    file_name = F.col("name")
    documents_df = select_data_files(objects_df).filter(
        (F.col("layer") == "raw") & file_name.endswith(".json")
    )
    return documents_df.select(
        key,
        "dataset",
        *[
            names.partition_from_path(key, column).alias(column)
            for column in _PARTITION_COLUMNS
        ],
        names.parquet_name(file_name, "json").alias("nome_arquivo"),
        "size_bytes",
    )


def build_inventory(objects_df: DataFrame) -> DataFrame:
    """Aggregate file counts and sizes by layer, dataset and the partition values in each path."""
    key = F.col("object_key")
    partition_values = [
        names.partition_from_path(key, name).alias(name) for name in _PARTITION_COLUMNS
    ]
    return (
        select_data_files(objects_df)
        .groupBy("layer", "dataset", *partition_values)
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def find_unprocessed_files(objects_df: DataFrame) -> DataFrame:
    """Find files missing from the next layer, matching on dataset and name regardless of partition."""
    stages = {"to_trusted": ("raw", "trusted"), "to_refined": ("trusted", "refined")}

    def min_in_layer(layer: str, column: str) -> Column:
        return F.min(F.when(F.col("layer") == layer, F.col(column)))

    stage_statuses = [
        F.struct(
            F.lit(stage).alias("stage"),
            min_in_layer(source, "object_key").alias("source_key"),
            min_in_layer(source, "modified_at").alias("waiting_since"),
            F.bool_or(F.col("layer") == target).alias("done"),
        )
        for stage, (source, target) in stages.items()
    ]
    return (
        select_data_files(objects_df)
        .groupBy(
            "dataset", names.parquet_name(F.col("name"), "json").alias("nome_arquivo")
        )
        .agg(F.array(stage_statuses).alias("steps"))
        .select("dataset", "nome_arquivo", F.inline("steps"))
        .filter(F.isnotnull("source_key") & ~F.col("done"))
        .select("stage", "dataset", "nome_arquivo", "source_key", "waiting_since")
    )


def build_repair_plan(objects_df: DataFrame) -> DataFrame:
    """Return the target key and action for each trusted or refined file in the wrong partition path.

    The date is parsed from the file name, since a malformed path may be missing the year. Among
    duplicates, only the latest is marked to move, and none is if the target key already exists.
    """
    date_parts = [
        F.regexp_extract("name", _POLL_DATE_PATTERN, group) for group in (1, 2, 3)
    ]
    target_key = F.format_string(
        "%s/%s/ano=%s/mes=%s/dia=%s/%s", "layer", "dataset", *date_parts, "name"
    )
    is_at_target = F.col("object_key") == F.col("target_key")
    files_df = (
        select_data_files(objects_df)
        .filter(
            F.col("layer").isin("trusted", "refined")
            & F.col("name").rlike(_POLL_DATE_PATTERN)
        )
        .withColumn("target_key", target_key)
    )
    sort_key = F.struct(~is_at_target, -F.unix_micros("modified_at"), "object_key")
    canonical_df = files_df.groupBy("target_key").agg(
        F.min(sort_key)["object_key"].alias("keeper")
    )
    action = F.when(F.col("object_key") == F.col("keeper"), "move").otherwise(
        "duplicate"
    )
    return join_with_aggregate(
        files_df.filter(~is_at_target), canonical_df, "target_key"
    ).select("object_key", "target_key", action.alias("action"))
