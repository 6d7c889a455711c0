"""Ingest the static GTFS feed into the raw and trusted layers."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.operators import gtfs, screening
from buslake.plans.stages import (
    StageReport,
    count_duplicates,
    report_stage,
    quarantine_rejected,
)
from buslake.session import cached, side_by_side
from buslake.storage import files
from buslake.storage.lake import Lake

DATASET = "gtfs"


def _typed_folder(lake: Lake, file_name: str) -> str:
    return f"{lake.trusted}/{DATASET}/{file_name.removesuffix('.txt')}"


def _write_trusted(lines: DataFrame, file_name: str, lake: Lake) -> StageReport:
    with cached(gtfs.validate_file(lines, file_name)) as validated_df:
        read_count, rejected_count = quarantine_rejected(
            validated_df, lake.quarantine(DATASET, file_name), "file_name"
        )
        valid_df = screening.accepted(validated_df)
        kept_count = files.overwrite_parquet(
            valid_df.distinct(), _typed_folder(lake, file_name)
        )
        return report_stage(
            f"{DATASET}/{file_name}",
            "trusted",
            read_count,
            kept_count,
            rejected_count,
            count_duplicates(valid_df),
        )


def ingest_feed(lines: DataFrame, lake: Lake) -> list[StageReport]:
    """Land the GTFS files as unmodified text and overwrite each file's trusted table."""
    supported_df = lines.filter(F.col("file_name").isin(*gtfs.FILE_SCHEMAS))
    sorted_df = supported_df.orderBy("file_name", "line_no").select(
        "line_text", "file_name"
    )
    landed_count = files.overwrite_partitions(
        sorted_df, f"{lake.raw}/{DATASET}", ["file_name"], "text"
    )
    write_tasks = [
        partial(_write_trusted, lines, file_name, lake)
        for file_name in gtfs.FILE_SCHEMAS
    ]
    return [
        report_stage(DATASET, "raw", supported_df.count(), landed_count),
        *side_by_side(lake.spark, write_tasks),
    ]


def read_feed(lake: Lake) -> DataFrame:
    """Union the trusted GTFS tables by column name, filling missing columns with null."""
    dfs = [
        lake.spark.read.parquet(_typed_folder(lake, name)) for name in gtfs.FILE_SCHEMAS
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
