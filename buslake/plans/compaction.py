"""Compact a feed's small files, one per poll, into a few large files per day.

Day partitions are written to a staging folder and their row counts are validated before any is
swapped in. Old files move to the table's `_compaction` folder, where a retention policy can delete
them.
"""

import math
import posixpath
from collections.abc import Sequence
from datetime import date
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from buslake.plans.snapshots import DAY_PARTITIONS, Feed
from buslake.session import materialize
from buslake.storage import files
from buslake.storage.batches import AppendTable, CommitLog
from buslake.storage.lake import Lake

ROWS_PER_FILE = 4_000_000

# Small jobs reduce the target file size, down to this minimum, to avoid leaving cores idle.
_LEAST_ROWS_PER_FILE = 250_000


class CompactionError(RuntimeError):
    """Raised when the compacted partitions' row counts do not match the input."""


def _iso_day() -> Column:
    return F.concat_ws("-", *DAY_PARTITIONS)


def _arranged(rows: DataFrame, days: list[Row], rows_per_file: int) -> DataFrame:
    """Repartition to one partition per output file, capping each day's files at its poll count."""
    spark = rows.sparkSession
    rows_per_core = (
        sum(day.rows for day in days) / spark.sparkContext.defaultParallelism
    )
    target_rows = min(rows_per_file, max(rows_per_core, _LEAST_ROWS_PER_FILE))
    file_counts = [min(day.polls, math.ceil(day.rows / target_rows)) for day in days]
    file_plan = pd.DataFrame(
        [(day.day, day.last_batch) for day in days], columns=["day", "batch_no"]
    )
    file_plan["files"] = file_counts
    file_plan["first_file"] = file_plan["files"].cumsum() - file_plan["files"]
    schema = "day string, batch_no bigint, files int, first_file int"
    file_plan_df = F.broadcast(spark.createDataFrame(file_plan, schema))
    partition_id = F.col("first_file") + F.pmod(F.hash(*rows.columns), "files")
    return (
        rows.drop("batch_no")
        .join(file_plan_df, _iso_day() == file_plan_df["day"])
        .repartitionById(max(sum(file_counts), 1), partition_id)
        .select(rows.columns)
        .sortWithinPartitions(*DAY_PARTITIONS, "batch_no", "captured_at")
    )


def _summarize_days(written: DataFrame) -> DataFrame:
    file_stats_df = written.groupBy(
        *DAY_PARTITIONS, "nome_arquivo", "_metadata.file_name"
    ).agg(
        F.count("*").alias("rows"),
        F.min("captured_at").alias("first_poll"),
        F.max("captured_at").alias("last_poll"),
    )
    return file_stats_df.groupBy(*DAY_PARTITIONS).agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("nome_arquivo").alias("source_files"),
        F.min("first_poll").alias("first_poll"),
        F.max("last_poll").alias("last_poll"),
        F.count_distinct("file_name").alias("output_files"),
    )


def _parse_batch_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _run_folder(table: AppendTable, run: int, subfolder: str) -> str:
    return f"{table.folder}/_compaction/runs/{run}/{subfolder}"


def _swap_day_partitions(table: AppendTable, run: int) -> None:
    """Replace each day's source batches with the compacted output, preserving later batches."""
    spark = table.spark
    staging_path = _run_folder(table, run, "new")
    for compacted_batch in files.glob_paths(
        spark, staging_path, "*=*/*=*/*=*/batch_no=*"
    ):
        day_partition = posixpath.dirname(compacted_batch)
        live_path = f"{table.folder}/{day_partition}"
        archive_path = _run_folder(table, run, f"old/{day_partition}")
        if not files.exists(spark, archive_path):
            files.move(spark, live_path, archive_path)
        for batch in files.glob_paths(spark, archive_path, "batch_no=*"):
            if _parse_batch_number(batch) > _parse_batch_number(compacted_batch):
                files.move(spark, f"{archive_path}/{batch}", f"{live_path}/{batch}")
        files.move(
            spark,
            f"{staging_path}/{compacted_batch}",
            f"{table.folder}/{compacted_batch}",
        )


def compact_refined(
    feed: Feed,
    lake: Lake,
    days: Sequence[date] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact a feed's refined layer for the given local days (default all); return daily stats.

    All columns are preserved, including `nome_arquivo`, which loads depend on. Rows are written
    under their day's latest batch number and hash-partitioned across its files, so a busy day or a
    very large poll is not left to a single task. If any row count differs, nothing is swapped. A
    run that fails during the swap is completed by the next run.
    """
    table = feed.refined(lake)
    partition_paths = (
        [""] if days is None else [f"{day:ano=%Y/mes=%m/dia=%d}" for day in set(days)]
    )
    commit_log = CommitLog(
        lake.spark, f"{table.folder}/_compaction", partial(_swap_day_partitions, table)
    )
    with commit_log.batch() as run:
        source_df = table.read(partition_paths)
        staging_path = _run_folder(table, run, "new")
        day_stats_df = source_df.groupBy(_iso_day().alias("day")).agg(
            F.count_distinct("nome_arquivo").alias("polls"),
            F.count("*").alias("rows"),
            F.max("batch_no").alias("last_batch"),
        )
        day_stats = day_stats_df.collect()
        repartitioned_df = _arranged(source_df, day_stats, rows_per_file)
        repartitioned_df.write.parquet(
            staging_path, partitionBy=[*DAY_PARTITIONS, "batch_no"]
        )
        summary_df = materialize(
            _summarize_days(lake.spark.read.schema(table.schema).parquet(staging_path))
        )
        written_counts = dict(summary_df.select(_iso_day(), "row_count").collect())
        if mismatched_days := sorted(
            day.day for day in day_stats if written_counts.get(day.day) != day.rows
        ):
            raise CompactionError(
                f"row counts differ after compacting {', '.join(mismatched_days)}"
            )
    return summary_df
