"""Tests comparing files written directly by tasks with the output of Spark's built-in writer."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from buslake.storage import small_files
from tests.support import after_noon, make_df, collect_rows

SCHEMA = "key string, text string, instant timestamp, wall timestamp_ntz, day date, size double"


@pytest.mark.parametrize("file_format", ["parquet", "json", "text"])
def test_partition_directories_and_rows_match_spark_writer(
    spark, tmp_path, monkeypatch, file_format
):
    keys = ["01", "01", None, "", "a/b=c%20 +*:[^]{}#?'\"\\"]
    values = (
        '"ç"',
        after_noon(0.000001),
        datetime(2024, 1, 2, 3),
        date(1500, 3, 1),
        0.1,
    )
    df = make_df(spark, SCHEMA, [("02",), *((key, *values) for key in keys)])
    df = df.select("key", "text") if file_format == "text" else df

    def write_and_read_back(output_dir: Path) -> tuple:
        row_count = small_files.write_partitions(
            df, str(output_dir), ["key"], file_format
        )
        stored_df = spark.read.load(str(output_dir), file_format, df.schema)
        return (
            row_count,
            sorted(path.name for path in output_dir.glob("key=*")),
            collect_rows(stored_df),
        )

    direct_write_result = write_and_read_back(tmp_path / "in tasks")
    monkeypatch.setattr(small_files, "mounted", lambda *_: None)
    assert direct_write_result == write_and_read_back(tmp_path / "by spark")


def test_task_retry_after_partial_write_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    original_write = small_files._write_parquet

    def fail_first_attempt(path: str, chunks) -> int:
        row_count = original_write(path, chunks)
        if "key=1" in path and TaskContext.get().attemptNumber() == 0:
            raise OSError
        return row_count

    monkeypatch.setattr(small_files, "_write_parquet", fail_first_attempt)
    df = spark.range(0, 90_000, 1, 2).withColumn("key", F.col("id") % 3)
    assert small_files.write_partitions(df, str(tmp_path), ["key"]) == 90_000
    stored_df = spark.read.parquet(str(tmp_path))
    assert stored_df.count() == stored_df.distinct().count() == 90_000
