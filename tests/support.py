"""Helpers for building small inputs and comparing results."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buslake.sources.tables import SCHEMAS
from buslake.storage.batches import CommitLog

LOCAL_NOON = datetime(2024, 10, 28, 15, tzinfo=timezone.utc)


def get_data_dir(name: str) -> str:
    """Return the path of a directory of input tables under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def after_noon(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `LOCAL_NOON`, which falls on a Monday."""
    return LOCAL_NOON + timedelta(seconds=seconds)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from a DDL schema or input table name. Missing dict keys become null."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> list:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return [*non_floats, *(f"{value:.6f}" for value in row if isinstance(value, float))]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(_to_tuples(df.select(*columns or "*").toArrow()), key=_row_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, including duplicates, in any order."""
    actual_rows = collect_rows(df)
    expected_rows = sorted(expected, key=_row_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over a folder of input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that `df` has the same column names, types and rows as the SQL result."""
    expected = run_sql(sql, folder)
    assert df.columns == expected.column_names
    assert to_arrow_schema(df.schema).types == expected.schema.types
    assert_rows_equal(df, _to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


class Crash(Exception):
    """A failure injected by a test."""


@contextmanager
def crash_before_commit(folder: str = "") -> Iterator[None]:
    """Make batches for tables under `folder` fail after writing their data but before committing."""
    original_batch = CommitLog.batch

    @contextmanager
    def failing_batch(log: CommitLog) -> Iterator[int]:
        with original_batch(log) as batch_no:
            yield batch_no
            if log.folder.startswith(folder):
                raise Crash

    with patch.object(CommitLog, "batch", failing_batch):
        yield


@contextmanager
def tasks_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the completed task count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    task_counts += [stage.numCompletedTasks for stage in stages if stage]
