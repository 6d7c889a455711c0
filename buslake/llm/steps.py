"""Helpers for materializing expensive intermediate results and cleaning up their temporary files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from buslake.operators.skew import broadcast_if_small
from buslake.session import configured, materialize, new_scratch_path
from buslake.storage.files import resolve_hadoop_path

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize_step(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to shared storage and let Spark delete the step's shuffle files immediately.

    Downstream steps read only the written table, so they do not need the shuffle files, even when
    retrying after executor loss.
    """
    with configured(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(df, path)


@contextmanager
def interim_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize_step` wrapper that writes to a scratch directory deleted on exit."""
    scratch_dir = new_scratch_path(spark, "interim")
    step_ids = count()
    try:
        yield lambda df: materialize_step(df, f"{scratch_dir}/{next(step_ids)}")
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for joins, broadcasting it only if it has few rows."""
    materialized = materialize_step(df)
    return broadcast_if_small(materialized, materialized.count())


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
