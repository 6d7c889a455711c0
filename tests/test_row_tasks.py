"""Tests for applying Python generators to the rows of a partition."""

import tracemalloc

from pyspark.sql import functions as F

from buslake.sources.row_tasks import map_rows
from tests.support import collect_rows


def test_batch_of_large_rows_is_deserialized_incrementally(spark):
    def measure_peak_memory(rows):
        tracemalloc.start()
        total_bytes = sum(len(row["body"]) for row in rows)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        yield {"total": total_bytes, "peak": peak_bytes}

    documents_df = spark.range(0, 300, 1, 1).select(
        F.repeat(F.lit("x"), 100_000).alias("body")
    )
    ((total_bytes, peak_bytes),) = collect_rows(
        map_rows(documents_df, measure_peak_memory, "total bigint, peak bigint", 1)
    )
    assert total_bytes == 30_000_000 and peak_bytes < total_bytes * 1.5
