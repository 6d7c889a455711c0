"""Apply a Python generator to each partition, using Arrow batches for input and output."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CHUNK_BYTES = 1 << 20


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield rows as dicts, converting about 1 MB at a time since rows may hold whole documents."""
    rows_per_chunk = max(1, len(batch) * _CHUNK_BYTES // max(batch.nbytes, 1))
    for start in range(0, len(batch), rows_per_chunk):
        yield from batch.slice(start, rows_per_chunk).to_pylist()


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Stream each partition's rows through `func`, buffering `batch_size` output rows at a time.

    Intended for work that has no built-in Spark expression: network calls and sheet decoding.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(func(row for batch in batches for row in _iter_rows(batch)))
        while chunk := list(islice(results, batch_size)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, schema)
