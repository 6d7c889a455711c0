"""Executor-side I/O for partitioned datasets with many small files on a mounted file system.

Spark's built-in reader and writer send every file's status to the driver, and on a mounted file
system their per-file overhead far exceeds the cost of processing a small file's rows. This module
uses exactly the same Hive-style partition layout as Spark.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from buslake.session import SMALL_ARROW_BATCH_CONF, configured
from buslake.sources.row_tasks import map_rows
from buslake.storage.files import resolve_hadoop_path, write_and_count

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Larger files are better handled by Spark's built-in reader, which can split them.
SMALL_FILE_BYTES = 4 << 20
READABLE_FORMATS = ("parquet", "json")

_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_NOT_IN_PATHS = "\0"
_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 1 << 20
_BYTES_PER_TASK = 32 << 20
_ROW_GROUP_BYTES = 32 << 20
_LEAST_DICTIONARY_ROWS = 500
_EXTENSIONS = {"parquet": "snappy.parquet", "json": "json", "text": "txt"}


def mounted(spark: SparkSession, folder: str) -> str | None:
    """Return the folder's local path, or None if it is only accessible through Hadoop."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _build_partition_path(values: Mapping[str, str | None]) -> str:
    def escape(value: str | None) -> str:
        return _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", value or NO_VALUE)

    return "/".join(f"{name}={escape(value)}" for name, value in values.items())


def parse_partition_values(path: str) -> dict[str, str | None]:
    """Parse the partition values from a path relative to the dataset root."""
    pairs = (segment.split("=", 1) for segment in path.split("/") if "=" in segment)
    return {
        name: None if value == NO_VALUE else unquote(value) for name, value in pairs
    }


def parse_partition_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parse one or more partition paths of equal depth into a DataFrame of partition values."""
    partitions = [parse_partition_values(path) for path in paths]
    schema = pa.schema(dict.fromkeys(partitions[0], pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(partitions, schema))


def _iter_visible_files(root: str, path: str) -> Iterator[dict]:
    try:
        entries = list(os.scandir(f"{root}/{path}"))
    except FileNotFoundError:
        return
    for entry in entries:
        child_path = f"{path}/{entry.name}"
        if entry.name.startswith((".", "_")):
            continue
        if entry.is_dir():
            yield from _iter_visible_files(root, child_path)
        else:
            yield {
                "path": child_path,
                "size": entry.stat().st_size,
                "partition": parse_partition_values(path),
            }


def list_files(partitions_df: DataFrame, root: str) -> DataFrame:
    """List the `path`, `size` and `partition` values of each file in the given partitions.

    `partitions_df` holds distinct values of the leading partition columns, and `root` is the
    dataset's local path. Only those partitions are scanned, and missing ones are treated as empty.
    """

    def scan_partitions(partitions: Iterator[dict]) -> Iterator[dict]:
        return (
            file
            for values in partitions
            for file in _iter_visible_files(root, _build_partition_path(values))
        )

    schema = "path string, size bigint, partition map<string, string>"
    return map_rows(partitions_df, scan_partitions, schema, _ROWS_PER_BATCH)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_parquet_batches(path: str) -> Iterator[pa.RecordBatch]:
    with pa.OSFile(path) as source:
        file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
        yield from file.iter_batches(_ROWS_PER_BATCH, use_threads=False)


def _iter_line_batches(path: str) -> Iterator[pa.RecordBatch]:
    with open(path, "rb") as file:
        while lines := file.readlines(_BYTES_PER_BATCH):
            non_blank_lines = [line for line in lines if not line.isspace()]
            yield pa.record_batch([pa.array(non_blank_lines, pa.binary())], ["_line"])


def _read_with_arrow(
    listing_df: DataFrame,
    root: str,
    schema: StructType,
    batch_reader: Callable[[str], Iterator[pa.RecordBatch]],
    size: int,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema.toNullable())
    arrow_types = dict(zip(arrow_schema.names, arrow_schema.types))

    def read_file(path: str) -> Iterator[pa.RecordBatch]:
        partition_values = parse_partition_values(path)
        for batch in batch_reader(f"{root}/{path}"):
            columns = dict(zip(batch.schema.names, batch.columns))
            for name in arrow_types.keys() - columns.keys():
                columns[name] = pa.repeat(
                    pa.scalar(partition_values.get(name), arrow_types[name]), len(batch)
                )
            yield pa.RecordBatch.from_arrays(
                [columns[name] for name in arrow_types], schema=arrow_schema
            )

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        # Combine small files: each batch sent to Spark has overhead equal to hundreds of rows.
        for table in _coalesce_batches(
            chain.from_iterable(map(read_file, paths)), _BYTES_PER_BATCH
        ):
            yield from table.combine_chunks().to_batches()

    num_tasks = max(
        listing_df.sparkSession.sparkContext.defaultParallelism, size // _BYTES_PER_TASK
    )
    return (
        listing_df.select("path")
        .repartition(num_tasks, "path")
        .mapInArrow(read_batches, schema.toNullable())
    )


def read_files(
    listing_df: DataFrame,
    root: str,
    schema: StructType,
    partition_cols: Sequence[str],
    size: int = 0,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the Parquet or JSON files from `list_files`, taking `partition_cols` from their paths.

    `size` is the total file size in bytes, if known, and is used to limit the input per task.
    `options` are passed to Spark's JSON parser.
    """
    data_schema = StructType(
        [field for field in schema if field.name not in partition_cols]
    )
    partition_fields = [StructField(name, StringType()) for name in partition_cols]
    if file_format == "parquet":
        df = _read_with_arrow(
            listing_df,
            root,
            StructType([*data_schema, *partition_fields]),
            _iter_parquet_batches,
            size,
        )
    else:
        lines_df = _read_with_arrow(
            listing_df,
            root,
            StructType(partition_fields).add("_line", "binary"),
            _iter_line_batches,
            size,
        )
        record = F.from_json(F.col("_line").cast("string"), data_schema, options)
        df = lines_df.select(F.inline(F.array(record)), *partition_cols)
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])


def _split_by_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield `(partition_key, batch)` for each run of consecutive rows with the same `_partition`."""
    for batch in batches:
        runs = pc.run_end_encode(batch["_partition"])
        data_batch = batch.drop_columns("_partition")
        run_ends = runs.run_ends.to_pylist()
        for partition_key, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield partition_key, data_batch.slice(start, end - start)


def _write_parquet(path: str, pieces: Iterator[pa.RecordBatch]) -> int:
    row_groups = _coalesce_batches(pieces, _ROW_GROUP_BYTES)
    row_count = 0
    row_group = next(row_groups)
    options = {
        "store_schema": False,
        "use_dictionary": len(row_group) >= _LEAST_DICTIONARY_ROWS,
    }
    with pa.OSFile(path, "wb") as sink, pq.ParquetWriter(
        sink, row_group.schema, **options
    ) as writer:
        while row_group is not None:
            writer.write_table(row_group)
            row_count, row_group = row_count + len(row_group), next(row_groups, None)
    return row_count


def _write_lines(path: str, pieces: Iterator[pa.RecordBatch]) -> int:
    row_count = 0
    with open(path, "wb") as file:
        for batch in pieces:
            file.writelines((line.as_py() or b"") + b"\n" for line in batch[0])
            row_count += len(batch)
    return row_count


def write_partitions(
    rows: DataFrame,
    folder: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    **options: str,
) -> int:
    """Write a partitioned dataset to a new staging directory and return the row count.

    Each file is written to a temporary path and renamed after its task's partition ID once
    complete, so task retries are idempotent. A failed job may leave partial output. `options` are
    passed to Spark's JSON writer. Non-mounted storage falls back to Spark's built-in writer.
    """
    root = mounted(rows.sparkSession, folder)
    if not root or file_format not in _EXTENSIONS:
        return write_and_count(
            rows,
            lambda writer: writer.partitionBy(*partition_cols).save(
                folder, file_format, **options
            ),
        )
    data_cols, write_file = rows.drop(*partition_cols).columns, _write_parquet
    if file_format != "parquet":
        line = (
            F.to_json(F.struct(data_cols), options)
            if file_format == "json"
            else F.col(*data_cols)
        )
        data_cols, write_file = [line.cast("binary").alias("line")], _write_lines

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context, row_count = TaskContext.get(), 0
        file_name = f"part-{task_context.partitionId():05d}.{_EXTENSIONS[file_format]}"
        for partition_key, runs in groupby(_split_by_partition(batches), itemgetter(0)):
            partition_values = dict(
                zip(partition_cols, partition_key.split(_NOT_IN_PATHS), strict=True)
            )
            partition_dir = f"{root}/{_build_partition_path(partition_values)}"
            os.makedirs(partition_dir, exist_ok=True)
            temp_path = f"{partition_dir}/.attempt-{task_context.taskAttemptId()}"
            row_count += write_file(temp_path, map(itemgetter(1), runs))
            os.replace(temp_path, f"{partition_dir}/{file_name}")
        yield pa.record_batch({"rows": [row_count]})

    key_parts = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in partition_cols
    ]
    key_col = F.concat_ws(_NOT_IN_PATHS, *key_parts).alias("_partition")
    sorted_df = rows.select(*data_cols, key_col).sortWithinPartitions("_partition")
    with configured(rows.sparkSession, SMALL_ARROW_BATCH_CONF):
        # Safe to collect: one row per task.
        return sum(
            result.rows
            for result in sorted_df.mapInArrow(write_batches, "rows bigint").collect()
        )
