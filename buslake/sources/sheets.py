"""Download monthly ridership files, convert them to CSV and parse them into DataFrame rows.

Spark distributes the files across executors. Python is used only to decode one file at a time,
because no built-in reader opens workbooks or resolves columns from each file's own header.
"""

import csv
import io
import sys
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from itertools import islice, zip_longest

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.functions import names
from buslake.session import materialize
from buslake.sources import ooxml
from buslake.sources.client import HttpTransport, Transport
from buslake.sources.row_tasks import map_rows

HEADER_ROW = 3

_FILES_PER_BATCH = 8
_ROWS_PER_BATCH = 10_000


def _passthrough_ddl(files: DataFrame, dropped_column: str) -> str:
    return files.drop(dropped_column).schema.toNullable().toDDL()


def build_monthly_manifest(
    folders: DataFrame, years: Sequence[int], base_url: str
) -> DataFrame:
    """Return the file name and URL of every monthly workbook for each distinct `folder`."""
    months = [
        [f"{year:04d}", f"{month:02d}", names.workbook_name(year, month)]
        for year in dict.fromkeys(years)
        for month in range(1, 13)
    ]
    month = F.col("month")
    return (
        folders.select("folder")
        .distinct()
        .withColumn("month", F.explode(F.lit(months).cast("array<array<string>>")))
        .select(
            "folder",
            month[0].alias("ano"),
            month[1].alias("mes"),
            month[2].alias("file_name"),
        )
        .withColumn(
            "url", names.workbook_url(base_url, F.col("folder"), F.col("file_name"))
        )
    )


def download_files(
    manifest_df: DataFrame,
    connect: Callable[[], Transport] = HttpTransport,
    connections: int = 8,
) -> DataFrame:
    """Download and materialize the manifest's files. Unavailable months have null `file_bytes`."""

    def download_partition(requests: Iterator[dict]) -> Iterator[dict]:
        transport = connect()
        for file in requests:
            status, content = transport.send("GET", file["url"], {})
            yield {
                **file,
                "http_status": status,
                "file_bytes": content if status == 200 else None,
            }

    requests_df = manifest_df.select("folder", "file_name", "url").repartition(
        connections
    )
    schema = (
        f"{requests_df.schema.toNullable().toDDL()}, http_status int, file_bytes binary"
    )
    downloads_df = map_rows(requests_df, download_partition, schema, _FILES_PER_BATCH)
    return materialize(
        downloads_df.withColumns(
            {"file_id": F.xxhash64("url"), "fetched_at": F.current_timestamp()}
        )
    )


def _iter_csv_records(content: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    lines = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", "replace", newline="")
    return csv.reader(lines)


def _convert_workbook_to_csv(content: bytes) -> dict:
    """Convert the first sheet to CSV, starting at the header row and skipping empty rows."""
    header, body_buffer, row_count = [], io.StringIO(), 0
    writer = csv.writer(body_buffer)
    for row_no, cells in ooxml.iter_first_sheet_rows(content):
        if row_no < HEADER_ROW or not cells:
            continue
        fields = [
            cells.get(index, "") for index in range(max(len(header), max(cells) + 1))
        ]
        if row_no == HEADER_ROW:
            header = fields
        else:
            writer.writerow(fields)
            row_count += 1
    header_buffer = io.StringIO()
    csv.writer(header_buffer).writerow(header)
    text = header_buffer.getvalue() + body_buffer.getvalue()
    return {"header": header, "row_count": row_count, "content": text.encode()}


def _decode_file(file_name: str, content: bytes) -> dict:
    if file_name.endswith(".csv") and not content.startswith(b"PK\x03\x04"):
        return {"header": next(_iter_csv_records(content), []), "content": content}
    try:
        return _convert_workbook_to_csv(content)
    except ooxml.CORRUPT_WORKBOOK_ERRORS as error:
        return {"content": content, "damage": f"{type(error).__name__}: {error}"}


def decode_sheets(files: DataFrame) -> DataFrame:
    """Replace each file's `file_bytes` with its `header` and CSV `content`.

    Workbooks are detected by content and also get a `row_count`. A file that is neither CSV nor
    a valid workbook keeps its raw bytes in `content`, with the error in `damage`. Files are
    repartitioned first, since decoding one takes far longer than shuffling it.
    """

    def decode_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            {**file, **_decode_file(file["file_name"], file["file_bytes"])}
            for file in rows
        )

    added_ddl = "header array<string>, row_count bigint, content binary, damage string"
    repartitioned_df = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_id"
    )
    return map_rows(
        repartitioned_df,
        decode_partition,
        f"{_passthrough_ddl(files, 'file_bytes')}, {added_ddl}",
        _FILES_PER_BATCH,
    )


def _iter_column_chunks(
    content: bytes, column_names: Iterable[str]
) -> Iterator[list[Sequence[str | None]]]:
    """Yield the named columns in chunks of up to `_ROWS_PER_BATCH` rows.

    No Python code runs per row.
    """
    records = _iter_csv_records(content)
    header = next(records, [])
    indices = [header.index(name) if name in header else None for name in column_names]
    while rows := list(islice(filter(None, records), _ROWS_PER_BATCH)):
        columns_by_index = dict(enumerate(zip_longest(*rows)))
        yield [columns_by_index.get(index, [None] * len(rows)) for index in indices]


def _iter_column_batches(
    contents: pa.Array, column_names: Collection[str]
) -> Iterator[tuple[list, list]]:
    """Yield batches of (each row's file index in `contents`, column values).

    Small files are combined into one batch.
    """
    file_indices = []
    columns = [[] for _ in column_names]
    for index, content in enumerate(contents):
        for chunks in _iter_column_chunks(content.as_py(), column_names):
            file_indices += [index] * len(chunks[0])
            for column, chunk in zip(columns, chunks):
                column.extend(chunk)
            if len(file_indices) >= _ROWS_PER_BATCH:
                yield file_indices, columns
                file_indices = []
                columns = [[] for _ in column_names]
    if file_indices:
        yield file_indices, columns


def parse_sheet_rows(sheets_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Explode each CSV `content` into rows of strings, renaming headers according to `columns`.

    Column positions are resolved from each file's own header. Blank lines are skipped, and empty
    or missing fields are null.
    """

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("content")
            output_names = [*passthrough.column_names, *columns.values()]
            for file_indices, column_values in _iter_column_batches(
                batch["content"], columns
            ):
                arrays = (pa.array(column, pa.string()) for column in column_values)
                normalized = [
                    pc.if_else(pc.equal(array, ""), None, array) for array in arrays
                ]
                yield pa.record_batch(
                    passthrough.take(file_indices).columns + normalized, output_names
                )

    added_ddl = ", ".join(f"{name} string" for name in columns.values())
    return sheets_df.mapInArrow(
        parse_partition, f"{_passthrough_ddl(sheets_df, 'content')}, {added_ddl}"
    )
