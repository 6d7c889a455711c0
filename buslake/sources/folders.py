"""Readers for files written by other tools, such as an existing lake with one JSON file per poll."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.functions import names
from buslake.storage.files import ANY_AGE, resolve_hadoop_path

# A larger backlog is split across several micro-batches.
MAX_BATCH_BYTES = 16 << 30

_DOCUMENT_READ_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": "true"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_EMPTY_FILE_TYPE = pa.struct([("path", pa.string()), ("millis", pa.int64())])


def _strip_scheme_and_host(uri: Column) -> Column:
    """Return the URI's path without its scheme and host."""
    return F.regexp_replace(uri, r"\A[^/]*:(?://[^/]*)?", "")


def _scan_all_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read a folder with the `binaryFile` source, including zero-byte files.

    Spark lists zero-byte files but never scans them, so they are found by subtracting the scanned
    paths from its listing. Only these files, which are rare, need an individual status lookup.
    """
    scan_df = spark.read.options(**options).load(folder, "binaryFile")
    jvm = spark._jvm
    uris = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            scan_df._jdf.inputFiles()
        ),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    listed_df = DataFrame(uris.toDF(), spark).select(
        _strip_scheme_and_host(names.decoded_path(F.col("value")))
    )
    file_system, _ = resolve_hadoop_path(spark, folder)
    unscanned_paths = listed_df.subtract(
        scan_df.select(_strip_scheme_and_host(F.col("path")))
    ).toLocalIterator()
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    statuses = (
        file_system.getFileStatus(hadoop_path(path)) for (path,) in unscanned_paths
    )
    empty_files = [
        (status.getPath().toString(), status.getModificationTime())
        for status in statuses
    ]
    empty_files_df = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(empty_files, _EMPTY_FILE_TYPE))
    )
    return scan_df.union(
        empty_files_df.select(
            "path", F.timestamp_millis("millis"), F.lit(0), F.lit(b"")
        )
    )


def _to_documents(files_df: DataFrame) -> DataFrame:
    file_name = names.base_name(F.col("path"))
    return files_df.select(
        file_name.alias("file_name"),
        F.coalesce(names.poll_instant(file_name), "modificationTime").alias(
            "captured_at"
        ),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
        "path",
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read `.json` files, including empty ones, as raw documents timestamped by file name."""
    return _to_documents(_scan_all_files(spark, folder, **_DOCUMENT_READ_OPTIONS))


def stream_documents(
    spark: SparkSession, folder: str, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Streaming version of `read_documents`. Reads each non-empty file once, including late arrivals."""
    reader = spark.readStream.options(
        **_DOCUMENT_READ_OPTIONS, **ANY_AGE, maxBytesPerTrigger=max_bytes
    )
    return _to_documents(reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA))


def stream_parquet(
    spark: SparkSession, folder: str, schema: str, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that land in a folder, reading each once, including late arrivals."""
    reader = spark.readStream.options(**ANY_AGE, maxBytesPerTrigger=max_bytes)
    return reader.schema(schema).parquet(folder)


def read_monthly_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the Excel and CSV files in each area's folder under `root` into the `ridership_files` schema."""
    files_df = spark.read.load(f"{root}/*", "binaryFile", pathGlobFilter="*.{xls,csv}")
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        F.split_part("path", F.lit("/"), F.lit(-2)).alias("folder"),
        names.base_name(F.col("path")).alias("file_name"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").alias("file_bytes"),
    )


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List non-hidden files under `root` in the `lake_objects` schema, without reading their contents."""
    listing_df = _scan_all_files(spark, root, recursiveFileLookup="true")
    file_system, root_path = resolve_hadoop_path(spark, root)
    prefix = file_system.makeQualified(root_path).toUri().getPath().rstrip("/") + "/"
    object_key = F.substr(_strip_scheme_and_host(F.col("path")), F.lit(len(prefix) + 1))
    return listing_df.select(
        object_key.alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a static GTFS feed's `.txt` files into the `gtfs_text` schema, one row per line."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    text = F.regexp_replace("value", r"\A\x{FEFF}|\r?\n\z", "")
    lines_df = files_df.select(
        names.decoded_path(F.col("_metadata.file_name")).alias("file_name"),
        F.posexplode(F.split(text, r"\r?\n")).alias("index", "line_text"),
    )
    line_no = (F.col("index") + 1).cast("bigint")
    return lines_df.select("file_name", line_no.alias("line_no"), "line_text")
