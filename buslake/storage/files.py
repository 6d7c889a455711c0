"""CSV and Parquet I/O helpers, plus file system operations that Spark's writers do not provide."""

from collections.abc import Callable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Standard CSV: quotes are escaped by doubling; whitespace and line breaks in fields are preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, file streams ignore files more than a week older than the newest file.
ANY_AGE = {"maxFileAge": "36500d"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match a glob pattern, relative to `folder`."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
    return ["/".join(path.split("/")[-depth:]) for path in matches]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `OSError` if the target exists or the rename fails."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def merge_partitions(spark: SparkSession, source: str, target: str) -> None:
    """Move the partition folders under `source` to the same relative paths under `target`."""
    for name in glob_paths(spark, source, "*=*"):
        merge_or_move = merge_partitions if exists(spark, f"{target}/{name}") else move
        merge_or_move(spark, f"{source}/{name}", f"{target}/{name}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} WHERE FALSE")


def write_and_count(rows: DataFrame, save: Callable[[DataFrameWriter], None]) -> int:
    """Run a write and return the row count without a second pass over the data."""
    observation = Observation()
    save(rows.observe(observation, F.count("*").alias("rows")).write)
    return observation.get["rows"]


def replace_csv(rows: DataFrame, folder: str) -> int:
    """Overwrite a CSV dataset, quoting every field so that arbitrary text round-trips."""
    return write_and_count(
        rows,
        lambda writer: writer.options(**CSV_OPTIONS, quoteAll=True).csv(
            folder, mode="overwrite"
        ),
    )


def read_csv(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Read the named columns of a CSV dataset as strings, with `row_no` increasing in file order.

    Columns are resolved by header name. Files with mismatched headers raise an error instead of
    silently misaligning values.
    """
    df = spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
        folder
    )
    part_no = F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).try_cast(
        "bigint"
    )
    # Multi-line files are not splittable, so each is read by one task with a 33-bit row counter.
    row_no = (
        F.coalesce(part_no, F.lit(0)) * 2**33 + F.monotonically_increasing_id() % 2**33
    )
    return df.select(row_no.alias("row_no"), *columns)


def overwrite_parquet(
    rows: DataFrame, folder: str, partition_cols: Sequence[str] = ()
) -> int:
    """Overwrite an entire Parquet dataset, removing all existing files."""

    def save(writer: DataFrameWriter) -> None:
        static_writer = writer.option("partitionOverwriteMode", "static")
        static_writer.parquet(folder, "overwrite", list(partition_cols))

    return write_and_count(rows, save)


def overwrite_partitions(
    rows: DataFrame,
    folder: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
) -> int:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""

    def save(writer: DataFrameWriter) -> None:
        dynamic_writer = writer.option("partitionOverwriteMode", "dynamic")
        dynamic_writer.save(folder, file_format, "overwrite", list(partition_cols))

    return write_and_count(rows, save)


def read_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset with the given schema, or return an empty DataFrame if missing."""
    if not exists(spark, folder):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(schema.fieldNames())
