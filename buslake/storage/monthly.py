"""Datasets partitioned by `ano`, `mes` and `file`, so a reissued file overwrites only its own data."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buslake.session import materialize
from buslake.storage import small_files
from buslake.storage.files import (
    exists,
    glob_paths,
    merge_partitions,
    create_empty_df,
    read_parquet,
    overwrite_partitions,
)

MONTH_COLUMNS = ["ano", "mes"]

_PARTITION_COLUMNS = [*MONTH_COLUMNS, "file"]
_RAW_FILES_SCHEMA = """
    path string, modificationTime timestamp, length bigint, content binary,
    ano string, mes string, file string"""


def _with_file_partition(df: DataFrame) -> DataFrame:
    """Add the `file` partition column, URL-encoded to keep paths ASCII in any executor locale."""
    return df.withColumn("file", F.url_encode("nome_arquivo"))


def _list_month_partitions(spark: SparkSession, folder: str) -> list[str]:
    """List the dataset's month partition paths. The list stays small: one entry per month."""
    return glob_paths(spark, folder, "ano=*/mes=*")


def _overwrite_file_partitions(
    df: DataFrame, folder: str, file_format: str = "parquet"
) -> int:
    """Overwrite the file partitions in `df`. Each new month is staged, then moved in one rename."""
    spark = df.sparkSession
    staging_path = f"{folder}/_staging/{uuid.uuid4().hex}"
    month_paths = _list_month_partitions(spark, folder)
    replaced_count = 0
    if month_paths:
        month_values = [
            F.coalesce(name, F.lit(small_files.NO_VALUE)) for name in MONTH_COLUMNS
        ]
        is_existing_month = F.format_string("ano=%s/mes=%s", *month_values).isin(
            month_paths
        )
        replaced_count = overwrite_partitions(
            df.filter(is_existing_month), folder, _PARTITION_COLUMNS, file_format
        )
        df = df.filter(~is_existing_month)
    added_count = small_files.write_partitions(
        df, staging_path, _PARTITION_COLUMNS, file_format
    )
    merge_partitions(spark, staging_path, folder)
    return replaced_count + added_count


def _filter_to_files(df: DataFrame, files_df: DataFrame | None) -> DataFrame:
    """Filter `df` to the given source files, pruning all other month partitions."""
    if files_df is None:
        return df
    month_key = F.concat_ws("-", *MONTH_COLUMNS)
    # Safe to collect: one row per calendar month.
    months = [row[0] for row in files_df.select(month_key).distinct().collect()]
    return df.filter(month_key.isin(months)).join(files_df, "nome_arquivo", "left_semi")


class MonthlyCsv:
    """Raw monthly CSV files, whose columns may differ from file to file."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def replace(self, sheets_df: DataFrame) -> int:
        """Write each sheet's `content`, overwriting its `ano`, `mes` and `nome_arquivo` partition."""
        # Strip the trailing newline because the text writer appends its own.
        text = F.regexp_replace(F.col("content").cast("string"), r"\n\z", "")
        files_df = _with_file_partition(sheets_df).select(
            text.alias("text"), *_PARTITION_COLUMNS
        )
        return _overwrite_file_partitions(files_df, self._folder, "text")

    def read(self, files_df: DataFrame | None = None) -> DataFrame:
        """Read the `content` of all files, or only of those in `files_df`."""
        schema = StructType.fromDDL(_RAW_FILES_SCHEMA)
        if exists(self._spark, self._folder):
            df = self._spark.read.load(self._folder, "binaryFile", schema)
        else:
            df = create_empty_df(self._spark, schema)
        file_name = F.url_decode("file").alias("nome_arquivo")
        return _filter_to_files(
            df.select("content", *MONTH_COLUMNS, file_name), files_df
        )


class MonthlyParquet:
    """Parquet dataset with a fixed schema, partitioned by month and source file."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark, self._folder = spark, folder
        self._schema = StructType(
            [*schema, *StructType.fromDDL("ano string, mes string")]
        )

    def read(
        self, files_df: DataFrame | None = None, without: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows, or only those from `files_df`, excluding the files listed in `without`."""
        month_paths = _list_month_partitions(self._spark, self._folder)
        local_root = small_files.mounted(self._spark, self._folder)
        if not (local_root and month_paths):
            df = _filter_to_files(
                read_parquet(self._spark, self._folder, self._schema), files_df
            )
            if without is not None:
                df = df.join(without, "nome_arquivo", "left_anti")
            return df.filter(F.isnotnull("nome_arquivo"))
        if files_df is None:
            partitions_df = small_files.parse_partition_paths(self._spark, month_paths)
        else:
            partitions_df = (
                _with_file_partition(files_df).select(_PARTITION_COLUMNS).distinct()
            )
        listing_df = small_files.list_files(partitions_df, local_root)
        if without is not None:
            keyed_listing_df = listing_df.withColumn("file", F.col("partition")["file"])
            listing_df = keyed_listing_df.join(
                _with_file_partition(without), "file", "left_anti"
            )
        df = small_files.read_files(listing_df, local_root, self._schema, MONTH_COLUMNS)
        return df.filter(F.isnotnull("nome_arquivo"))

    def replace(self, df: DataFrame, files_df: DataFrame) -> int:
        """Replace all rows of the files in `files_df` with `df`, and return the row count of `df`.

        Each file's rows are already colocated, so the write needs no shuffle. Dynamic partition
        overwrite only replaces partitions that receive rows, so a file left with no rows gets a
        null tombstone row, which `read` filters out.
        """
        df = _with_file_partition(df.select(self._schema.fieldNames()))
        tombstone_count = 0
        if exists(self._spark, self._folder):
            existing_partitions_df = (
                _with_file_partition(self.read(files_df))
                .select(_PARTITION_COLUMNS)
                .distinct()
            )
            tombstones_df = materialize(
                existing_partitions_df.subtract(
                    df.select(_PARTITION_COLUMNS).distinct()
                )
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
            tombstone_count = tombstones_df.count()
        return _overwrite_file_partitions(df, self._folder) - tombstone_count
