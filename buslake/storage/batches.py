"""Tables with atomic batch commits on any Hadoop file system.

A batch is staged, committed by moving a small marker file, and then published with one directory
rename per partition. Any Parquet reader therefore sees each source file either exactly once and in
full or not at all, and a job can be rerun after a crash at any point without losing or duplicating
data. Nothing is ever deleted. Each table supports one writer at a time.
"""

import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from buslake.operators.skew import broadcast_if_small
from buslake.session import materialize, new_scratch_path, side_by_side
from buslake.storage import small_files
from buslake.storage.files import (
    ANY_AGE,
    exists,
    resolve_hadoop_path,
    merge_partitions,
    move,
    create_empty_df,
    write_and_count,
)

_BATCH_NO = StructField("batch_no", LongType())

# Above this many paths, Spark's reader launches one task per path just to list files.
_MOST_FOLDERS = 32

# Markers and ledgers are grouped into volumes of this many batches (one day of polls). Only the
# latest volume is ever listed or read.
BATCHES_PER_VOLUME = 720

# Backlogs are processed in chunks of about one month of polls.
FILES_PER_PORTION = 20_000


def _format_volume_name(batch_no: int) -> str:
    return f"{batch_no // BATCHES_PER_VOLUME:09d}"


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, raising if one is missing or incompatible."""
    return rows.select(schema.fieldNames()).to(schema)


def _with_batch_no(rows: DataFrame, batch_no: int, schema: StructType) -> DataFrame:
    return _conform_to_schema(rows.withColumn("batch_no", F.lit(batch_no)), schema)


class CommitLog:
    """Track each batch with a marker file that moves from `open/` to `ready/` to `done/`.

    The states mean being written, committed and published, respectively. `publish` makes a
    committed batch's files visible. It must be idempotent, as it may be retried after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        publish: Callable[[int], None] = lambda _: None,
    ):
        self._spark = spark
        self.folder = folder
        self._publish = publish
        self._file_system, self._root = resolve_hadoop_path(spark, folder)

    def _listed(self, folder: JavaObject) -> Sequence[JavaObject]:
        return self._file_system.globStatus(folder.suffix("/[0-9]*")) or []

    def _numbers(self, state: str) -> list[int]:
        markers = self._listed(self._root.suffix(f"/{state}"))
        return [int(marker.getPath().getName()) for marker in markers]

    def latest(self) -> int:
        """Return the latest completed batch number, or 0 if there is none."""
        for volume in reversed(self._listed(self._root.suffix("/done"))):
            if markers := self._listed(volume.getPath()):
                return int(markers[-1].getPath().getName())
        return 0

    def was_interrupted(self) -> bool:
        """Return whether the most recently started batch was left uncommitted."""
        return max(self._numbers("open"), default=0) > self.latest()

    def finished(self, batch_no: Column, latest_batch_no: int) -> Column:
        """Return a predicate matching completed batches up to `latest_batch_no`."""
        return (batch_no <= latest_batch_no) & ~batch_no.isin(self._numbers("open"))

    def publish_ready(self) -> None:
        """Complete any batch that is committed but not yet fully published."""
        for batch_no in self._numbers("ready"):
            self._publish(batch_no)
            done_path = (
                f"{self.folder}/done/{_format_volume_name(batch_no)}/{batch_no:012d}"
            )
            move(self._spark, f"{self.folder}/ready/{batch_no:012d}", done_path)

    @contextmanager
    def batch(self) -> Iterator[int]:
        """Reserve the next batch number, then commit and publish it if the block succeeds."""
        self.publish_ready()
        batch_no = max([*self._numbers("open"), self.latest()]) + 1
        marker = f"open/{batch_no:012d}"
        with closing(
            self._file_system.create(self._root.suffix(f"/{marker}"), False)
        ) as stream:
            stream.writeBytes(f"{batch_no}\n")
        yield batch_no
        move(
            self._spark,
            f"{self.folder}/{marker}",
            f"{self.folder}/ready/{batch_no:012d}",
        )
        self.publish_ready()

    def watch(self) -> DataFrame:
        """Return a streaming DataFrame that emits each `batch_no` as its batch completes."""
        done_path = self._root.suffix("/done")
        self._file_system.mkdirs(done_path)
        reader = self._spark.readStream.options(**ANY_AGE, recursiveFileLookup=True)
        return reader.csv(done_path.toString(), StructType([_BATCH_NO]))


class VersionedTable:
    """A table that is fully replaced on each write. Readers see the latest complete version."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.log = CommitLog(spark, f"{folder}/_log")

    def read(self) -> DataFrame:
        """Read the current version."""
        version = self.log.latest()
        if not version:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/version-{version}"
        )

    def replace(self, rows: DataFrame) -> int:
        """Write `rows` as the next version. They may safely be derived from `read()`."""
        with self.log.batch() as version:
            return write_and_count(
                _conform_to_schema(rows, self.schema),
                lambda writer: writer.parquet(f"{self.folder}/version-{version}"),
            )


class AppendTable:
    """An append-only table whose batches are committed atomically."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partitions: Sequence[str] = (),
        file_format: str = "parquet",
        **options: str,
    ):
        self.spark = spark
        self.folder = folder
        self.partitions = list(partitions)
        self.file_format = file_format
        self.options = options
        partition_fields = [StructField(name, StringType()) for name in partitions]
        self.schema = StructType([*schema, _BATCH_NO, *partition_fields])
        self.log = CommitLog(spark, f"{folder}/_log", self._publish)

    def _staging(self, batch_no: int) -> str:
        return f"{self.folder}/_staging/{_format_volume_name(batch_no)}/{batch_no}"

    def _publish(self, batch_no: int) -> None:
        merge_partitions(self.spark, self._staging(batch_no), self.folder)

    def read(self, folders: Sequence[str] = ("",)) -> DataFrame:
        """Read completed batches from the whole table or the given partition folders."""
        latest_batch_no = self.log.latest()
        requested_paths = [f"{self.folder}/{name}" for name in folders]
        paths = [
            path
            for path in requested_paths
            if latest_batch_no and exists(self.spark, path)
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.options(basePath=self.folder, **self.options)
        df = reader.load(paths, self.file_format, self.schema)
        return df.filter(F.col("batch_no") <= latest_batch_no).select(
            self.schema.fieldNames()
        )

    def _read_partitions(self, paths: Sequence[str]) -> DataFrame:
        """Read a potentially large set of partitions. The result may include other partitions too.

        On a mounted file system, tasks list only those folders and read their small files
        directly. Other stores fall back to reading the parent folders.
        """
        root = small_files.mounted(self.spark, self.folder)
        can_read_directly = root and self.file_format in small_files.READABLE_FORMATS
        while not can_read_directly and len(paths) > _MOST_FOLDERS:
            paths = sorted(set(map(posixpath.dirname, paths)))
        if len(paths) <= _MOST_FOLDERS:
            return self.read(paths)
        latest_batch_no = self.log.latest()
        partitions_df = small_files.parse_partition_paths(self.spark, paths)
        listing_df = materialize(
            small_files.list_files(partitions_df, root).select("path", "size")
        )
        is_small = F.col("size") <= small_files.SMALL_FILE_BYTES
        small_bytes, large_paths = listing_df.agg(
            F.sum(F.when(is_small, F.col("size"))),
            F.collect_list(F.when(~is_small, F.col("path"))),
        ).first()
        small_files_df = listing_df.filter(is_small)
        partition_cols = [*self.partitions, "batch_no"]
        df = small_files.read_files(
            small_files_df,
            root,
            self.schema,
            partition_cols,
            small_bytes or 0,
            self.file_format,
            **self.options,
        )
        return df.unionByName(self.read(large_paths)).filter(
            F.col("batch_no") <= latest_batch_no
        )

    def append(self, rows: DataFrame) -> int:
        """Append `rows` as one batch and return the row count."""
        with self.log.batch() as batch_no:
            return self._write(rows, batch_no)

    def _write(self, rows: DataFrame, batch_no: int) -> int:
        rows = _with_batch_no(rows, batch_no, self.schema)
        staging_path = self._staging(batch_no)
        partition_cols = [*self.partitions, "batch_no"]
        if self.partitions:
            return small_files.write_partitions(
                rows, staging_path, partition_cols, self.file_format, **self.options
            )

        def save(writer: DataFrameWriter) -> None:
            writer.options(**self.options).partitionBy(partition_cols).save(
                staging_path, self.file_format
            )

        return write_and_count(rows, save)


class PendingFiles(NamedTuple):
    """The rows and ledger entries of files that a downstream stage has not yet ingested."""

    rows: DataFrame
    files: DataFrame


class FileLedgerTable(AppendTable):
    """An append-only table with a ledger of ingested source files (`nome_arquivo`).

    The ledger is committed with each batch. Finding new files is then an anti join of small file
    lists, and a file loads atomically without its rows having to be in the same task.
    """

    def _ledger(self, batch_no: int) -> str:
        return f"{self.log.folder}/files/{_format_volume_name(batch_no)}"

    @property
    def _entry(self) -> StructType:
        field_names = ["nome_arquivo", *self.partitions, "batch_no"]
        return StructType([self.schema[name] for name in field_names]).add(
            "digest", LongType()
        )

    def files(self) -> DataFrame:
        """Return each ingested file with its partition values, batch and content `digest` if known.

        Intended for the table's writer: it first completes any partially published batch.
        """
        self.log.publish_ready()
        return self._published_files()

    def _published_files(self) -> DataFrame:
        latest_batch_no = self.log.latest()
        if not latest_batch_no:
            return create_empty_df(self.spark, self._entry)
        reader = self.spark.read.schema(self._entry.add("written_in", LongType()))
        entries_df = reader.parquet(self._ledger(latest_batch_no))
        return entries_df.filter(
            self.log.finished(F.col("written_in"), latest_batch_no)
        ).drop("written_in")

    def without_known_files(self, rows: DataFrame) -> DataFrame:
        """Filter out rows whose source file has already been ingested."""
        return rows.join(self.files(), "nome_arquivo", "left_anti")

    def append(self, rows: DataFrame, files: DataFrame | None = None) -> int:
        """Append `rows` and record `files` as ingested, defaulting to the files named in `rows`."""
        ingested_df = (
            (rows if files is None else files).to(self._entry).drop("batch_no")
        )
        with self.log.batch() as batch_no:
            ledger_path = self._ledger(batch_no)
            entries_df = _with_batch_no(ingested_df.distinct(), batch_no, self._entry)
            if ledger_path != self._ledger(self.log.latest()):
                entries_df = entries_df.union(self.files().hint("rebalance"))
            write_ledger = entries_df.withColumn(
                "written_in", F.lit(batch_no).cast("bigint")
            ).write.parquet
            writes = [
                partial(self._write, rows, batch_no),
                partial(write_ledger, ledger_path, "append"),
            ]
            return side_by_side(self.spark, writes)[0]

    def unprocessed(self, processed_df: DataFrame) -> Iterator[PendingFiles]:
        """Return the files not named in `processed_df`, oldest first, in chunks of bounded size.

        Only the partitions and batches containing those files are read, so the cost of a run
        scales with its backlog rather than the table's history. A multi-year backfill commits
        chunk by chunk and keeps its progress after a failure.
        """
        file_names_df = processed_df.select("nome_arquivo")
        pending_df = self._published_files().join(
            file_names_df, "nome_arquivo", "left_anti"
        )
        return (
            self._backlog(pending_df, chunk) for chunk in self._portions_of(pending_df)
        )

    def in_portions(self, incoming: PendingFiles) -> Iterator[PendingFiles]:
        """Split files from outside the lake into bounded chunks, reading their rows only once."""
        range_filters = [
            self._span(chunk) for chunk in self._portions_of(incoming.files)
        ]
        if not range_filters:
            return
        scratch_path = new_scratch_path(self.spark, "portions")
        chunk_index = F.coalesce(
            *(F.when(in_range, index) for index, in_range in enumerate(range_filters))
        )
        incoming.rows.withColumn("portion", chunk_index).write.parquet(
            scratch_path, partitionBy="portion"
        )
        reader = self.spark.read.schema(incoming.rows.schema)
        for index, in_range in enumerate(range_filters):
            yield PendingFiles(
                reader.parquet(f"{scratch_path}/portion={index}"),
                incoming.files.filter(in_range),
            )

    def added_by(self, batches_df: DataFrame) -> DataFrame:
        """Return the rows appended by the batches whose `batch_no` is in `batches_df`."""
        files = self._published_files().join(batches_df, "batch_no", "left_semi")
        return self._backlog(files, self._partitions_of(files)).rows

    def _partition_path(self) -> Column:
        return F.format_string(
            "/".join(f"{name}=%s" for name in self.partitions), *self.partitions
        )

    def _partitions_of(self, files: DataFrame) -> list[Row]:
        """Collect the path, file count and earliest batch of each partition containing `files`.

        The result is at most one row per calendar hour, so it is safe to collect.
        """
        stats_df = files.groupBy(self._partition_path().alias("path")).agg(
            F.count("*").alias("files"), F.min("batch_no").alias("since")
        )
        return sorted(stats_df.collect())

    def _portions_of(self, files: DataFrame) -> list[list[Row]]:
        chunks, cumulative_files = defaultdict(list), 0
        for stats in self._partitions_of(files):
            chunks[cumulative_files // FILES_PER_PORTION].append(stats)
            cumulative_files += stats.files
        return list(chunks.values())

    def _span(self, partition_stats: list[Row]) -> Column:
        paths = [stats.path for stats in partition_stats]
        return self._partition_path().between(
            min(paths, default=""), max(paths, default="")
        )

    def _backlog(self, files: DataFrame, partition_stats: list[Row]) -> PendingFiles:
        paths = [stats.path for stats in partition_stats]
        in_range = self._span(partition_stats)
        min_batch_no = min((stats.since for stats in partition_stats), default=0)
        df = self._read_partitions(paths).filter(
            in_range & (F.col("batch_no") >= min_batch_no)
        )
        files = files.filter(in_range)
        # Shuffling by file name would spread each day across many tasks and so many output files.
        file_names_df = broadcast_if_small(
            files.select("nome_arquivo"), sum(stats.files for stats in partition_stats)
        )
        return PendingFiles(df.join(file_names_df, "nome_arquivo", "left_semi"), files)
