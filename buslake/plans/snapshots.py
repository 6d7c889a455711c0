"""Pipelines for the vehicle position and arrival prediction feeds, polled every two minutes.

Each stage reads the files missing from its output, regardless of age, and appends them as a batch.
Stages are therefore idempotent, and a run after a crash processes only the remaining files.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buslake.functions import clock, names
from buslake.operators import positions, predictions, screening
from buslake.operators.screening import Field, Rule
from buslake.operators.skew import broadcast_if_small, join_with_aggregate
from buslake.plans.catalogues import read_raw_lines
from buslake.plans.stages import (
    StageReport,
    count_duplicates,
    report_stage,
    quarantine_rejected,
    stage,
)
from buslake.session import (
    UNCOMPRESSED_CACHE_CONF,
    SMALL_FILES_CONF,
    cached,
    configured,
    materialize,
)
from buslake.sources import client
from buslake.sources.service import Service
from buslake.storage import warehouse as tables
from buslake.storage.batches import PendingFiles, FileLedgerTable
from buslake.storage.lake import Lake, Quarantine
from buslake.storage.warehouse import Table, Warehouse

DAY_PARTITIONS = ("ano", "mes", "dia")
HOUR_PARTITIONS = (*DAY_PARTITIONS, "hora")

_RAW_SCHEMA = (
    "nome_arquivo string, file_name string, captured_at timestamp, body string"
)
_RAW_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxStringLen": str(2**31 - 1),
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class Feed:
    """A feed's schema and storage layout in each layer."""

    dataset: str
    file_prefix: str
    raw_partitions: Sequence[str]
    flatten: Callable[..., DataFrame]
    table: Table
    clock_column: str
    lake_columns: str = "captured_at timestamp"

    @property
    def schema(self) -> StructType:
        """The trusted and refined schema: warehouse columns followed by lake-only columns."""
        return StructType([*self.table.schema, *StructType.fromDDL(self.lake_columns)])

    def raw(self, lake: Lake) -> FileLedgerTable:
        """Return the raw table: one JSON line per unmodified document, with name and capture time."""
        schema = StructType.fromDDL(_RAW_SCHEMA)
        path = f"{lake.raw}/{self.dataset}"
        return FileLedgerTable(
            lake.spark, path, schema, self.raw_partitions, "json", **_RAW_OPTIONS
        )

    def trusted(self, lake: Lake) -> FileLedgerTable:
        """Return the trusted table of flattened, typed rows."""
        return FileLedgerTable(
            lake.spark, f"{lake.trusted}/{self.dataset}", self.schema, DAY_PARTITIONS
        )

    def refined(self, lake: Lake) -> FileLedgerTable:
        """Return the refined table, used for warehouse loads and reporting."""
        return FileLedgerTable(
            lake.spark, f"{lake.refined}/{self.dataset}", self.schema, DAY_PARTITIONS
        )

    def history(self, lake: Lake) -> DataFrame:
        """Read the refined rows for reporting, with `clock_column` truncated to `HH:mm`."""
        df = self.refined(lake).read()
        return df.withColumn(self.clock_column, F.substring(self.clock_column, 1, 5))


POSITIONS = Feed(
    dataset="veiculos-posicao",
    file_prefix="veiculos_posicao",
    raw_partitions=HOUR_PARTITIONS,
    flatten=positions.flatten_positions,
    table=tables.POSITIONS,
    clock_column="horario_referencia",
)
PREDICTIONS = Feed(
    dataset="previsao-linha",
    file_prefix="previsao_linha_consolidado",
    raw_partitions=DAY_PARTITIONS,
    flatten=predictions.flatten_predictions,
    table=tables.PREDICTIONS,
    clock_column="horario_chegada",
    lake_columns="horario_localizacao_local timestamp_ntz, captured_at timestamp",
)


def with_partition_columns(
    df: DataFrame, time_column: str = "captured_at"
) -> DataFrame:
    """Add any missing partition columns, derived from `time_column`."""
    partitions = clock.partition_values(time_column)
    return df.withColumns(
        {name: partitions[name] for name in partitions if name not in df.columns}
    )


def _with_parquet_name(documents: DataFrame) -> DataFrame:
    return documents.withColumn(
        "nome_arquivo", names.parquet_name(F.col("file_name"), "json")
    )


def _with_file_metadata(documents: DataFrame) -> DataFrame:
    return with_partition_columns(_with_parquet_name(documents)).withColumn(
        "digest", F.xxhash64("body")
    )


def _find_new_documents(
    documents: DataFrame, table: FileLedgerTable, quarantine: Quarantine
) -> PendingFiles:
    """Return new documents, deduplicated and partitioned by hour, with their ledger entries.

    For each file name, the body already in the table takes precedence, then the earliest incoming
    one. Any other body with that name is quarantined. Conflicts are resolved on digests to avoid
    shuffling the bodies.
    """
    incoming = _with_file_metadata(documents)
    version_columns = ["captured_at", "digest", *HOUR_PARTITIONS]
    file_key = ["nome_arquivo"]
    versions = incoming.select(*file_key, *version_columns).distinct()
    known_files = table.files().select(
        *file_key, "batch_no", F.col("digest").alias("known")
    )
    version_window = Window.partitionBy(file_key).orderBy(version_columns)
    is_new_file = F.isnull("batch_no")
    expected_digest = F.when(
        is_new_file, F.first("digest").over(version_window)
    ).otherwise(F.col("known"))
    flags = {
        "is_new": is_new_file & (F.row_number().over(version_window) == 1),
        "conflicts": F.col("digest") != expected_digest,
    }
    flagged = materialize(
        versions.join(known_files, file_key, "left").withColumns(flags)
    )
    counts = flagged.agg(*(F.count_if(flag).alias(flag) for flag in flags)).first()

    def filter_by_flag(flag: str) -> DataFrame:
        keys = flagged.filter(flag).select(
            *file_key, F.struct(version_columns).alias("version")
        )
        versioned = incoming.withColumn("version", F.struct(version_columns))
        return versioned.join(
            broadcast_if_small(keys, counts[flag]), keys.columns, "left_semi"
        )

    if counts["conflicts"]:
        quarantine.keep(
            screening.reject(
                filter_by_flag("conflicts"), F.lit("name_taken"), F.col("body")
            )
        )
    new_documents = filter_by_flag("is_new").select(
        *file_key, "file_name", "captured_at", "body", *HOUR_PARTITIONS
    )
    return PendingFiles(
        new_documents.repartition(*HOUR_PARTITIONS).dropDuplicates(
            [*HOUR_PARTITIONS, *file_key]
        ),
        flagged.filter("is_new"),
    )


def land_documents(feed: Feed, documents: DataFrame, lake: Lake) -> int:
    """Append the `(file_name, captured_at, body)` documents not yet in the raw layer."""
    raw_table = feed.raw(lake)
    return raw_table.append(
        *_find_new_documents(documents, raw_table, lake.quarantine(feed.dataset, "raw"))
    )


def _filter_new_polls(feed: Feed, attempts: DataFrame, lake: Lake) -> DataFrame:
    """Return the attempts of polls not yet in the raw layer, each with its poll's `file_name`."""
    polls = attempts.withColumn(
        "file_name", names.poll_file_name(feed.file_prefix, "run_at")
    )
    return (
        feed.raw(lake)
        .without_known_files(_with_parquet_name(polls))
        .drop("nome_arquivo")
    )


def _land_responses(
    feed: Feed,
    validated: DataFrame,
    to_documents: Callable[[DataFrame], DataFrame],
    count_skipped: Callable[[DataFrame], int],
    lake: Lake,
) -> StageReport:
    kept = skipped = written = 0
    with cached(validated):
        read, rejected = quarantine_rejected(
            validated, lake.quarantine(feed.dataset, "raw"), "file_name"
        )
        if read > rejected:
            responses = screening.accepted(validated)
            with cached(_with_file_metadata(to_documents(responses))) as documents:
                kept, skipped = documents.agg(F.sum("answers")).first()[
                    0
                ], count_skipped(responses)
                written = feed.raw(lake).append(documents)
    return report_stage(
        feed.dataset, "raw", read, kept or 0, rejected, skipped, written
    )


@stage
def land_positions(service: Service, lake: Lake) -> StageReport:
    """Poll all vehicle positions and write each valid JSON response to the raw layer."""

    def count_duplicate_polls(polls: DataFrame) -> int:
        return count_duplicates(polls.select("file_name"))

    polls = positions.validate_polls(
        _filter_new_polls(POSITIONS, service.ask(client.POSITIONS), lake)
    )
    return _land_responses(
        POSITIONS, polls, positions.poll_documents, count_duplicate_polls, lake
    )


@stage
def land_predictions(
    service: Service, lines: DataFrame, lake: Lake, check_vehicles: bool = True
) -> StageReport:
    """Request predictions for every line and store each poll's responses as one document."""

    def count_without_stops(responses: DataFrame) -> int:
        return responses.filter(F.isnull("entry")).count()

    attempts = _filter_new_polls(
        PREDICTIONS, service.ask(client.PREDICTIONS, lines), lake
    )
    responses = predictions.validate_responses(attempts, check_vehicles)
    consolidate = partial(predictions.consolidate, lines=lines)
    return _land_responses(
        PREDICTIONS, responses, consolidate, count_without_stops, lake
    )


def _flatten_into_trusted(
    feed: Feed, backlog: Iterable[PendingFiles], lake: Lake
) -> StageReport:
    """Flatten and commit each batch. Input is partitioned by time, so no shuffle is needed."""
    read = written = rejected = 0
    for batch in backlog:
        with cached(feed.flatten(batch.rows, *DAY_PARTITIONS)) as validated:
            batch_read, batch_rejected = quarantine_rejected(
                validated, lake.quarantine(feed.dataset, "trusted")
            )
            written += feed.trusted(lake).append(
                screening.accepted(validated), batch.files
            )
        read = read + batch_read
        rejected = rejected + batch_rejected
    return report_stage(feed.dataset, "trusted", read, written, rejected)


@stage
def trust(feed: Feed, lake: Lake) -> StageReport:
    """Flatten new raw documents into trusted. Empty and invalid ones are also marked processed."""
    return _flatten_into_trusted(
        feed, feed.raw(lake).unprocessed(feed.trusted(lake).files()), lake
    )


def ingest_documents_to_trusted(
    feed: Feed, documents: DataFrame, lake: Lake
) -> StageReport:
    """Like `trust`, for `(file_name, captured_at, body)` documents stored outside the lake."""
    trusted_table = feed.trusted(lake)
    pending = _find_new_documents(
        documents, trusted_table, lake.quarantine(feed.dataset, "trusted")
    )
    return _flatten_into_trusted(feed, trusted_table.in_portions(pending), lake)


@stage
def promote(feed: Feed, lake: Lake) -> StageReport:
    """Copy new trusted files to refined unchanged, counting input rows during the write."""
    refined_table = feed.refined(lake)
    read = 0
    written = 0
    for rows, files in feed.trusted(lake).unprocessed(refined_table.files()):
        observation = Observation()
        written += refined_table.append(
            rows.observe(observation, F.count("*").alias("rows")), files
        )
        read += observation.get["rows"]
    return report_stage(feed.dataset, "refined", read, written)


def promote_rows(feed: Feed, trusted_rows: DataFrame, lake: Lake) -> StageReport:
    """Like `promote`, for trusted rows stored outside the lake.

    Rows that share a file name form one file, partitioned by the day of its earliest capture time.
    """
    refined_table = feed.refined(lake)
    file_stats = trusted_rows.groupBy("nome_arquivo").agg(
        F.min("captured_at").alias("first_poll"), F.count("*").alias("rows")
    )
    new_files = materialize(
        with_partition_columns(
            refined_table.without_known_files(file_stats), "first_poll"
        )
    )
    new_rows = join_with_aggregate(
        trusted_rows.to(feed.schema),
        new_files.select("nome_arquivo", *DAY_PARTITIONS),
        "nome_arquivo",
    )
    written = refined_table.append(
        new_rows.hint("rebalance", *DAY_PARTITIONS), new_files
    )
    return report_stage(
        feed.dataset, "refined", new_files.agg(F.sum("rows")).first()[0] or 0, written
    )


@stage
def load(feed: Feed, lake: Lake, warehouse: Warehouse) -> StageReport:
    """Append new refined files to the warehouse. Caching lets the count and load share a scan."""
    read = inserted = 0
    for batch in feed.refined(lake).unprocessed(warehouse.loaded_files(feed.table)):
        with cached(batch.rows) as rows:
            read, inserted = read + rows.count(), inserted + warehouse.load(
                feed.table, rows
            )
    return report_stage(feed.dataset, "warehouse", read, inserted)


def load_rows(
    feed: Feed,
    refined_rows: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    time_rule: Rule = screening.CLOCK_TIME,
) -> StageReport:
    """Like `load`, for complete files of rows whose `clock_column` is still an unvalidated string.

    By default it must be `HH:mm`; `screening.TIME_OF_DAY` also accepts the lake's `HH:mm:ss`.
    """
    new_rows = refined_rows.join(
        warehouse.loaded_files(feed.table), "nome_arquivo", "left_anti"
    )
    time_field = Field(feed.clock_column, feed.clock_column, time_rule)
    validated = screening.cast_and_validate(
        new_rows, [time_field], screening.to_json_record(*feed.table.types)
    )
    read, rejected = quarantine_rejected(
        validated, lake.quarantine(feed.dataset, "warehouse")
    )
    inserted = (
        warehouse.load(feed.table, screening.accepted(validated))
        if read > rejected
        else 0
    )
    return report_stage(feed.dataset, "warehouse", read, inserted, rejected)


def _run_downstream_stages(
    feed: Feed, lake: Lake, warehouse: Warehouse
) -> list[StageReport]:
    with configured(lake.spark, SMALL_FILES_CONF | UNCOMPRESSED_CACHE_CONF):
        return [trust(feed, lake), promote(feed, lake), load(feed, lake, warehouse)]


def poll_positions(
    service: Service, lake: Lake, warehouse: Warehouse
) -> list[StageReport]:
    """Poll vehicle positions and load them, along with any backlog, into the warehouse."""
    return [
        land_positions(service, lake),
        *_run_downstream_stages(POSITIONS, lake, warehouse),
    ]


def poll_predictions(
    service: Service, lake: Lake, warehouse: Warehouse, lines: DataFrame | None = None
) -> list[StageReport]:
    """Poll and load predictions and any backlog. `lines` defaults to the lake's raw lines file."""
    raw_report = land_predictions(
        service, read_raw_lines(lake) if lines is None else lines, lake
    )
    return [raw_report, *_run_downstream_stages(PREDICTIONS, lake, warehouse)]
