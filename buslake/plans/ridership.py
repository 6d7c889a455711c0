"""Monthly ridership pipeline, from published workbooks or CSV files to the warehouse.

A month may be republished with different figures. The lake holds the latest version, while the
warehouse keeps the first version that had at least one valid row.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buslake.functions import names
from buslake.operators import ridership, screening
from buslake.operators.skew import broadcast_if_small
from buslake.plans.stages import (
    StageReport,
    report_stage,
    quarantine_rejected,
    stage,
    count_total_and_rejected,
)
from buslake.session import cached, checkpoint, materialize
from buslake.sources import sheets as sheet_source
from buslake.sources.client import HttpTransport, Transport
from buslake.storage.batches import AppendTable, CommitLog, VersionedTable
from buslake.storage.files import create_empty_df
from buslake.storage.lake import Lake
from buslake.storage.monthly import MonthlyCsv, MonthlyParquet
from buslake.storage.warehouse import RIDERSHIP, Warehouse

DATASET = "transporte-passageiros"

_FILE = ["ano", "mes", "nome_arquivo"]


def raw(lake: Lake) -> MonthlyCsv:
    """Return the raw table: the latest version of each file as CSV, with all its columns."""
    return MonthlyCsv(lake.spark, f"{lake.raw}/{DATASET}")


def trusted(lake: Lake) -> MonthlyParquet:
    """Return the trusted table, which holds the eight typed ridership columns."""
    schema = StructType(
        [field for field in RIDERSHIP.schema if field.name != "letreiro"]
    )
    return MonthlyParquet(lake.spark, f"{lake.trusted}/{DATASET}", schema)


def refined(lake: Lake) -> MonthlyParquet:
    """Return the refined table, which adds the route sign to the typed rows."""
    return MonthlyParquet(lake.spark, f"{lake.refined}/{DATASET}", RIDERSHIP.schema)


def _seen_versions_table(lake: Lake) -> AppendTable:
    """Return the table of versions seen by completed runs, including unchanged republications."""
    schema_ddl = """
        nome_arquivo string, fetched_at timestamp, file_id bigint, digest string,
        source_digest string"""
    return AppendTable(
        lake.spark, f"{lake.audit}/issues/{DATASET}", StructType.fromDDL(schema_ddl)
    )


def _pending_files_table(lake: Lake) -> VersionedTable:
    """Return the table of files that the last run marked for rewriting."""
    schema = StructType.fromDDL("ano string, mes string, nome_arquivo string")
    return VersionedTable(lake.spark, f"{lake.audit}/pending/{DATASET}", schema)


def fetch_workbooks(
    folders: DataFrame,
    years: Sequence[int],
    base_url: str,
    transport_factory: Callable[[], Transport] = HttpTransport,
) -> DataFrame:
    """Download every folder's monthly workbooks, skipping the months that are not published."""
    manifest = sheet_source.build_monthly_manifest(folders, years, base_url)
    downloads = sheet_source.download_files(manifest, transport_factory)
    requested, found = downloads.agg(
        F.count("*"), F.count_if(F.col("http_status") == 200)
    ).first()
    report_stage(DATASET, "fetch", requested, found, requested - found)
    published = downloads.filter(F.isnotnull("file_bytes"))
    return published.select(
        "file_id", "folder", "file_name", "fetched_at", "file_bytes"
    )


@stage
def open_sheets(
    files: DataFrame, lake: Lake, require_headers: bool = True
) -> DataFrame:
    """Decode and validate each file version once. Unreadable ones are quarantined, not dropped."""
    hashed_files = files.withColumn("source_digest", ridership.source_digest())
    decoded = ridership.with_file_identifiers(sheet_source.decode_sheets(hashed_files))
    sheets = checkpoint(ridership.validate_sheets(decoded, require_headers))
    lake.quarantine(DATASET, "raw").keep(sheets)
    return sheets


def split_latest_and_superseded(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the readable sheets into each file's latest version and its superseded versions.

    Only version metadata is ranked, to avoid shuffling the sheet contents.
    """
    readable = screening.accepted(sheets)
    latest_ids = materialize(ridership.get_latest_versions(readable).select("file_id"))
    return readable.join(latest_ids, "file_id", "left_semi"), readable.join(
        latest_ids, "file_id", "left_anti"
    )


def land_sheets(sheets: DataFrame, lake: Lake) -> DataFrame:
    """Write each file's latest readable version to raw and return the outcome of every sheet."""
    current, superseded = split_latest_and_superseded(sheets)
    raw(lake).replace(current)
    header = F.array_join(F.array_remove("header", ""), "|").alias("header")
    sheets_by_outcome = {
        "landed": current,
        "replaced": superseded,
        "unreadable": screening.rejected(sheets),
    }
    outcome_dfs = [
        df.select(
            "file_id",
            "ano",
            "mes",
            F.lit(outcome).alias("outcome"),
            header,
            "row_count",
        )
        for outcome, df in sheets_by_outcome.items()
    ]
    return reduce(DataFrame.union, outcome_dfs)


def extract_text_rows(sheets: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Extract the eight ridership columns from each sheet as strings."""
    return sheet_source.parse_sheet_rows(
        sheets.select("content", *_FILE, *passthrough_columns), ridership.HEADERS
    )


def get_distinct_files(rows: DataFrame) -> DataFrame:
    """Return the distinct monthly files that the given sheets or rows belong to."""
    return materialize(rows.select(_FILE).distinct())


@stage
def trust(rows: DataFrame, files: DataFrame, lake: Lake) -> StageReport:
    """Cast the text rows, quarantine invalid ones, and overwrite the given files in trusted."""
    with cached(ridership.validate_rows(rows)) as validated:
        read, rejected = quarantine_rejected(
            validated, lake.quarantine(DATASET, "trusted")
        )
        written = trusted(lake).replace(screening.accepted(validated), files)
    return report_stage(DATASET, "trusted", read, written, rejected)


@stage
def _refine(files: DataFrame, typed: StageReport, lake: Lake) -> StageReport:
    """Overwrite the files in refined from trusted, reusing its write count as the input count."""
    written = refined(lake).replace(ridership.refine(trusted(lake).read(files)), files)
    return report_stage(DATASET, "refined", typed.written, written)


def _write_trusted_and_refined(
    rows: DataFrame, files: DataFrame, lake: Lake
) -> list[StageReport]:
    trusted_report = trust(rows, files, lake)
    return [trusted_report, _refine(files, trusted_report, lake)]


def _get_earliest_valid_rows(superseded: DataFrame, lake: Lake) -> DataFrame:
    """Return the valid rows of each file's earliest superseded version that has any."""
    validated = materialize(
        ridership.validate_rows(extract_text_rows(superseded, "file_id", "fetched_at"))
    )
    quarantine_rejected(validated, lake.quarantine(DATASET, "trusted"))
    valid_rows = ridership.refine(screening.accepted(validated))
    versions = valid_rows.select("nome_arquivo", "file_id", "fetched_at").distinct()
    earliest_versions = ridership.get_earliest_versions(versions)
    return valid_rows.join(earliest_versions, "file_id", "left_semi").select(
        *RIDERSHIP.types
    )


@stage
def load(
    lake: Lake, warehouse: Warehouse, superseded: DataFrame | None = None
) -> StageReport:
    """Append the refined files missing from the warehouse, whether or not the lake has changed.

    The warehouse is queried directly, so a new, truncated or partly deleted table is backfilled.
    Each file is loaded in its first valid version: the refined one, unless a `superseded` sheet
    from the same run has a valid row.
    """
    loaded_files = materialize(warehouse.loaded_files(RIDERSHIP))
    earliest_rows = create_empty_df(lake.spark, RIDERSHIP.schema)
    if superseded is not None:
        earliest_rows = materialize(_get_earliest_valid_rows(superseded, lake))
    excluded_files = loaded_files.union(earliest_rows.select("nome_arquivo").distinct())
    refined_rows = refined(lake).read(without=excluded_files).select(*RIDERSHIP.types)
    with cached(
        refined_rows.unionByName(
            earliest_rows.join(loaded_files, "nome_arquivo", "left_anti")
        )
    ) as new_rows:
        read = new_rows.count()
        inserted = (
            warehouse.load(RIDERSHIP, new_rows.dropna(subset="nome_arquivo"))
            if read
            else 0
        )
    return report_stage(DATASET, "warehouse", read, inserted)


def ingest_files(
    files: DataFrame, lake: Lake, warehouse: Warehouse
) -> list[StageReport]:
    """Ingest files with the `ridership_files` schema through the lake into the warehouse.

    A version that is byte-identical to one ingested by a completed run is skipped without decoding.
    """
    seen_digests = (
        _seen_versions_table(lake)
        .read()
        .filter(F.isnotnull("nome_arquivo"))
        .select("source_digest")
    )
    digest_matches = ridership.source_digest() == F.col("source_digest")
    seen_digests = broadcast_if_small(seen_digests, seen_digests.count())
    sheets = open_sheets(files.join(seen_digests, digest_matches, "left_anti"), lake)
    return ingest_sheets(
        sheets,
        lake,
        warehouse,
        files.join(seen_digests, digest_matches, "left_semi").count(),
    )


@stage
def _land(
    sheets: DataFrame, current: DataFrame, unopened: int, lake: Lake
) -> StageReport:
    opened, unreadable = count_total_and_rejected(sheets)
    skipped_sheets = screening.accepted(sheets).join(
        current.select("file_id"), "file_id", "left_anti"
    )
    written = raw(lake).replace(current)
    skipped = skipped_sheets.count() + unopened
    return report_stage(DATASET, "raw", opened + unopened, written, unreadable, skipped)


def ingest_sheets(
    sheets: DataFrame, lake: Lake, warehouse: Warehouse, unopened: int = 0
) -> list[StageReport]:
    """Ingest sheets decoded by `open_sheets`, reporting `unopened` additional files as skipped.

    Only files that changed since the last completed run are rewritten. If the previous run was
    interrupted, its pending files are reprocessed from the raw layer, even if they are not in the
    current input.
    """
    seen_versions = _seen_versions_table(lake)
    pending_files = _pending_files_table(lake)
    run_log = CommitLog(lake.spark, f"{lake.audit}/runs/{DATASET}")
    seen_versions.log.publish_ready()
    newer_versions = materialize(
        ridership.filter_newer_versions(sheets, seen_versions.read())
    )
    changed_sheets = sheets.join(
        newer_versions.filter("changed"), "file_id", "left_semi"
    )
    current, superseded = split_latest_and_superseded(changed_sheets)
    sheets_to_parse = current
    is_resuming = run_log.was_interrupted()
    with run_log.batch():
        changed_files = current.select(_FILE)
        pending_count = pending_files.replace(
            changed_files.union(pending_files.read()).distinct()
            if is_resuming
            else changed_files
        )
        reports, files = [_land(sheets, current, unopened, lake)], pending_files.read()
        if is_resuming:
            sheets_to_parse = raw(lake).read(files)
        if pending_count:
            reports += _write_trusted_and_refined(
                extract_text_rows(sheets_to_parse), files, lake
            )
        reports.append(load(lake, warehouse, superseded if pending_count else None))
        seen_versions.append(newer_versions)
    return reports


def ingest_rows(rows: DataFrame, lake: Lake) -> list[StageReport]:
    """Ingest text rows with the `ridership_rows` schema into trusted and refined."""
    file_name = F.col("file_name")
    period_columns = names.period_from_name(file_name, "csv")
    files = materialize(
        rows.select(file_name)
        .distinct()
        .withColumns(
            {**period_columns, "nome_arquivo": names.parquet_name(file_name, "csv")}
        )
    )
    return _write_trusted_and_refined(rows.join(files, "file_name"), files, lake)


def compare_with_warehouse(
    versions: DataFrame, lake: Lake, warehouse: Warehouse
) -> DataFrame:
    """Reconcile row counts and passenger totals between lake and warehouse, per monthly file."""

    def aggregate_by_file(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy("nome_arquivo").agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum("passtot").alias(f"{prefix}_passengers"),
        )

    metric_columns = [
        "lake_rows",
        "warehouse_rows",
        "lake_passengers",
        "warehouse_passengers",
    ]
    is_stale = (F.col("lake_rows") != F.col("warehouse_rows")) | (
        F.col("lake_passengers") != F.col("warehouse_passengers")
    )
    return (
        versions.groupBy("folder", "file_name", "nome_arquivo")
        .agg(F.count("*").alias("versions"))
        .join(aggregate_by_file(refined(lake).read(), "lake"), "nome_arquivo", "left")
        .join(
            aggregate_by_file(warehouse.read(RIDERSHIP), "warehouse"),
            "nome_arquivo",
            "left",
        )
        .fillna(0, metric_columns)
        .select(
            "folder", "file_name", "versions", *metric_columns, is_stale.alias("stale")
        )
    )
