"""Expose every job as a function of `(spark, sf_dir)`, where `sf_dir` holds the input tables.

Each function runs its job against a new lake and warehouse in the cluster's shared folder, replays
the recorded `api_responses` instead of calling the API, and returns the output read from storage.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.operators import predictions, screening
from buslake.operators import ridership as ridership_ops
from buslake.plans import (
    catalogues,
    chains,
    compaction,
    gtfs,
    live_map,
    ridership,
    snapshots,
    timetable,
    todos,
    tracks,
)
from buslake.plans.catalogues import Catalogue
from buslake.session import materialize, new_scratch_path
from buslake.sources import client, sheets
from buslake.sources.service import RecordedService
from buslake.sources.tables import read_table, read_tables
from buslake.storage import warehouse as tables
from buslake.storage.lake import Lake
from buslake.storage.warehouse import ParquetWarehouse, Table, Warehouse


def _recorded_service(spark: SparkSession, sf_dir: str) -> RecordedService:
    return RecordedService(read_table(spark, sf_dir, "api_responses"))


def _read_ridership_files(
    spark: SparkSession, sf_dir: str, extension: str
) -> DataFrame:
    files_df = read_table(spark, sf_dir, "ridership_files")
    return files_df.filter(F.col("file_name").endswith(extension))


def _run_job_and_read_table(
    spark: SparkSession,
    table: Table,
    job: Callable,
    source: object,
    **options: DataFrame
) -> DataFrame:
    warehouse = ParquetWarehouse.scratch(spark)
    job(source, Lake.scratch(spark), warehouse, **options)
    return warehouse.read(table)


def lines_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the weekly line catalogue refresh and return the warehouse table."""
    return _run_job_and_read_table(
        spark, tables.LINES, catalogues.refresh_lines, _recorded_service(spark, sf_dir)
    )


def stops_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the weekly stop catalogue refresh and return the warehouse table."""
    return _run_job_and_read_table(
        spark, tables.STOPS, catalogues.refresh_stops, _recorded_service(spark, sf_dir)
    )


def line_stops_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stops of every line in the lines file and return the warehouse table."""
    service = _recorded_service(spark, sf_dir)
    lines_df = read_table(spark, sf_dir, "bus_lines")
    return _run_job_and_read_table(
        spark, tables.LINE_STOPS, catalogues.refresh_line_stops, service, lines=lines_df
    )


def positions_poll_to_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every recorded vehicle position poll and return the warehouse table."""
    return _run_job_and_read_table(
        spark,
        tables.POSITIONS,
        snapshots.poll_positions,
        _recorded_service(spark, sf_dir),
    )


def predictions_poll_to_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every recorded arrival prediction poll and return the warehouse table."""
    service = _recorded_service(spark, sf_dir)
    lines_df = read_table(spark, sf_dir, "bus_lines")
    return _run_job_and_read_table(
        spark, tables.PREDICTIONS, snapshots.poll_predictions, service, lines=lines_df
    )


def ridership_workbooks_to_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every ridership workbook and return the warehouse table."""
    workbooks_df = _read_ridership_files(spark, sf_dir, ".xls")
    return _run_job_and_read_table(
        spark, tables.RIDERSHIP, ridership.ingest_files, workbooks_df
    )


def completed_titles_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the titles of completed to-do records and return them with their surrogate keys."""
    return _run_job_and_read_table(
        spark,
        tables.TODOS,
        todos.load_completed_titles,
        _recorded_service(spark, sf_dir),
    )


def gtfs_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the static GTFS feed and return its typed agencies, calendars and fares."""
    lake = Lake.scratch(spark)
    gtfs.ingest_feed(read_table(spark, sf_dir, "gtfs_text"), lake)
    return gtfs.read_feed(lake)


def _count_warehouse_rows(warehouse: Warehouse, count_column: str) -> DataFrame:
    count_dfs = [
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias(count_column)
        )
        for table in chains.PIPELINES.values()
    ]
    return materialize(reduce(DataFrame.union, count_dfs))


def all_chains_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all six pipelines twice and return each warehouse table's row count after each run."""
    lake = Lake.scratch(spark)
    warehouse = ParquetWarehouse.scratch(spark)
    sources = _recorded_service(spark, sf_dir), _read_ridership_files(
        spark, sf_dir, ".xls"
    )
    chains.run_pipelines(lake, warehouse, *sources)
    first_run_df = _count_warehouse_rows(warehouse, "first_run_rows")
    chains.run_pipelines(lake, warehouse, *sources)
    return first_run_df.join(
        _count_warehouse_rows(warehouse, "second_run_rows"), "table_name"
    )


def chain_stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the read, kept, rejected, skipped and written counts for every pipeline stage."""
    sources = _recorded_service(spark, sf_dir), _read_ridership_files(
        spark, sf_dir, ".xls"
    )
    reports = chains.run_pipelines(
        Lake.scratch(spark), ParquetWarehouse.scratch(spark), *sources
    )
    return spark.createDataFrame(reports)


def positions_to_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land position documents, named and partitioned by local time, and return their metadata."""
    lake = Lake.scratch(spark)
    snapshots.land_positions(_recorded_service(spark, sf_dir), lake)
    body_chars = F.length("body").cast("bigint").alias("body_chars")
    raw_df = snapshots.POSITIONS.raw(lake).read()
    return raw_df.select(
        "file_name", *snapshots.HOUR_PARTITIONS, "captured_at", body_chars
    )


def predictions_to_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land consolidated prediction documents and return stop and vehicle counts per entry."""
    lake = Lake.scratch(spark)
    lines_df = read_table(spark, sf_dir, "bus_lines")
    snapshots.land_predictions(
        _recorded_service(spark, sf_dir), lines_df, lake, check_vehicles=False
    )
    return predictions.summarize_entries(snapshots.PREDICTIONS.raw(lake).read())


def positions_to_trusted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the raw position documents and return the trusted rows."""
    lake = Lake.scratch(spark)
    feed = snapshots.POSITIONS
    snapshots.ingest_documents_to_trusted(
        feed, read_table(spark, sf_dir, "position_files"), lake
    )
    return feed.trusted(lake).read().select(*feed.table.types)


def predictions_to_trusted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the raw prediction documents and return the trusted rows with local GPS fix times."""
    lake = Lake.scratch(spark)
    feed = snapshots.PREDICTIONS
    snapshots.ingest_documents_to_trusted(
        feed, read_table(spark, sf_dir, "prediction_files"), lake
    )
    return (
        feed.trusted(lake).read().select(*feed.table.types, "horario_localizacao_local")
    )


def snapshot_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the position history into a few large files per day and return daily stats."""
    lake = Lake.scratch(spark)
    feed = snapshots.POSITIONS
    feed.refined(lake).append(
        snapshots.with_partition_columns(read_table(spark, sf_dir, "vehicle_positions"))
    )
    return compaction.compact_refined(feed, lake)


def clean_vehicle_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated GPS fixes from both feeds, excluding invalid fixes and speed outliers."""
    lake = Lake.scratch(spark)
    feed_dfs = read_tables(spark, sf_dir, "vehicle_positions", "arrival_predictions")
    tracks.rebuild_tracks(*feed_dfs, lake)
    return tracks.read_tracks(lake)


def observed_timetable_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the observed timetable as a static GTFS feed and read back each trip's stop times."""
    export_path = new_scratch_path(spark, "timetable")
    positions_df, line_stops_df = read_tables(
        spark, sf_dir, "vehicle_positions", "line_stops"
    )
    timetable.export_timetable(positions_df, line_stops_df, export_path)
    return timetable.read_calls(spark, export_path)


def vehicle_last_position_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert positions one day at a time and return each vehicle's latest position."""
    lake = Lake.scratch(spark)
    live_map.upsert_by_day(read_table(spark, sf_dir, "vehicle_positions"), lake)
    return live_map.last_positions_table(lake).read()


def lines_to_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the line search results and return the raw lines file as strings."""
    lake = Lake.scratch(spark)
    catalogues.land_sweep(
        catalogues.LINES, client.LINE_SEARCH, _recorded_service(spark, sf_dir), lake
    )
    return catalogues.LINES.raw(lake).drop("row_no")


def stops_to_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the stop search results and return the raw stops file as strings."""
    lake = Lake.scratch(spark)
    catalogues.land_sweep(
        catalogues.STOPS, client.STOP_SEARCH, _recorded_service(spark, sf_dir), lake
    )
    return catalogues.STOPS.raw(lake).drop("row_no")


def line_stops_to_trusted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trusted line stops, including the direction and address dropped in refined."""
    lake = Lake.scratch(spark)
    lines_df = read_table(spark, sf_dir, "bus_lines")
    catalogues.land_line_stops(_recorded_service(spark, sf_dir), lines_df, lake)
    catalogues.trust(catalogues.LINE_STOPS, lake)
    return catalogues.LINE_STOPS.trusted(lake)


def _refine_catalogue(catalogue: Catalogue, records_df: DataFrame) -> DataFrame:
    lake = Lake.scratch(records_df.sparkSession)
    catalogues.land_records(catalogue, records_df, lake)
    catalogues.trust(catalogue, lake)
    catalogues.refine(catalogue, lake)
    return catalogue.refined(lake)


def lines_to_refined(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated lines from the raw lines file, with their route signs."""
    return _refine_catalogue(catalogues.LINES, read_table(spark, sf_dir, "bus_lines"))


def stops_to_refined(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw stops with the warehouse's column names and their text values preserved."""
    return _refine_catalogue(catalogues.STOPS, read_table(spark, sf_dir, "bus_stops"))


def line_stops_to_refined(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw line stops without direction and address, keeping duplicates."""
    return _refine_catalogue(
        catalogues.LINE_STOPS, read_table(spark, sf_dir, "line_stops")
    )


def workbook_manifest(
    spark: SparkSession,
    sf_dir: str,
    years: tuple[int, ...] = (2024,),
    base_url: str = "https://files.example/passageiros",
) -> DataFrame:
    """Return the monthly workbooks to fetch for every folder, with the fetch count for each."""
    files_df = read_table(spark, sf_dir, "ridership_files")
    fetch_stats_df = files_df.groupBy("folder", "file_name").agg(
        F.count("*").alias("versions"), F.max("fetched_at").alias("last_fetched_at")
    )
    manifest_df = sheets.build_monthly_manifest(files_df, years, base_url)
    return (
        manifest_df.join(fetch_stats_df, ["folder", "file_name"], "left")
        .fillna({"versions": 0})
        .select(*manifest_df.columns, "versions", "last_fetched_at")
    )


def ridership_to_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the workbooks to raw CSV and return the outcome, header and row count of each."""
    lake = Lake.scratch(spark)
    workbooks_df = _read_ridership_files(spark, sf_dir, ".xls")
    sheets_df = ridership.open_sheets(workbooks_df, lake, require_headers=False)
    return ridership.land_sheets(sheets_df, lake)


def ridership_to_trusted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the typed rows of each monthly CSV's latest version, regardless of column order."""
    lake = Lake.scratch(spark)
    sheets_df = ridership.open_sheets(
        _read_ridership_files(spark, sf_dir, ".csv"), lake
    )
    latest_df, _ = ridership.split_latest_and_superseded(sheets_df)
    ridership.trust(
        ridership.extract_text_rows(latest_df),
        ridership.get_distinct_files(latest_df),
        lake,
    )
    return ridership.trusted(lake).read().drop("ano", "mes")


def ridership_to_refined(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return typed network-wide ridership rows with route signs and their source file's month."""
    lake = Lake.scratch(spark)
    ridership.ingest_rows(read_table(spark, sf_dir, "ridership_rows"), lake)
    typed_columns = screening.target_names(ridership_ops.FIELDS)
    return (
        ridership.refined(lake)
        .read()
        .select(*typed_columns, "letreiro", "ano", "mes", "nome_arquivo")
    )


def ridership_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the warehouse's initial load with the lake's latest version of reissued months."""
    lake = Lake.scratch(spark)
    warehouse = ParquetWarehouse.scratch(spark)
    sheets_df = ridership.open_sheets(
        _read_ridership_files(spark, sf_dir, ".csv"), lake
    )
    versions_df = screening.accepted(sheets_df)
    earliest_ids_df = ridership_ops.get_earliest_versions(versions_df).select("file_id")
    for join_type in ("left_semi", "left_anti"):
        batch_df = materialize(sheets_df.join(earliest_ids_df, "file_id", join_type))
        ridership.ingest_sheets(batch_df, lake, warehouse)
    return ridership.compare_with_warehouse(versions_df, lake, warehouse)
