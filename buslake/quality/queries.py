"""Data quality audits. Each takes `(spark, sf_dir)`, where `sf_dir` is the input table directory."""

from pyspark.sql import DataFrame, SparkSession

from buslake.plans import ridership as ridership_plan
from buslake.plans.snapshots import POSITIONS, PREDICTIONS, Feed
from buslake.quality import answers, feeds, listings, raw_files, ridership
from buslake.session import checkpoint
from buslake.sources import client
from buslake.sources.service import RecordedService, replay_requests
from buslake.sources.tables import read_table, read_tables
from buslake.storage.lake import Lake


def _quarantine_rejects(validated_df: DataFrame, feed: Feed) -> DataFrame:
    checkpointed_df = checkpoint(validated_df)
    quarantine = Lake.scratch(validated_df.sparkSession).quarantine(
        feed.dataset, "trusted"
    )
    quarantine.keep(checkpointed_df, "file_name")
    return checkpointed_df.drop("record")


def position_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each raw position file and quarantine the full contents of invalid ones."""
    audit_df = raw_files.audit_positions(read_table(spark, sf_dir, "position_files"))
    return _quarantine_rejects(audit_df, POSITIONS).drop("reason")


def position_vehicle_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List vehicles skipped during flattening with their missing keys, and quarantine their raw JSON."""
    skipped_df = raw_files.find_skipped_vehicles(
        read_table(spark, sf_dir, "position_files")
    )
    return _quarantine_rejects(skipped_df, POSITIONS)


def prediction_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each raw prediction file and quarantine the full contents of invalid ones."""
    audit_df = raw_files.audit_predictions(
        read_table(spark, sf_dir, "prediction_files")
    )
    return _quarantine_rejects(audit_df, PREDICTIONS).drop("reason")


def prediction_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first three predictions of each raw file."""
    return raw_files.preview_predictions(read_table(spark, sf_dir, "prediction_files"))


def fetch_outcomes(
    spark: SparkSession, sf_dir: str, token: str | None = None
) -> DataFrame:
    """Replay each recorded request with the live client's retry policy and return its outcome."""
    return answers.get_request_outcomes(
        replay_requests(read_table(spark, sf_dir, "api_responses"), token)
    )


def search_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each search term's contribution to the line and stop catalogues."""
    service = RecordedService(read_table(spark, sf_dir, "api_responses"))
    responses_df = service.ask(client.LINE_SEARCH).union(
        service.ask(client.STOP_SEARCH)
    )
    return answers.summarize_search_terms(responses_df)


def line_catalogue_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the catalogue lines that this week's refresh will add, remove or change."""
    bus_lines_df, responses_df = read_tables(
        spark, sf_dir, "bus_lines", "api_responses"
    )
    return answers.diff_line_catalogue(
        bus_lines_df, RecordedService(responses_df).ask(client.LINE_SEARCH)
    )


def lake_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the lake's data files by layer, dataset and partition."""
    return listings.build_inventory(read_table(spark, sf_dir, "lake_objects"))


def unprocessed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the files that each lake stage has not processed yet."""
    return listings.find_unprocessed_files(read_table(spark, sf_dir, "lake_objects"))


def partition_key_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a plan to move files out of partition paths with duplicated or shifted prefixes."""
    return listings.build_repair_plan(read_table(spark, sf_dir, "lake_objects"))


def ridership_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List ridership values that violate the warehouse schema and quarantine their rows."""
    ridership_df = read_table(spark, sf_dir, "ridership_rows")
    quarantine = Lake.scratch(spark).quarantine(ridership_plan.DATASET, "trusted")
    ridership.quarantine_and_reconcile(ridership_df, quarantine)
    return ridership.find_invalid_values(ridership_df)


def ridership_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count anomalous rows that would load without error, per monthly file."""
    return ridership.count_anomalies_per_file(
        read_table(spark, sf_dir, "ridership_rows")
    )


def orphan_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find line and stop codes in the fact tables that are missing from the catalogues."""
    table_names = ("vehicle_positions", "arrival_predictions", "line_stops")
    tables = {name: read_table(spark, sf_dir, name) for name in table_names}
    return feeds.find_orphan_references(
        tables, *read_tables(spark, sf_dir, "bus_lines", "bus_stops")
    )


def feed_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report GPS fix lag and counts of stale and duplicate fixes, per line and day."""
    return feeds.compute_freshness(read_table(spark, sf_dir, "vehicle_positions"))


def poll_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the time ranges in which a feed delivered no rows."""
    positions_df, predictions_df = read_tables(
        spark, sf_dir, "vehicle_positions", "arrival_predictions"
    )
    return feeds.poll_gaps({"positions": positions_df, "predictions": predictions_df})


def route_sign_crosswalk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare route coverage across the catalogue, position and ridership datasets."""
    return feeds.build_sign_crosswalk(
        *read_tables(spark, sf_dir, "bus_lines", "vehicle_positions", "ridership_rows")
    )
