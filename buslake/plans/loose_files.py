"""Import a lake written by another tool, with one JSON file per poll."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.functions import clock, names
from buslake.plans.snapshots import (
    POSITIONS,
    PREDICTIONS,
    Feed,
    ingest_documents_to_trusted,
)
from buslake.plans.stages import StageReport, run_concurrently
from buslake.session import SMALL_FILES_CONF, configured
from buslake.sources import folders
from buslake.storage.files import exists
from buslake.storage.lake import Lake

_FEEDS = (POSITIONS, PREDICTIONS)


def store_file_listing(root: str, lake: Lake) -> DataFrame:
    """List the files under `root` and save the result to the audit area for the listing audits."""
    with configured(lake.spark, SMALL_FILES_CONF):
        return lake.publish("lake-objects", folders.list_objects(lake.spark, root))


def import_raw_folder(raw_folder: str, lake: Lake) -> list[StageReport]:
    """Ingest both feeds' new files into the trusted layer, partitioned by their folder's date.

    Source files are not modified. Empty and invalid files are also marked as processed, so reruns
    are idempotent.
    """

    def import_feed(feed: Feed) -> list[StageReport]:
        documents_df = folders.read_documents(
            lake.spark, f"{raw_folder}/{feed.dataset}"
        )
        partition_columns = {
            name: F.coalesce(names.partition_from_path(F.col("path"), name), fallback)
            for name, fallback in clock.partition_values("captured_at").items()
        }
        return [
            ingest_documents_to_trusted(
                feed, documents_df.withColumns(partition_columns), lake
            )
        ]

    available_feeds = [
        feed for feed in _FEEDS if exists(lake.spark, f"{raw_folder}/{feed.dataset}")
    ]
    with configured(lake.spark, SMALL_FILES_CONF):
        return run_concurrently(
            lake.spark, [partial(import_feed, feed) for feed in available_feeds]
        )


def _get_feed_file_outcomes(feed: Feed, lake: Lake) -> DataFrame:
    trusted_table = feed.trusted(lake)
    rejected_df = lake.quarantine(feed.dataset, "trusted").read()
    grouped_by_file = trusted_table.read().groupBy("nome_arquivo")
    file_stats_df = grouped_by_file.agg(
        F.count("*").alias("trusted_rows"),
        F.count_distinct("prefixo_veiculo").alias("vehicles"),
        F.max("horario_localizacao").alias("last_fix"),
    )
    malformed_df = (
        rejected_df.filter("reason IN ('bad_json', 'bad_structure')")
        .groupBy("source")
        .count()
    )
    outcome = (
        F.when(F.isnotnull("trusted_rows"), "imported")
        .when(F.isnotnull("void"), "quarantined")
        .otherwise("empty")
    )
    return (
        trusted_table.files()
        .join(file_stats_df, "nome_arquivo", "left")
        .join(malformed_df.toDF("nome_arquivo", "void"), "nome_arquivo", "left")
        .select(
            F.lit(feed.dataset).alias("dataset"),
            F.regexp_replace("nome_arquivo", r"\.parquet\z", ".json").alias(
                "file_name"
            ),
            outcome.alias("outcome"),
            *file_stats_df.columns[1:],
        )
        .fillna(0, ["trusted_rows", "vehicles"])
    )


def get_file_outcomes(lake: Lake) -> DataFrame:
    """Return the import outcome and trusted-layer stats for every processed file in both feeds."""
    return reduce(
        DataFrame.union, [_get_feed_file_outcomes(feed, lake) for feed in _FEEDS]
    )
