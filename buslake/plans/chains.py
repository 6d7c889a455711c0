"""Entry point for the six source-to-warehouse pipelines."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from buslake.plans import catalogues, ridership, snapshots
from buslake.plans.stages import StageReport, run_concurrently
from buslake.session import UNCOMPRESSED_CACHE_CONF, SMALL_FILES_CONF, configured
from buslake.sources.service import Service
from buslake.storage import warehouse as tables
from buslake.storage.lake import Lake
from buslake.storage.warehouse import Warehouse

PIPELINES = {
    "lines": tables.LINES,
    "stops": tables.STOPS,
    "line_stops": tables.LINE_STOPS,
    "positions": tables.POSITIONS,
    "predictions": tables.PREDICTIONS,
    "ridership": tables.RIDERSHIP,
}


def run_pipelines(
    lake: Lake,
    warehouse: Warehouse,
    service: Service | None = None,
    ridership_files: DataFrame | None = None,
    only: Collection[str] = PIPELINES,
) -> list[StageReport]:
    """Run all pipelines, or those named in `only`, and return a report for every stage.

    The lines pipeline runs first because line stops and predictions read the raw lines file. The
    other five are independent and run concurrently. A failed stage raises, and no further stages
    start in any pipeline.
    """
    jobs = {
        "lines": (catalogues.refresh_lines, service),
        "stops": (catalogues.refresh_stops, service),
        "line_stops": (catalogues.refresh_line_stops, service),
        "positions": (snapshots.poll_positions, service),
        "predictions": (snapshots.poll_predictions, service),
        "ridership": (ridership.ingest_files, ridership_files),
    }
    if unknown := set(only) - set(PIPELINES):
        raise ValueError(f"unknown chains: {', '.join(sorted(unknown))}")
    if missing_source := [name for name in only if jobs[name][1] is None]:
        raise ValueError(f"no source given for: {', '.join(missing_source)}")

    def run_selected(names: Collection[str]) -> list[StageReport]:
        pipelines = [
            partial(*jobs[name], lake, warehouse) for name in names if name in only
        ]
        return run_concurrently(lake.spark, pipelines)

    first, *remaining = PIPELINES
    # Set the config here too, or the first feed to finish would reset it while the other still runs.
    with configured(lake.spark, SMALL_FILES_CONF | UNCOMPRESSED_CACHE_CONF):
        return run_selected([first]) + run_selected(remaining)
