"""Weekly full refreshes of the line, stop and line-stop catalogues.

Every stage overwrites its output, so reruns are idempotent. A failed stage raises, which prevents
downstream stages from running on stale data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.operators import catalogues, screening
from buslake.operators.screening import Field
from buslake.plans.stages import (
    StageReport,
    count_duplicates,
    report_stage,
    quarantine_rejected,
    stage,
)
from buslake.session import cached
from buslake.sources import client
from buslake.sources.service import Service
from buslake.storage import files
from buslake.storage import warehouse as tables
from buslake.storage.lake import Lake
from buslake.storage.warehouse import Table, Warehouse


class EmptyResponseError(RuntimeError):
    """Raised when the API returns no valid records. The previous catalogue is left in place."""


@dataclass(frozen=True)
class Catalogue:
    """A catalogue's schemas, transformation and readers for each layer."""

    dataset: str
    raw_columns: Sequence[str]
    fields: Sequence[Field]
    refine: Callable[[DataFrame], DataFrame]
    table: Table
    distinct: bool = False

    def raw(self, lake: Lake) -> DataFrame:
        """Read the raw CSV file as strings, with the row order in `row_no`."""
        return files.read_csv(
            lake.spark, f"{lake.raw}/{self.dataset}", self.raw_columns
        )

    def has_records(self, lake: Lake) -> bool:
        """Return whether the raw layer contains records from a previous run."""
        raw_exists = files.exists(lake.spark, f"{lake.raw}/{self.dataset}")
        return raw_exists and not self.raw(lake).isEmpty()

    def trusted(self, lake: Lake) -> DataFrame:
        """Read the typed rows from the trusted layer."""
        return lake.spark.read.parquet(f"{lake.trusted}/{self.dataset}")

    def refined(self, lake: Lake) -> DataFrame:
        """Read the refined layer with the warehouse table's schema."""
        return lake.spark.read.schema(self.table.schema).parquet(
            f"{lake.refined}/{self.dataset}"
        )


LINES = Catalogue(
    "linhas",
    catalogues.LINE_KEYS,
    catalogues.LINE_FIELDS,
    catalogues.refine_lines,
    tables.LINES,
    distinct=True,
)
STOPS = Catalogue(
    "paradas",
    catalogues.STOP_KEYS,
    catalogues.STOP_FIELDS,
    catalogues.refine_stops,
    tables.STOPS,
)
LINE_STOPS = Catalogue(
    "paradas-por-linha",
    screening.source_names(catalogues.LINE_STOP_FIELDS),
    catalogues.LINE_STOP_FIELDS,
    catalogues.refine_line_stops,
    tables.LINE_STOPS,
)


def land_records(catalogue: Catalogue, records_df: DataFrame, lake: Lake) -> int:
    """Overwrite a catalogue's raw CSV file and return the number of records written."""
    boolean_columns = [name for name, dtype in records_df.dtypes if dtype == "boolean"]
    formatted_booleans = {
        name: F.initcap(F.col(name).cast("string")) for name in boolean_columns
    }
    csv_df = records_df.withColumns(formatted_booleans).select(*catalogue.raw_columns)
    return files.replace_csv(csv_df, f"{lake.raw}/{catalogue.dataset}")


def _land_responses(
    catalogue: Catalogue, validated_df: DataFrame, records_df: DataFrame, lake: Lake
) -> tuple[int, int, int]:
    """Land records built from validated responses; return the read, rejected and written counts."""
    quarantine = lake.quarantine(catalogue.dataset, "raw")
    read_count, rejected_count = quarantine_rejected(
        validated_df, quarantine, F.lit("service")
    )
    if read_count == rejected_count and catalogue.has_records(lake):
        raise EmptyResponseError(f"no usable record for {catalogue.dataset}")
    return read_count, rejected_count, land_records(catalogue, records_df, lake)


@stage
def land_sweep(
    catalogue: Catalogue, endpoint: client.Endpoint, service: Service, lake: Lake
) -> StageReport:
    """Query every search term, land the deduplicated hits and publish the hit count per term."""
    keys = catalogue.raw_columns
    with cached(catalogues.parse_search_hits(service.ask(endpoint), keys)) as hits_df:
        hit_counts_df = hits_df.groupBy("search_term").agg(
            F.count_if(F.isnull("reason")).alias("hits")
        )
        lake.publish(f"{catalogue.dataset}-hits", hit_counts_df)
        records_df = catalogues.deduplicate_hits(hits_df, keys)
        read_count, rejected_count, kept_count = _land_responses(
            catalogue, hits_df, records_df, lake
        )
        duplicate_count = count_duplicates(screening.accepted(hits_df).select(*keys))
    return report_stage(
        catalogue.dataset,
        "raw",
        read_count,
        kept_count,
        rejected_count,
        duplicate_count,
    )


@stage
def land_line_stops(service: Service, lines: DataFrame, lake: Lake) -> StageReport:
    """Fetch the stops of every line and land them once per row of the lines file."""
    with cached(
        catalogues.parse_stops_by_line(service.ask(client.STOPS_OF_LINE, lines))
    ) as stops_df:
        records_df = catalogues.build_line_stop_records(lines, stops_df)
        read_count, rejected_count, written_count = _land_responses(
            LINE_STOPS, stops_df, records_df, lake
        )
        landed_lines_df = LINE_STOPS.raw(lake).select(
            F.col("codigo_linha").cast("bigint")
        )
        kept_count = (
            screening.accepted(stops_df)
            .join(landed_lines_df, "codigo_linha", "left_semi")
            .count()
        )
    return report_stage(
        LINE_STOPS.dataset,
        "raw",
        read_count,
        kept_count,
        rejected_count,
        written=written_count,
    )


@stage
def trust(catalogue: Catalogue, lake: Lake) -> StageReport:
    """Cast the raw records and overwrite the trusted layer, quarantining invalid records."""
    raw_df = catalogue.raw(lake).select(screening.source_names(catalogue.fields))
    with cached(screening.cast_and_validate(raw_df, catalogue.fields)) as validated_df:
        quarantine = lake.quarantine(catalogue.dataset, "trusted")
        read_count, rejected_count = quarantine_rejected(
            validated_df, quarantine, F.lit("raw file")
        )
        valid_df, duplicate_count = screening.accepted(validated_df), 0
        if catalogue.distinct:
            valid_df, duplicate_count = valid_df.distinct(), count_duplicates(valid_df)
        kept_count = files.overwrite_parquet(
            valid_df, f"{lake.trusted}/{catalogue.dataset}"
        )
    return report_stage(
        catalogue.dataset,
        "trusted",
        read_count,
        kept_count,
        rejected_count,
        duplicate_count,
    )


@stage
def refine(catalogue: Catalogue, lake: Lake) -> StageReport:
    """Transform the trusted rows and overwrite the refined layer."""
    trusted_df = catalogue.trusted(lake)
    kept_count = files.overwrite_parquet(
        catalogue.refine(trusted_df), f"{lake.refined}/{catalogue.dataset}"
    )
    return report_stage(catalogue.dataset, "refined", trusted_df.count(), kept_count)


@stage
def load(catalogue: Catalogue, lake: Lake, warehouse: Warehouse) -> StageReport:
    """Atomically overwrite the warehouse table with the refined rows."""
    refined_df = catalogue.refined(lake)
    kept_count = warehouse.load(catalogue.table, refined_df)
    return report_stage(catalogue.dataset, "warehouse", refined_df.count(), kept_count)


def _run_downstream_stages(
    catalogue: Catalogue, lake: Lake, warehouse: Warehouse
) -> list[StageReport]:
    return [
        trust(catalogue, lake),
        refine(catalogue, lake),
        load(catalogue, lake, warehouse),
    ]


def read_raw_lines(lake: Lake) -> DataFrame:
    """Read the raw lines file as input for jobs that make one request per line."""
    return catalogues.get_lines_to_request(LINES.raw(lake))


def refresh_lines(
    service: Service, lake: Lake, warehouse: Warehouse
) -> list[StageReport]:
    """Rebuild the line catalogue by searching for each digit."""
    raw_report = land_sweep(LINES, client.LINE_SEARCH, service, lake)
    return [raw_report, *_run_downstream_stages(LINES, lake, warehouse)]


def refresh_stops(
    service: Service, lake: Lake, warehouse: Warehouse
) -> list[StageReport]:
    """Rebuild the stop catalogue by searching for each letter."""
    raw_report = land_sweep(STOPS, client.STOP_SEARCH, service, lake)
    return [raw_report, *_run_downstream_stages(STOPS, lake, warehouse)]


def refresh_line_stops(
    service: Service, lake: Lake, warehouse: Warehouse, lines: DataFrame | None = None
) -> list[StageReport]:
    """Rebuild the line-stop catalogue for `lines`, which defaults to the raw lines file."""
    raw_report = land_line_stops(
        service, read_raw_lines(lake) if lines is None else lines, lake
    )
    return [raw_report, *_run_downstream_stages(LINE_STOPS, lake, warehouse)]
