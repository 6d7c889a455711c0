"""Load the titles of completed to-do records into a table with a surrogate key."""

from pyspark.sql import functions as F

from buslake.functions import json_values
from buslake.operators import documents, screening
from buslake.operators.screening import Field
from buslake.plans.stages import StageReport, report_stage, quarantine_rejected
from buslake.session import cached
from buslake.sources import client
from buslake.sources.service import Service
from buslake.storage.lake import Lake
from buslake.storage.warehouse import TODOS, Warehouse

DATASET = "todos"

_TITLE_FIELD = Field("title", "title", screening.varchar_rule(255))


def load_completed_titles(
    service: Service, lake: Lake, warehouse: Warehouse
) -> list[StageReport]:
    """Append the completed titles. Records have no stable key, so reruns insert duplicates.

    Failed requests and titles over the length limit are quarantined.
    """
    responses = documents.parse_array_responses(service.ask(client.TODOS))
    records = documents.explode_array_records(responses, ["title", "completed"]).select(
        F.col("request_id").cast("string"),
        json_values.as_text(F.col("title")).alias("title"),
        json_values.as_boolean(F.col("completed")).alias("completed"),
        "reason",
        "record",
    )
    with cached(records):
        fetched, failed = quarantine_rejected(
            records, lake.quarantine(DATASET, "fetch"), "request_id"
        )
        titles = screening.cast_and_validate(
            records.filter("completed"), [_TITLE_FIELD]
        )
        completed, too_long = quarantine_rejected(
            titles, lake.quarantine(DATASET, "warehouse"), "request_id"
        )
        inserted = warehouse.load(TODOS, screening.accepted(titles))
        incomplete = screening.accepted(records).filter("completed IS NOT TRUE").count()
    return [
        report_stage(DATASET, "fetch", fetched, completed, failed, incomplete),
        report_stage(DATASET, "warehouse", completed, inserted, too_long),
    ]
