"""Streaming ingestion of the two-minute feeds: capture, flatten and load.

Each micro-batch runs the same stage as the batch job. The stages skip files already in their
output, so replaying a micro-batch after a crash is idempotent.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from buslake.functions.clock import POLL_INTERVAL_SECONDS
from buslake.plans import snapshots
from buslake.plans.catalogues import read_raw_lines
from buslake.plans.snapshots import Feed
from buslake.session import side_by_side
from buslake.sources.service import LiveService
from buslake.storage.batches import FileLedgerTable
from buslake.storage.lake import Lake
from buslake.storage.warehouse import Warehouse

# Downstream stages trigger often enough for each API poll to clear them all before the next poll.
_COMMIT_POLL_INTERVAL_S = 10


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    drain: bool,
    interval_s: int = POLL_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Run `process_batch` every `interval_s` seconds or, with `drain`, until the backlog is empty."""
    trigger = (
        {"availableNow": True} if drain else {"processingTime": f"{interval_s} seconds"}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def capture_feeds(
    service: LiveService,
    lake: Lake,
    checkpoint: str,
    lines: DataFrame | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Poll positions and per-line predictions every two minutes and land the raw responses.

    Each trigger polls once with a single timestamp, so polls missed during an outage are not
    backfilled. Polls that fail or are refused by the service are quarantined and polling continues.
    `lines` defaults to the lake's raw lines file, which is re-read on every poll.
    """

    def poll(_tick_df: DataFrame, _batch_id: int) -> None:
        poll_service = service.for_one_poll()
        lines_df = read_raw_lines(lake) if lines is None else lines
        positions_task = partial(snapshots.land_positions, poll_service, lake)
        predictions_task = partial(
            snapshots.land_predictions, poll_service, lines_df, lake
        )
        side_by_side(lake.spark, [positions_task, predictions_task])

    ticks_df = (
        lake.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_foreach_batch(ticks_df, poll, checkpoint, drain)


def stream_documents(
    feed: Feed, documents: DataFrame, lake: Lake, checkpoint: str, drain: bool = False
) -> StreamingQuery:
    """Flatten a `(file_name, captured_at, body)` stream into the trusted layer, once per document.

    Runs every two minutes or, with `drain`, until the backlog is empty.
    """
    return start_foreach_batch(
        documents,
        lambda batch_df, _: snapshots.ingest_documents_to_trusted(feed, batch_df, lake),
        checkpoint,
        drain,
    )


def _trigger_on_commit(
    source_table: FileLedgerTable,
    run_stage: Callable[[], object],
    checkpoint: str,
    drain: bool,
) -> StreamingQuery:
    """Trigger on the table's commit log rather than its data files, to avoid reading partial polls."""
    return start_foreach_batch(
        source_table.log.watch(),
        lambda *_: run_stage(),
        checkpoint,
        drain,
        _COMMIT_POLL_INTERVAL_S,
    )


def stream_to_trusted(
    feed: Feed, lake: Lake, checkpoint: str, drain: bool = False
) -> StreamingQuery:
    """Flatten new raw documents into the trusted layer as they are committed."""
    run_stage = partial(snapshots.trust, feed, lake)
    return _trigger_on_commit(feed.raw(lake), run_stage, checkpoint, drain)


def stream_to_refined(
    feed: Feed, lake: Lake, checkpoint: str, drain: bool = False
) -> StreamingQuery:
    """Promote new trusted files to the refined layer as they are committed."""
    run_stage = partial(snapshots.promote, feed, lake)
    return _trigger_on_commit(feed.trusted(lake), run_stage, checkpoint, drain)


def stream_to_warehouse(
    feed: Feed,
    lake: Lake,
    warehouse: Warehouse,
    checkpoint: str,
    drain: bool = False,
    check_clock: bool = False,
) -> StreamingQuery:
    """Load new refined files into the warehouse as they are committed.

    Set `check_clock` when `promote_rows` populates the refined layer with unvalidated time values.
    """
    refined_table = feed.refined(lake)

    def load() -> None:
        if not check_clock:
            snapshots.load(feed, lake, warehouse)
            return
        for chunk in refined_table.unprocessed(warehouse.loaded_files(feed.table)):
            snapshots.load_rows(feed, chunk.rows, lake, warehouse)

    return _trigger_on_commit(refined_table, load, checkpoint, drain)
