"""Streams across restarts, late files and replayed batches."""

import json
import os

import pytest
from pyspark.sql import functions as F

from buslake.plans import snapshots
from buslake.plans.snapshots import POSITIONS, PREDICTIONS
from buslake.sources.folders import stream_documents, stream_parquet
from buslake.sources.tables import SCHEMAS
from buslake.streaming import ingest, views
from tests.samples import make_document, make_prediction_entry, poll
from tests.support import (
    Crash,
    assert_rows_equal,
    after_noon,
    crash_before_commit,
    make_df,
    collect_rows,
)

MIDNIGHT_UTC_OFFSET_S = 9 * 3600


def test_documents_are_flattened_once_however_late_and_despite_a_crash(
    spark, lake, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def drain():
        documents = stream_documents(spark, str(inbox))
        checkpoint = str(tmp_path / "checkpoint")
        ingest.stream_documents(
            PREDICTIONS, documents, lake, checkpoint, True
        ).awaitTermination()

    # The first file is cut short on purpose.
    (inbox / "a_20241028_1200.json").write_text("[{")
    (inbox / "b_20241028_1202.json").write_text(json.dumps([make_prediction_entry()]))
    with crash_before_commit(lake.trusted), pytest.raises(
        Exception, match=Crash.__name__
    ):
        drain()
    late = inbox / "c_20190101_0000.json"
    late.write_text(json.dumps([make_prediction_entry()]))
    os.utime(late, (1, 1))
    drain()

    assert collect_rows(PREDICTIONS.trusted(lake).read(), "nome_arquivo", "ano") == [
        ("b_20241028_1202.parquet", "2024"),
        ("c_20190101_0000.parquet", "2019"),
    ]
    rejects = lake.quarantine(PREDICTIONS.dataset, "trusted").read()
    assert collect_rows(rejects) == [("a_20241028_1200.parquet", "bad_json", "[{")]


def test_stages_follow_each_other_from_raw_to_the_warehouse(
    spark, lake, warehouse, tmp_path
):
    for names in (["a"], ["a", "b"]):
        documents = make_df(
            spark, "position_files", [make_document(name, poll()) for name in names]
        )
        snapshots.land_documents(POSITIONS, documents, lake)
        ingest.stream_to_trusted(
            POSITIONS, lake, f"{tmp_path}/1", True
        ).awaitTermination()
        ingest.stream_to_refined(
            POSITIONS, lake, f"{tmp_path}/2", True
        ).awaitTermination()
        # A new checkpoint each time delivers the earlier batches again.
        checkpoint = f"{tmp_path}/3{names[-1]}"
        ingest.stream_to_warehouse(
            POSITIONS, lake, warehouse, checkpoint, True
        ).awaitTermination()
    loaded = warehouse.read(POSITIONS.table)
    assert collect_rows(loaded, "nome_arquivo") == [("a.parquet",), ("b.parquet",)]


def make_positions_df(spark, *rows):
    """Position rows from `(vehicle, line, seconds after midnight UTC)`."""
    records = [
        {
            "prefixo_veiculo": vehicle,
            "codigo_linha": line,
            "acessivel": vehicle == 1,
            **dict.fromkeys(
                ("captured_at", "horario_localizacao"),
                after_noon(MIDNIGHT_UTC_OFFSET_S + seconds),
            ),
        }
        for vehicle, line, seconds in rows
    ]
    return make_df(spark, "vehicle_positions", records)


def test_windows_count_a_vehicle_once_across_files_and_restarts(spark, tmp_path):
    view = views.LineFleetWindows(spark, f"{tmp_path}/view")
    inbox = f"{tmp_path}/inbox"
    for rows in ([(1, 7, 0), (1, None, 0)], [(1, 7, -1), (None, 7, 299)]):
        make_positions_df(spark, *rows).write.parquet(inbox, mode="append")
        arrivals = stream_parquet(spark, inbox, SCHEMAS["vehicle_positions"])
        view.follow(arrivals, drain=True).awaitTermination()
    counts = {-600: (1, 1, 1), -300: (3, 2, 1), 0: (2, 1, 1)}
    assert_rows_equal(
        view.read(),
        [
            (7, after_noon(MIDNIGHT_UTC_OFFSET_S + start), *counts[start])
            for start in counts
        ],
    )


def test_late_rows_join_sessions_within_and_across_days(spark, tmp_path):
    view = views.VehicleSessions(spark, str(tmp_path))

    def expect(*sessions):
        rows = [
            (
                1,
                after_noon(MIDNIGHT_UTC_OFFSET_S + a),
                after_noon(MIDNIGHT_UTC_OFFSET_S + b),
                *rest,
            )
            for a, b, *rest in sessions
        ]
        assert_rows_equal(view.read(), rows)

    view.update(make_positions_df(spark), 0)
    expect()
    view.update(
        make_positions_df(
            spark, (1, 7, -1000), (1, 8, 800), (1, 8, 2600), (1, 8, 3501)
        ),
        1,
    )
    expect(*((seconds, seconds, 1, 1) for seconds in (-1000, 800, 2600, 3501)))
    for _ in range(2):
        view.update(
            make_positions_df(spark, (1, None, -100), (1, 7, 1700), (None, 7, 3000)), 2
        )
        expect((-1000, 2600, 5, 2), (3501, 3501, 1, 1))


@pytest.mark.parametrize("kind", views.HourlyView.__subclasses__())
def test_a_batch_neither_opens_nor_rewrites_an_hour_that_it_does_not_touch(
    spark, tmp_path, kind
):
    view = kind(spark, str(tmp_path))
    view.update(view.combine(*[make_positions_df(spark, (1, 7, 1800))] * 2), 0)
    # Corrupted on purpose, so that opening any of them fails.
    earlier = list(tmp_path.rglob("*.parquet"))
    for file in earlier:
        file.write_bytes(b"unreadable")
    view.update(view.combine(*[make_positions_df(spark, (1, 7, 5400))] * 2), 1)
    assert {file.read_bytes() for file in earlier} == {b"unreadable"}


def test_agreement_is_revised_when_the_other_feed_catches_up(spark, tmp_path):
    view = views.FeedAgreement(spark, str(tmp_path))
    predicted = make_positions_df(
        spark, (1, 7, 0), (1, 7, 0), (2, 7, 0), (3, 7, 0), (4, None, 0)
    )
    view.update(view.combine(predicted, make_positions_df(spark)), 0)
    assert collect_rows(view.read(), "agreement") == [("unseen",)] * 3

    seen = make_positions_df(
        spark, (1, 7, -120), (1, 8, 120), (1, 9, 120), (2, None, 0), (3, 7, 120.5)
    )
    view.update(view.combine(make_positions_df(spark), seen), 1)
    verdicts = collect_rows(
        view.read(), "prefixo_veiculo", "partner_polls", "agreement"
    )
    assert verdicts == [(1, 2, "same_line"), (2, 1, "other_line"), (3, 0, "unseen")]


def test_a_view_follows_only_the_finished_batches_of_the_lake(spark, lake, tmp_path):
    view = views.FeedAgreement(spark, f"{tmp_path}/view")

    def promote(feed, name: str, line: int) -> None:
        rows = make_positions_df(spark, (1, line, 0)).withColumn(
            "nome_arquivo", F.lit(name)
        )
        snapshots.promote_rows(feed, rows, lake)

    promote(PREDICTIONS, "a", 7)
    with crash_before_commit(lake.refined), pytest.raises(Crash):
        promote(POSITIONS, "b", 7)
    view.follow_lake(lake, drain=True).awaitTermination()
    assert collect_rows(view.read(), "agreement") == [("unseen",)]

    promote(POSITIONS, "c", 8)
    view.follow_lake(lake, drain=True).awaitTermination()
    assert collect_rows(view.read(), "agreement") == [("other_line",)]
