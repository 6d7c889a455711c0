"""Tests for the track table and timetable export: quarantined rows and rerun behaviour."""

import pytest

from buslake.plans import timetable, tracks
from buslake.storage.files import replace_csv
from tests.support import after_noon, make_df, collect_rows


def make_fix(seconds: int, latitude: float, vehicle_id: int | None = 1) -> dict:
    timestamps = dict.fromkeys(
        ("captured_at", "horario_localizacao"), after_noon(seconds)
    )
    coords = {"latitude_veiculo": latitude, "longitude_veiculo": 30.0}
    return {
        "nome_arquivo": "a",
        "codigo_linha": 7,
        "prefixo_veiculo": vehicle_id,
        **timestamps,
        **coords,
    }


def test_rebuild_tracks_quarantines_invalid_rows_and_jumps_and_is_idempotent(
    spark, lake
):
    rows = [
        make_fix(-60, 1.0),
        make_fix(0, 9.0),
        make_fix(7_200, 1.0),
        make_fix(1, 91.0),
        make_fix(2, 1.0, None),
    ]
    feed_dfs = make_df(spark, "vehicle_positions", rows), make_df(
        spark, "arrival_predictions", rows[:1]
    )
    for _ in range(2):
        assert tracks.rebuild_tracks(*feed_dfs, lake)[2:] == (6, 2, 3, 1, 2)
    stored_rows = collect_rows(tracks.read_tracks(lake), "horario_localizacao", "feeds")
    assert stored_rows == [(after_noon(-60), "both"), (after_noon(7_200), "positions")]
    rejected_reports_df, rejected_fixes_df = (
        lake.quarantine(tracks.DATASET, name).read() for name in ("reports", "fixes")
    )
    assert collect_rows(rejected_reports_df, "reason") == [
        ("no_vehicle",),
        ("not_located",),
    ]
    assert collect_rows(rejected_fixes_df, "reason") == [("position_jump",)]


def test_timetable_export_spans_midnight_overwrites_and_checks_integrity(
    spark, tmp_path
):
    output_dir, midnight = str(tmp_path), 12 * 3600
    stops_df = make_df(
        spark,
        "line_stops",
        [(7, 1, n, 'A "B", C', None, n / 100, 30.0) for n in (1, 2)],
    )
    for vehicle_id in (1, 2):
        fixes = [
            make_fix(midnight + offset, lat, vehicle_id)
            for offset, lat in ((-60, 0.01), (0, 0.01), (300, 0.02))
        ]
        timetable.export_timetable(
            make_df(spark, "vehicle_positions", fixes), stops_df, output_dir
        )
    exported_df = timetable.read_calls(spark, output_dir)
    stop_times = collect_rows(exported_df, "trip_id", "arrival_time", "departure_time")
    assert stop_times == [
        ("2-1", "23:59:00", "24:00:00"),
        ("2-1", "24:05:00", "24:05:00"),
    ]

    replace_csv(make_df(spark, "route_id bigint", [(7,), (7,)]), f"{output_dir}/routes")
    with pytest.raises(timetable.ReferentialIntegrityError, match="route_id"):
        timetable.check_referential_integrity(spark, output_dir)
