"""Tests for model accuracy on holdout data and route inference against known ground truth."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from buslake.analytics.expected_sql import (
    EXACT_ACTIVE_VEHICLES,
    RIDERSHIP_WEEKDAY_PROFILE,
)
from buslake.analytics.queries import approx_active_vehicles
from buslake.models import forecast, queries, route_shapes, stop_order
from buslake.models.arrival_times import train_and_predict
from buslake.models.demand_clusters import cluster_routes
from buslake.models.expected_sql import ARRIVAL_EXAMPLES, DAILY_PASSENGERS
from buslake.operators import proximity
from buslake.operators.fixes import get_line_fixes
from buslake.operators.gtfs import WEEKDAYS
from buslake.session import materialize
from buslake.sources.tables import read_tables
from tests.support import (
    assert_rows_equal,
    after_noon,
    get_data_dir,
    make_df,
    get_physical_plan,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


def test_forecast_beats_weekday_mean_baseline_on_holdout_month(spark, folder):
    result_pdf = queries.ridership_forecast(spark, folder).toArrow().to_pandas()
    daily_pdf = run_sql(DAILY_PASSENGERS, folder).to_pandas()
    daily_pdf["weekday"] = daily_pdf.service_date.map(date.weekday)
    train_pdf = daily_pdf[daily_pdf.service_date < date(2024, 12, 1)]
    assert len(result_pdf) == 31 * (train_pdf.letreiro.value_counts() >= 28).sum()
    assert np.isfinite(result_pdf.forecast).all() and (result_pdf.forecast >= 0).all()

    weekday_means = (
        train_pdf.groupby(["letreiro", "weekday"]).passengers.mean().rename("usual")
    )
    scored_pdf = (
        result_pdf.merge(daily_pdf)
        .join(weekday_means, on=["letreiro", "weekday"])
        .fillna({"usual": 0})
    )
    assert (
        len(scored_pdf) == result_pdf.actual.count()
        and (scored_pdf.actual == scored_pdf.passengers).all()
    )
    errors = (
        scored_pdf[["forecast", "usual"]].sub(scored_pdf.actual, axis=0).abs().sum()
    )
    assert errors.forecast < errors.usual


def test_forecast_ignores_outliers_and_future_rows_and_handles_holidays(spark, lake):
    start_date = date(2024, 12, 1)
    days = [start_date + timedelta(days=offset) for offset in range(-70, 31)]
    baseline = {
        day: 50 if day.weekday() == 6 else 100 for day in days if day.weekday() != 5
    }
    observed = {**baseline, date(2024, 10, 1): 10**9, date(2024, 12, 2): 10**9}
    rows = [("busy", day, count) for day, count in observed.items()] + [
        ("rare", days[0], 1)
    ]
    daily_df = make_df(
        spark, "letreiro string, service_date date, passengers bigint", rows
    )
    result_df = forecast.forecast_period(daily_df, start_date, days[-1], lake)
    expected = {day: baseline.get(day, 0) for day in days[70:]} | {
        date(2024, 12, 25): 50
    }
    assert dict(collect_rows(result_df, "service_date", "forecast")) == pytest.approx(
        expected
    )


def test_arrival_predictions_have_no_leakage_from_later_polls(
    spark, lake, awkward_folder
):
    examples_pdf = run_sql(ARRIVAL_EXAMPLES, awkward_folder).to_pandas()
    split_at, cutoff = (
        examples_pdf.captured_at.quantile(q).to_pydatetime(False) for q in (0.5, 0.8)
    )
    feed_dfs = read_tables(
        spark, awkward_folder, "arrival_predictions", "vehicle_positions"
    )

    def run_model(predictions_df) -> pd.DataFrame:
        return (
            train_and_predict(predictions_df, feed_dfs[1], split_at, lake)
            .toArrow()
            .to_pandas()
        )

    full_pdf = run_model(feed_dfs[0])
    assert (
        len(full_pdf)
        == len(full_pdf.merge(examples_pdf))
        == (examples_pdf.captured_at >= split_at).sum()
    )
    assert np.isfinite(full_pdf.predicted_seconds).all()
    truncated_pdf = run_model(feed_dfs[0].where(feed_dfs[0].captured_at < cutoff))
    assert 0 < len(truncated_pdf) == len(truncated_pdf.merge(full_pdf)) < len(full_pdf)


def test_arrival_model_beats_median_baseline(spark, folder):
    result_pdf = queries.arrival_time_model(spark, folder).toArrow().to_pandas()
    examples_pdf = run_sql(ARRIVAL_EXAMPLES, folder).to_pandas()
    train_mask = examples_pdf.captured_at < "2024-11-02 03:00Z"
    assert (
        len(result_pdf)
        == len(result_pdf.merge(examples_pdf[~train_mask]))
        == (~train_mask).sum()
    )
    baseline_mae = (
        (result_pdf.actual_seconds - examples_pdf[train_mask].actual_seconds.median())
        .abs()
        .mean()
    )
    assert (
        result_pdf.actual_seconds - result_pdf.predicted_seconds
    ).abs().mean() < 0.6 * baseline_mae
    assert (result_pdf.predicted_seconds >= 0).all()


def test_clusters_converge_with_lower_inertia_than_weekend_share_quartiles(
    spark, folder
):
    clusters_df = queries.route_demand_clusters(spark, folder)
    result_pdf = clusters_df.toArrow().to_pandas().set_index("letreiro")
    profiles_pdf = run_sql(RIDERSHIP_WEEKDAY_PROFILE, folder).to_pandas()
    means_pdf = profiles_pdf.set_index("letreiro")[[*WEEKDAYS]]
    shares_pdf = means_pdf.div(means_pdf.sum(axis=1), axis=0)[
        (means_pdf > 0).all(axis=1)
    ]
    assert sorted(result_pdf.index) == sorted(shares_pdf.index)
    shares_pdf = shares_pdf.loc[result_pdf.index]
    assert np.allclose(
        result_pdf.weekend_share, shares_pdf.saturday + shares_pdf.sunday
    )

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((shares_pdf - shares_pdf.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = shares_pdf.groupby(result_pdf.cluster_id).mean().to_numpy()
    nearest_cluster = np.linalg.norm(
        shares_pdf.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert len(centroids) == 4 and (nearest_cluster == result_pdf.cluster_id).all()
    assert compute_inertia(result_pdf.cluster_id) <= compute_inertia(
        pd.qcut(result_pdf.weekend_share, 4, labels=False)
    )


def test_clusters_separate_route_types_with_same_weekend_share(spark, lake):
    profiles_by_type = {
        "commuter": [9, 9, 9, 9, 9, 2, 1],
        "market": [5, 5, 15, 5, 5, 12, 2],
        "all week": [7, 7, 7, 7, 7, 7, 7],
        "leisure": [3, 3, 3, 3, 3, 15, 18],
    }
    rng = random.Random(3)
    routes = [
        (
            f"{route_type}:{scale}",
            *(scale * demand * rng.uniform(0.95, 1.05) for demand in profile),
        )
        for (route_type, profile), count in zip(
            profiles_by_type.items(), (60, 5, 20, 5)
        )
        for scale in range(1, count + 1)
    ]
    invalid_routes = [
        ("no sundays:1", *[1.0] * 6, None),
        ("empty sundays:1", *[1.0] * 6, 0.0),
    ]
    schema = "letreiro string, " + ", ".join(f"{day} double" for day in WEEKDAYS)
    result_df = cluster_routes(make_df(spark, schema, routes + invalid_routes), lake)
    assignments = {
        (name.split(":")[0], cluster) for name, _, cluster in collect_rows(result_df)
    }
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 4
    assert {("commuter", 0), ("leisure", 3)} <= assignments


@pytest.mark.parametrize("tables", ["folder", "awkward_folder"])
def test_approx_vehicle_counts_are_within_tolerance_in_every_scope(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_rows = zip(*run_sql(EXACT_ACTIVE_VEHICLES, data_dir).to_pydict().values())
    exact_counts = {row[:4]: row[4] for row in exact_rows}
    approx_counts = {
        row[:4]: row[4] for row in collect_rows(approx_active_vehicles(spark, data_dir))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.03)


# A synthetic circular route with a 2 km radius. Stop codes are random so they don't reveal order.
RADIUS_M = 2000
STOP_CODES = random.Random(1).sample(range(100, 999), 16)
DETOURING_VEHICLE = 3


def point_on_circle(progress: float, radius_m: float = RADIUS_M) -> tuple[float, float]:
    angle = 2 * math.pi * progress / len(STOP_CODES)
    return (
        radius_m * math.sin(angle) / 111_195,
        30 + radius_m * math.cos(angle) / 111_195,
    )


@pytest.fixture(scope="module")
def circle_stops(spark):
    stops = [(code, *point_on_circle(index)) for index, code in enumerate(STOP_CODES)]
    rows = [
        (line, *stop) for line in (1, 2) for stop in [*stops, stops[0], (1, 5.0, 5.0)]
    ]
    schema = (
        "codigo_linha bigint, codigo_parada bigint, latitude double, longitude double"
    )
    return make_df(spark, schema, [*rows, (1, None, 0.0, 0.0)])


@pytest.fixture(scope="module")
def circle_positions(spark):
    """Return positions on the circular route for line 1 (has stops) and line 3 (has none)."""
    rng, rows = random.Random(2), []
    for vehicle_id in range(40):
        progress = 5.0 if vehicle_id % 8 == 0 else 0.0
        poll_index = 0
        while progress < 20:
            detour_m = (
                900 if vehicle_id == DETOURING_VEHICLE and 6 < progress < 10 else 0
            )
            coords = point_on_circle(progress, RADIUS_M + detour_m + rng.gauss(0, 8))
            rows.append(
                (
                    1 if vehicle_id < 20 else 3,
                    vehicle_id,
                    after_noon(poll_index * 120),
                    *coords,
                )
            )
            progress = progress + rng.uniform(0.2, 1.1)
            poll_index = poll_index + 1
    schema = """
        codigo_linha bigint, prefixo_veiculo bigint, horario_localizacao timestamp,
        latitude_veiculo double, longitude_veiculo double"""
    dirty_rows = [
        *rows[:50],
        (1, 1, after_noon(7), 0.0, 0.0),
        (1, None, None, 1.0, 1.0),
    ]
    return make_df(spark, schema, rows + dirty_rows)


def test_stop_order_is_inferred_from_either_feed(spark, circle_stops, circle_positions):
    prediction_rows = [
        {
            "captured_at": after_noon(poll_index * 120),
            "codigo_linha": 2,
            "codigo_parada": code,
            "prefixo_veiculo": 77,
            "horario_chegada": f"12:{2 * stop_index:02d}",
        }
        for poll_index in range(14)
        for stop_index, code in enumerate(
            STOP_CODES[poll_index : poll_index + 4], poll_index
        )
    ]
    predictions_df = make_df(spark, "arrival_predictions", prediction_rows)
    result_df = stop_order.infer_line_stop_order(
        circle_stops, predictions_df, circle_positions
    )
    expected_order = {
        1: None,
        **{code: sequence for sequence, code in enumerate(STOP_CODES, 1)},
    }
    assert {
        (line, code): sequence for line, code, sequence, _ in collect_rows(result_df)
    } == {
        (line, code): sequence
        for line in (1, 2)
        for code, sequence in expected_order.items()
    }


def test_learned_paths_match_route_and_only_detour_is_flagged(
    circle_stops, circle_positions
):
    fixes_df = materialize(get_line_fixes(circle_positions))
    paths_df = materialize(route_shapes.learn_paths(fixes_df, circle_stops))
    vertices_pdf = paths_df.toArrow().to_pandas().sort_values("vertex_no")
    paths_by_line = dict(list(vertices_pdf.groupby("codigo_linha")))
    assert set(paths_by_line) == {1, 3}
    assert paths_by_line[1].codigo_parada.dropna().tolist() == STOP_CODES
    for path in paths_by_line.values():
        north_m = path.latitude * 111_195
        east_m = (path.longitude - 30) * 111_195
        assert np.abs(np.hypot(north_m, east_m) - RADIUS_M).max() < 40
        assert np.hypot(north_m.diff(), east_m.diff()).sum() == pytest.approx(
            math.tau * RADIUS_M, 0.05
        )
    off_route_df = route_shapes.find_off_route_vehicles(fixes_df, paths_df)
    assert collect_rows(off_route_df, "prefixo_veiculo") == [(DETOURING_VEHICLE,)]


def test_salting_skewed_line_preserves_results_and_avoids_sort_aggregate(
    circle_stops, circle_positions, monkeypatch
):
    fixes_df = materialize(get_line_fixes(circle_positions))
    paths_df = materialize(route_shapes.learn_paths(fixes_df, circle_stops))
    expected_flags = collect_rows(route_shapes.flag_off_route_fixes(fixes_df, paths_df))
    monkeypatch.setattr(proximity, "ROWS_PER_BLOCK", 50)
    salted_paths_df = route_shapes.learn_paths(fixes_df, circle_stops)
    assert "SortAggregate" not in get_physical_plan(salted_paths_df)
    assert_rows_equal(salted_paths_df, collect_rows(paths_df))
    assert_rows_equal(
        route_shapes.flag_off_route_fixes(fixes_df, paths_df), expected_flags
    )


def test_stops_off_gps_segment_produce_no_stop_calls(spark):
    fixes_schema = """codigo_linha bigint, prefixo_veiculo bigint, horario_localizacao timestamp,
        latitude_veiculo double, longitude_veiculo double"""
    fixes_df = make_df(
        spark,
        fixes_schema,
        [(1, 7, after_noon(120 * n), 1 + n * 0.003, 30.0) for n in range(3)],
    )
    stops = [(1, 0, 1.001, 30.0), *((1, code, 1.003, 30.005) for code in range(1, 20))]
    stops_schema = (
        "codigo_linha bigint, codigo_parada bigint, latitude double, longitude double"
    )
    calls_df = stop_order.infer_calls_from_fixes(
        fixes_df, make_df(spark, stops_schema, stops)
    )
    assert_rows_equal(
        calls_df.select("codigo_parada", "called_at"),
        [(0, after_noon(120)), (None, after_noon(240))],
    )


def test_long_route_legs_and_gps_segments_are_not_truncated(spark, tmp_path):
    """Line 1 has a 4 km leg. Line 2's only vehicle passes every stop in one 5 km GPS segment."""

    def offset_point(north_m: float, east_m: float = 0) -> tuple[float, float]:
        return 1 + north_m / 111_195, 30 + east_m / 111_195

    stop_offsets_m = {9: 100, 4: 500, 7: 4_500, 2: 4_900}
    stops = [
        (n, 1, code, None, None, *offset_point(m))
        for n in (1, 2)
        for code, m in stop_offsets_m.items()
    ]
    fixes = [
        (1, 1, after_noon(120 * n), *offset_point(100 + 400 * n)) for n in range(13)
    ]
    fixes += [
        (1, 3, after_noon(120 * n), *offset_point(2_000 + 400 * n, 700))
        for n in range(3)
    ]
    fixes += [
        (2, 2, after_noon(0), *offset_point(0)),
        (2, 2, after_noon(480), *offset_point(5_000)),
    ]
    schema = """
        codigo_linha bigint, prefixo_veiculo bigint, horario_localizacao timestamp,
        latitude_veiculo double, longitude_veiculo double"""
    make_df(spark, "line_stops", stops).write.parquet(f"{tmp_path}/line_stops.parquet")
    make_df(spark, schema, fixes).write.parquet(f"{tmp_path}/vehicle_positions.parquet")
    make_df(spark, "arrival_predictions", []).write.parquet(
        f"{tmp_path}/arrival_predictions.parquet"
    )

    stop_order_df = queries.line_stop_order(spark, str(tmp_path)).drop("runs")
    assert_rows_equal(
        stop_order_df,
        [
            (n, code, sequence)
            for n in (1, 2)
            for sequence, code in enumerate(stop_offsets_m, 1)
        ],
    )
    off_route_fixes_df = queries.route_shape_inference(spark, str(tmp_path)).where(
        "kind = 'off_route'"
    )
    assert collect_rows(off_route_fixes_df, "prefixo_veiculo") == [(3,)] * 3
    off_route_vehicles_df = queries.off_route_vehicles(spark, str(tmp_path))
    assert collect_rows(
        off_route_vehicles_df, "prefixo_veiculo", "off_route_fixes"
    ) == [(3, 3)]


def test_growth_is_fitted_on_all_training_dates(spark):
    start_date = date(2024, 12, 1)
    rows = [
        ("a", start_date - timedelta(days_ago), 900 if days_ago > 200 else 1_000)
        for days_ago in range(1, 400)
    ]
    daily_df = make_df(
        spark, "letreiro string, service_date date, passengers bigint", rows
    )
    assert collect_rows(forecast.fit(daily_df, start_date), "growth")[0][0] > 1e-4
