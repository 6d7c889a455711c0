"""Model entry points that take `(spark, sf_dir)`, where `sf_dir` is a directory of input tables.

Trained models and their holdout errors are written to a new lake in the cluster's shared directory.
"""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from buslake.analytics import demand
from buslake.analytics.queries import load_typed_ridership
from buslake.models import (
    arrival_times,
    demand_clusters,
    forecast,
    route_shapes,
    stop_order,
)
from buslake.operators.fixes import get_line_fixes
from buslake.session import materialize
from buslake.sources.tables import read_tables
from buslake.storage.lake import Lake


def ridership_forecast(
    spark: SparkSession,
    sf_dir: str,
    first: date = date(2024, 12, 1),
    last: date = date(2024, 12, 31),
) -> DataFrame:
    """Return each route's forecast and actual passengers for a period, trained on earlier dates."""
    daily_df = demand.aggregate_daily_passengers(load_typed_ridership(spark, sf_dir))
    return forecast.forecast_period(daily_df, first, last, Lake.scratch(spark))


def arrival_time_model(
    spark: SparkSession,
    sf_dir: str,
    split: datetime = datetime(2024, 11, 2, 3, tzinfo=timezone.utc),
) -> DataFrame:
    """Return predicted and actual seconds to arrival for polls at or after `split`."""
    feeds = read_tables(spark, sf_dir, "arrival_predictions", "vehicle_positions")
    return arrival_times.train_and_predict(*feeds, split, Lake.scratch(spark))


def route_demand_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group routes into four clusters by weekly demand profile."""
    weekday_means = demand.compute_weekday_profile(load_typed_ridership(spark, sf_dir))
    return demand_clusters.cluster_routes(weekday_means, Lake.scratch(spark))


def line_stop_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the travel order of each line's stops from the prediction and position feeds."""
    return stop_order.infer_line_stop_order(
        *read_tables(
            spark, sf_dir, "line_stops", "arrival_predictions", "vehicle_positions"
        )
    )


def _load_fixes_and_paths(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    positions, line_stops = read_tables(
        spark, folder, "vehicle_positions", "line_stops"
    )
    fixes = materialize(get_line_fixes(positions))
    paths = route_shapes.learn_paths(fixes, line_stops)
    return fixes, Lake.scratch(spark).publish("route-paths", paths)


def route_shape_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's inferred path and its off-route GPS fixes."""
    return route_shapes.build_map_points(*_load_fixes_and_paths(spark, sf_dir))


def off_route_vehicles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the vehicles that were repeatedly off their line's inferred path, per day."""
    return route_shapes.find_off_route_vehicles(*_load_fixes_and_paths(spark, sf_dir))
