"""Report entry points. Each takes `(spark, sf_dir)`, where `sf_dir` is the input table directory."""

from pyspark.sql import DataFrame, SparkSession

from buslake.analytics import demand, fleet, network, stops, waits
from buslake.operators import positions, ridership, screening
from buslake.sources.tables import read_table, read_tables
from buslake.storage.lake import Lake


def load_typed_ridership(spark: SparkSession, folder: str) -> DataFrame:
    """Load the network-wide ridership rows that pass warehouse validation, with typed columns."""
    return ridership.to_refined_rows(read_table(spark, folder, "ridership_rows"))


def line_activity_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count readings, vehicles and accessible readings per line from the raw documents."""
    readings = positions.flatten_positions(read_table(spark, sf_dir, "position_files"))
    return fleet.summarize_line_activity(screening.accepted(readings))


def fleet_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the vehicle count and accessible share per line and local hour."""
    return fleet.count_fleet_by_hour(read_table(spark, sf_dir, "vehicle_positions"))


def vehicle_daily_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the kilometres and hours travelled per vehicle and day."""
    return fleet.compute_daily_distance(read_table(spark, sf_dir, "vehicle_positions"))


def line_speed_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each line's speed by hour of day with its overall average."""
    return fleet.compute_speed_by_hour(read_table(spark, sf_dir, "vehicle_positions"))


def vehicle_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each vehicle's positions into continuous trips on one line and direction."""
    return fleet.sessionize_trips(read_table(spark, sf_dir, "vehicle_positions"))


def bus_bunching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how often buses on the same line run within 200 metres of each other."""
    return fleet.compute_bunching(read_table(spark, sf_dir, "vehicle_positions"))


def position_density_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a heat map of bus positions by hour of day."""
    return fleet.build_density_grid(read_table(spark, sf_dir, "vehicle_positions"))


def congestion_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected groups of grid cells where buses are slow or stationary."""
    return fleet.find_congestion_zones(read_table(spark, sf_dir, "vehicle_positions"))


def approx_active_vehicles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct vehicles by line, by day, by both and overall from stored sketches."""
    sketches = fleet.build_vehicle_sketches(
        read_table(spark, sf_dir, "vehicle_positions")
    )
    return fleet.estimate_active_vehicles(
        Lake.scratch(spark).publish("vehicle-sketches", sketches)
    )


def nearest_stop_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each GPS fix to the nearest catalogue stop within 100 metres."""
    return stops.match_nearest_stops(
        *read_tables(spark, sf_dir, "vehicle_positions", "bus_stops")
    )


def stop_headways(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute observed headways (time between consecutive buses) per line and stop."""
    return stops.compute_headways(
        *read_tables(spark, sf_dir, "vehicle_positions", "line_stops")
    )


def stop_service_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the lines and route signs that serve each catalogue stop."""
    return stops.summarize_stop_service(
        *read_tables(spark, sf_dir, "bus_stops", "line_stops", "bus_lines")
    )


def walking_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the stops within 300 metres of each stop and count the additional lines they offer."""
    return stops.find_walking_transfers(
        *read_tables(spark, sf_dir, "bus_stops", "line_stops")
    )


def stop_wait_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize predicted waits for the next bus and next accessible bus per line and stop."""
    return waits.compute_wait_times(read_table(spark, sf_dir, "arrival_predictions"))


def approx_wait_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 of predicted waits by line and hour of day."""
    return waits.compute_wait_quantiles(
        read_table(spark, sf_dir, "arrival_predictions")
    )


def next_arrivals_board(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the next three buses for each stop as of its latest poll."""
    return waits.build_arrivals_board(read_table(spark, sf_dir, "arrival_predictions"))


def prediction_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted and observed arrivals by line and forecast horizon."""
    return waits.compute_prediction_accuracy(
        *read_tables(spark, sf_dir, "arrival_predictions", "vehicle_positions")
    )


def prediction_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much each line's predicted arrival times change between polls."""
    return waits.compute_prediction_drift(
        read_table(spark, sf_dir, "arrival_predictions")
    )


def ridership_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate passengers by month, service group and operator, with subtotals."""
    return demand.rollup(load_typed_ridership(spark, sf_dir))


def ridership_top_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten busiest routes per month and service group."""
    return demand.get_top_routes(load_typed_ridership(spark, sf_dir))


def ridership_weekday_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each route's mean passenger count by day of week."""
    return demand.compute_weekday_profile(load_typed_ridership(spark, sf_dir))


def ridership_month_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the month-over-month change in passengers for each route."""
    return demand.compute_monthly_change(load_typed_ridership(spark, sf_dir))


def ridership_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect days with unusually low or high ridership on a route."""
    return demand.detect_anomalies(load_typed_ridership(spark, sf_dir))


def passengers_per_vehicle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each route's daily passengers per observed vehicle."""
    vehicle_positions = read_table(spark, sf_dir, "vehicle_positions")
    return demand.compute_passengers_per_vehicle(
        load_typed_ridership(spark, sf_dir), vehicle_positions
    )


def fare_revenue_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each operator's monthly fare revenue and the value of its free rides."""
    gtfs_text = read_table(spark, sf_dir, "gtfs_text")
    return demand.estimate_fare_revenue(load_typed_ridership(spark, sf_dir), gtfs_text)


def ridership_by_service(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly network ridership over the days each GTFS calendar service runs."""
    gtfs_text = read_table(spark, sf_dir, "gtfs_text")
    return demand.aggregate_by_service(load_typed_ridership(spark, sf_dir), gtfs_text)


def network_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the stop network."""
    return network.find_connected_components(read_table(spark, sf_dir, "line_stops"))


def rides_from_hub(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the minimum number of rides from the best-served stop to every other stop."""
    return network.count_rides_from_hub(read_table(spark, sf_dir, "line_stops"))


def stop_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stop's centrality for a passenger who repeatedly transfers between lines."""
    return network.compute_centrality(read_table(spark, sf_dir, "line_stops"))


def minutes_from_terminal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the shortest ride time from any terminal to each stop."""
    return network.compute_minutes_from_terminal(
        *read_tables(spark, sf_dir, "arrival_predictions", "bus_stops")
    )


def approx_similar_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of lines that share at least half of their stops."""
    return network.find_similar_lines(read_table(spark, sf_dir, "line_stops"))
