"""Passenger demand metrics computed from ridership data in the refined-layer schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslake.functions import clock, text
from buslake.operators import gtfs
from buslake.operators.gtfs import WEEKDAYS
from buslake.operators.ranking import top_n_per_key

TOP_N_ROUTES = 10
BASELINE_WEEKS = 8
MIN_BASELINE_WEEKS = 4
STANDARD_FARE_TYPE = "Comum"


def _filter_valid_ridership(ridership: DataFrame) -> DataFrame:
    """Keep rows with a non-null date and passenger total."""
    return ridership.filter(F.isnotnull("data") & F.isnotnull("passtot"))


def _month_start(date_col: str = "data") -> Column:
    return F.trunc(date_col, "month").alias("month_start")


def _sum_or_zero(col_name: str) -> Column:
    return F.coalesce(F.sum(col_name), F.lit(0))


def aggregate_daily_passengers(ridership: DataFrame) -> DataFrame:
    """Sum `passengers` per route and `service_date` across all operators and files."""
    return (
        _filter_valid_ridership(ridership)
        .filter(F.isnotnull("letreiro"))
        .groupBy("letreiro", F.col("data").alias("service_date"))
        .agg(F.sum("passtot").alias("passengers"))
    )


def rollup(ridership: DataFrame) -> DataFrame:
    """Roll up passengers by month, service group and operator, with subtotals at every `depth`."""
    dimensions = ["month_start", "grupo", "empresa"]
    measures = ["row_count", "passpag", "passgra", "passtot"]
    operator_totals = (
        _filter_valid_ridership(ridership)
        .groupBy(_month_start(), "grupo", "empresa")
        .agg(
            F.count("*").alias("row_count"),
            *[_sum_or_zero(name).alias(name) for name in measures[1:]]
        )
    )
    depth = (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth")
    return (
        operator_totals.rollup(dimensions)
        .agg(depth, *[F.sum(name).alias(name) for name in measures])
        .select(
            "depth",
            *dimensions,
            *measures,
            F.try_divide("passgra", "passtot").alias("free_share")
        )
    )


def get_top_routes(ridership: DataFrame) -> DataFrame:
    """Return the busiest routes per month and service group, with their share of passengers."""
    # Wrap the join key in a struct so that rows with a null service group still match.
    market_key = F.struct(_month_start(), "grupo").alias("market")
    route_totals = (
        _filter_valid_ridership(ridership)
        .filter(F.isnotnull("letreiro"))
        .groupBy(market_key, "letreiro")
        .agg(F.sum("passtot").alias("passengers"))
    )
    market_totals = route_totals.groupBy("market").agg(
        F.sum("passengers").alias("all_passengers")
    )
    top_routes = top_n_per_key(
        route_totals, ["market"], [F.desc("passengers"), "letreiro"], TOP_N_ROUTES
    )
    share = F.try_divide("passengers", "all_passengers").alias("share")
    return top_routes.join(market_totals, "market").select(
        "market.*", "place", "letreiro", "passengers", share
    )


def compute_weekday_profile(ridership: DataFrame) -> DataFrame:
    """Average daily passengers per route and weekday. Missing dates are skipped, not counted as zero."""
    weekday_means = [
        F.avg(
            F.when(F.weekday("service_date") == day_index, F.col("passengers"))
        ).alias(day)
        for day_index, day in enumerate(WEEKDAYS)
    ]
    return (
        aggregate_daily_passengers(ridership)
        .groupBy("letreiro")
        .agg(F.count("*").alias("days"), *weekday_means)
    )


def compute_monthly_change(ridership: DataFrame) -> DataFrame:
    """Compute each route's passenger change from the previous calendar month and year-to-date total."""
    monthly_totals = (
        _filter_valid_ridership(ridership)
        .filter(F.isnotnull("letreiro"))
        .groupBy("letreiro", _month_start())
        .agg(F.sum("passtot").alias("passengers"))
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy("letreiro").orderBy(month_index).rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("letreiro", F.year("month_start")).orderBy(
        "month_start"
    )
    previous = F.col("previous_passengers")
    return (
        monthly_totals.withColumn(
            "previous_passengers", F.sum("passengers").over(previous_month_window)
        )
        .withColumn(
            "change_ratio", F.try_divide(F.col("passengers") - previous, previous)
        )
        .withColumn("year_to_date", F.sum("passengers").over(ytd_window))
    )


def detect_anomalies(ridership: DataFrame) -> DataFrame:
    """Return days with under half or over twice the route's trailing median for that weekday."""
    baseline_window = (
        Window.partitionBy("letreiro", F.weekday("service_date"))
        .orderBy(F.unix_date("service_date"))
        .rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    week_count = F.size("history")
    middle_values = [
        F.get("history", ((week_count - offset) / 2).cast("int")) for offset in (1, 0)
    ]
    passengers = F.col("passengers")
    baseline = F.col("baseline")
    anomaly_type = F.when(passengers < baseline / 2, "drop").when(
        passengers > baseline * 2, "surge"
    )
    return (
        aggregate_daily_passengers(ridership)
        .withColumn(
            "history", F.sort_array(F.collect_list("passengers").over(baseline_window))
        )
        .filter(week_count >= MIN_BASELINE_WEEKS)
        .withColumn("baseline", sum(middle_values) / 2)
        .withColumn("kind", anomaly_type)
        .filter((baseline > 0) & F.isnotnull("kind"))
        .drop("history")
    )


def compute_passengers_per_vehicle(
    ridership: DataFrame, positions: DataFrame
) -> DataFrame:
    """Divide each route's daily passengers by the distinct vehicles seen in either direction."""
    route_code = F.replace("letreiro_completo", F.lit("-"), F.lit(""))
    vehicle_counts = (
        positions.filter(
            F.isnotnull("letreiro_completo") & F.isnotnull("prefixo_veiculo")
        )
        .groupBy(
            route_code.alias("letreiro"),
            clock.local_date("captured_at").alias("service_date"),
        )
        .agg(F.count_distinct("prefixo_veiculo").alias("vehicles"))
    )
    joined = vehicle_counts.join(
        aggregate_daily_passengers(ridership), ["letreiro", "service_date"], "left"
    )
    return joined.withColumn("per_vehicle", F.col("passengers") / F.col("vehicles"))


def estimate_fare_revenue(ridership: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Estimate each operator's monthly revenue and value of free rides at the standard bus fare."""
    fare = (
        gtfs.parse_records(feed_lines, "fare_attributes.txt")
        .filter(F.get("fields", 0) == STANDARD_FARE_TYPE)
        .agg(F.min(text.price(F.get("fields", 1))))
        .scalar()
    )

    def multiply_by_fare(rides_col: str) -> Column:
        return (F.col(rides_col).cast("decimal(20,0)") * F.col("fare")).cast(
            "decimal(28,6)"
        )

    return (
        _filter_valid_ridership(ridership)
        .groupBy(_month_start(), "empresa")
        .agg(
            _sum_or_zero("passpag").alias("paying"),
            _sum_or_zero("passgra").alias("free"),
        )
        .withColumn("fare", fare)
        .withColumns(
            {"revenue": multiply_by_fare("paying"), "waived": multiply_by_fare("free")}
        )
        .drop("fare")
    )


def expand_service_dates(feed_lines: DataFrame) -> DataFrame:
    """Expand the static GTFS calendar to one row per `service_id` and active date (`data`)."""
    start = F.col("start_date")
    end = F.col("end_date")
    calendar = (
        gtfs.get_valid_records(feed_lines, "calendar.txt").dropna().filter(start <= end)
    )
    # Explode by year first to keep the arrays small for calendars that end in the year 9999.
    year_start, year_end = (
        F.make_date("year", F.lit(m), F.lit(d)) for m, d in ((1, 1), (12, 31))
    )
    dates = F.sequence(F.greatest(start, year_start), F.least(end, year_end))
    return (
        calendar.withColumn("year", F.explode(F.sequence(F.year(start), F.year(end))))
        .withColumn("data", F.explode(dates))
        .filter(F.array(*WEEKDAYS)[F.weekday("data")])
        .select("service_id", "data")
        .distinct()
    )


def aggregate_by_service(ridership: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Sum network-wide passengers over each service's active dates, by month."""
    daily_totals = (
        _filter_valid_ridership(ridership)
        .groupBy("data")
        .agg(F.sum("passtot").alias("passengers"))
    )
    return (
        expand_service_dates(feed_lines)
        .join(daily_totals, "data", "left")
        .groupBy("service_id", _month_start())
        .agg(
            F.count("*").alias("service_days"),
            F.count("passengers").alias("days_with_data"),
            _sum_or_zero("passengers").alias("passengers"),
        )
    )
