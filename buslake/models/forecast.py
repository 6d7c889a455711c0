"""Forecast daily passengers per route.

Each route has one level per weekday, and holidays are treated as Sundays. All routes share one
growth rate. Levels are medians, so they are robust to strikes, duplicate rows and data entry errors.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslake.models.evaluation import report_mae
from buslake.session import materialize
from buslake.storage.lake import Lake

MIN_TRAINING_DAYS = 28

# São Paulo's public holidays that fall on a fixed date, as MM-dd.
HOLIDAYS = (
    "01-01",
    "01-25",
    "04-21",
    "05-01",
    "07-09",
    "09-07",
    "10-12",
    "11-02",
    "11-15",
    "11-20",
    "12-25",
)


def _day_type(holidays: Sequence[str]) -> Column:
    is_holiday = F.right(F.col("service_date").cast("string"), F.lit(5)).isin(*holidays)
    return F.when(is_holiday, 6).otherwise(F.weekday("service_date"))


def _trend_factor(growth_rate: Column, origin: date) -> Column:
    return F.exp(growth_rate * F.datediff("service_date", F.lit(origin)))


def _fit_daily_growth(train_df: DataFrame, origin: date) -> float:
    """Fit the daily slope of log demand across all routes, excluding outlier days."""
    median_passengers = F.median("passengers").over(
        Window.partitionBy("letreiro", "day_type")
    )
    inliers = (
        train_df.withColumn("day", F.datediff("service_date", F.lit(origin)))
        .withColumn("ratio", F.try_divide("passengers", median_passengers))
        .filter(F.col("ratio").between(0.75, 1 / 0.75))
    )
    return inliers.agg(F.regr_slope(F.log("ratio"), "day")).first()[0] or 0.0


def fit(
    daily_df: DataFrame, cutoff_date: date, holidays: Sequence[str] = HOLIDAYS
) -> DataFrame:
    """Fit on dates before `cutoff_date` and return one row per route with enough history.

    `levels` holds the expected passengers per weekday, starting with Monday, as of the cutoff.
    `means` holds the simple weekday means used as the evaluation baseline.
    """
    train_df = daily_df.filter(F.col("service_date") < cutoff_date).withColumn(
        "day_type", _day_type(holidays)
    )
    growth_rate = F.lit(_fit_daily_growth(train_df, cutoff_date))
    detrended = F.try_divide("passengers", _trend_factor(growth_rate, cutoff_date))
    passengers = F.col("passengers")
    weekday = F.weekday("service_date")
    levels = F.array(
        [F.median(F.when(F.col("day_type") == day, detrended)) for day in range(7)]
    )
    means = F.array([F.avg(F.when(weekday == day, passengers)) for day in range(7)])
    return (
        train_df.groupBy("letreiro")
        .agg(F.count("*").alias("days"), levels.alias("levels"), means.alias("means"))
        .filter(F.col("days") >= MIN_TRAINING_DAYS)
        .withColumn("growth", growth_rate)
    )


def predict(
    model: DataFrame,
    start_date: date,
    end_date: date,
    holidays: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Return each route's `forecast` and `baseline` from `start_date` to `end_date`, inclusive.

    `start_date` must be the cutoff date that the model was fitted with.
    """
    level = F.greatest(F.col("levels")[_day_type(holidays)], F.lit(0.0))
    dates = F.sequence(F.lit(start_date), F.lit(end_date))
    return model.withColumn("service_date", F.explode(dates)).select(
        "letreiro",
        "service_date",
        (level * _trend_factor(F.col("growth"), start_date)).alias("forecast"),
        F.coalesce(F.col("means")[F.weekday("service_date")], F.lit(0.0)).alias(
            "baseline"
        ),
    )


def forecast_period(
    daily_df: DataFrame, start_date: date, end_date: date, lake: Lake
) -> DataFrame:
    """Train on earlier dates, publish the model, and return the period's forecasts and actuals."""
    daily_df = materialize(daily_df)
    model = lake.publish("ridership-model", fit(daily_df, start_date))
    actuals = daily_df.filter(F.col("service_date").between(start_date, end_date))
    holdout_df = predict(model, start_date, end_date).join(
        actuals.withColumnRenamed("passengers", "actual"),
        ["letreiro", "service_date"],
        "left",
    )
    report_mae("ridership-model", holdout_df, "actual", "forecast", lake)
    return holdout_df.select("letreiro", "service_date", "actual", "forecast")
