"""Forecast next week's event counts per hour and event type, for capacity planning.

The forecast is the typical count for that hour on a working day or weekend day, multiplied by a
day-of-week factor and a growth factor. All three use weighted medians over the full history, so
they are robust to outages and spikes. A day's weight decays with age, and is reduced for days with
almost no traffic, such as those containing only clock-skewed or late-arriving events.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from eventlake.functions.clock import (
    HOUR,
    day_start,
    hour_start,
    plus_seconds,
    utc_date,
)
from eventlake.functions.columns import is_type, or_zero
from eventlake.schemas import EVENT_TYPES
from eventlake.sources.calendar import ONE_DAY, day_rows, days_between, midnight
from eventlake.sources.datasets import read_table
from eventlake.workspace import create_unique_dir, materialize

FORECAST_DAYS = 7
HALF_LIFE_DAYS = 56

# Weighted medians require integer weights. Weights decay from this value, with a minimum of 1.
_FULL_WEIGHT = 2**30

# A trend fitted on fewer weeks than this is treated as noise.
TREND_WEEKS = 3


def forecast_week(events: DataFrame, first_day: date) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` counts by type for the week from ``first_day``."""
    work_dir = create_unique_dir(events.sparkSession, "forecast")
    forecast_dates = days_between(first_day, first_day + (FORECAST_DAYS - 1) * ONE_DAY)
    hourly_df = materialize(
        _fill_missing_hours(
            materialize(_count_hourly_events(events, forecast_dates[-1]), work_dir),
            forecast_dates,
        ),
        work_dir,
    )
    daily_df = materialize(_compute_day_weights(hourly_df, first_day), work_dir)

    profile_keys = ["is_weekend", "hour_of_day", "event_type"]
    history_df = hourly_df.join(daily_df.select("day", "weight"), "day")
    profile_df = history_df.groupBy(*profile_keys).agg(
        _weighted_median("actual").alias("usual")
    )
    day_type_median = _weighted_median("total").over(Window.partitionBy("is_weekend"))
    weekday_factors_df = (
        daily_df.withColumn("level", col("total") / day_type_median)
        .groupBy("weekday")
        .agg(_weighted_median("level").alias("level"))
    )
    forecast = (
        zeroifnull("usual")
        * coalesce("level", lit(1.0))
        * _growth_factor(daily_df, first_day)
    )
    return (
        hourly_df.filter(col("day") >= first_day)
        .join(profile_df, profile_keys, "left")
        .join(weekday_factors_df, "weekday", "left")
        .select("hour_start", "event_type", "actual", forecast.alias("forecast"))
    )


def _count_hourly_events(events: DataFrame, last_day: date) -> DataFrame:
    return (
        events.filter(
            (col("event_ts") < midnight(last_day + ONE_DAY)) & is_type(*EVENT_TYPES)
        )
        .groupBy(hour_start("event_ts").alias("hour_start"), "event_type")
        .agg(count("*").alias("actual"))
    )


def _fill_missing_hours(counts_df: DataFrame, forecast_dates: list[date]) -> DataFrame:
    """Zero-fill missing hours for each event type and add calendar columns.

    Covers the forecast dates and all days with events. Earlier days without events are excluded
    as uninformative: they are outages or predate the data lake.
    """
    return (
        day_rows(counts_df.sparkSession, forecast_dates, "day")
        .union(counts_df.select(utc_date("hour_start")))
        .distinct()
        .withColumn("hour_of_day", explode(lit(list(range(24)))))
        .withColumn(
            "hour_start", plus_seconds(day_start("day"), col("hour_of_day") * HOUR)
        )
        .withColumn("event_type", explode(lit(list(EVENT_TYPES))))
        .join(counts_df, ["hour_start", "event_type"], "left")
        .withColumns({"actual": or_zero("actual"), "weekday": weekday("day")})
        .withColumn("is_weekend", col("weekday") >= 5)
    )


def _compute_day_weights(hourly_df: DataFrame, first_day: date) -> DataFrame:
    """Return the event ``total`` and ``weight`` of each day before ``first_day``."""
    recency_weight = _FULL_WEIGHT * F.pow(
        0.5, datediff(lit(first_day), "day") / HALF_LIFE_DAYS
    )
    daily_df = (
        hourly_df.filter(col("day") < first_day)
        .groupBy("day", "weekday", "is_weekend")
        .agg(F.sum("actual").alias("total"))
    )
    median_total = (
        daily_df.withColumn("weight", floor(recency_weight) + 1)
        .select(_weighted_median("total"))
        .scalar()
    )
    volume_factor = least(2 * col("total") / median_total, lit(1.0))
    return daily_df.withColumn("weight", floor(recency_weight * volume_factor**2) + 1)


def _weighted_median(col_name: str) -> Column:
    return percentile(col_name, 0.5, col("weight"))


def _growth_factor(daily_df: DataFrame, first_day: date) -> Column:
    """Estimate next week's level relative to history, using a linear trend damped by R-squared."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("weight")) / F.sum("weight")

    def covariance(x: Column, y: Column) -> Column:
        return weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)

    week_offset = (
        floor(datediff("day", lit(first_day)) / 7).cast("double").alias("week")
    )
    weekly_df = daily_df.groupBy(week_offset).agg(
        _weighted_median("total").alias("level"), F.sum("weight").alias("weight")
    )
    week, level = col("week"), col("level")
    slope = try_divide(covariance(week, level), covariance(week, week))
    r_squared = least(
        slope * try_divide(covariance(week, level), covariance(level, level)), lit(1)
    )
    has_enough_history = F.sum("weight") >= TREND_WEEKS * F.max("weight")
    growth_rate = when(
        has_enough_history,
        -slope * weighted_mean(week) / weighted_mean(level) * r_squared,
    )
    return weekly_df.select(greatest(1 + zeroifnull(growth_rate), lit(0.0))).scalar()


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 1, 20)
) -> DataFrame:
    """Forecast a week of hourly event counts by type from earlier data, alongside the actuals."""
    return forecast_week(read_table(spark, data_dir, "raw_events"), first_day)


HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', event_ts) AS hour_start, event_type, count(*) AS actual
FROM raw_events GROUP BY ALL
"""
