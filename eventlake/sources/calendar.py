"""Date helpers and date spines, for reports that must include days and hours with no events."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from eventlake.functions.clock import DAY, HOUR

ONE_DAY = timedelta(days=1)


def today() -> date:
    """Return the current UTC date, regardless of the system time zone."""
    return datetime.now(UTC).date()


def midnight(day: date) -> datetime:
    """Return the start of ``day`` as a UTC datetime."""
    return datetime.combine(day, time.min, UTC)


def is_during(ts_col: str, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp's UTC date is between ``first_day`` and ``last_day``, inclusive."""
    return (col(ts_col) >= midnight(first_day)) & (
        col(ts_col) < midnight(last_day + ONE_DAY)
    )


def is_on(date_col: str, days: Sequence[date]) -> Column:
    """Check whether a date column is in ``days``. Supports Parquet predicate pushdown."""
    return expr(f"{date_col} IN ({_date_literals(days)})") if days else lit(False)


def days_between(first_day: date, last_day: date) -> list[date]:
    """Return all dates from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(
            f"The last day {last_day} lies before the first day {first_day}."
        )
    return [first_day + n * ONE_DAY for n in range((last_day - first_day).days + 1)]


def day_rows(spark: SparkSession, days: Sequence[date], date_col: str) -> DataFrame:
    """Build a date spine with one row per distinct date, in the column named by ``date_col``."""
    dates_sql = f"cast(array({_date_literals(days)}) AS array<date>)"
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode({dates_sql}) AS {date_col}"
    )


def hour_rows(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Build an hourly spine with one ``hour_start`` row per UTC hour in an inclusive date range."""
    start, end = (int(midnight(day).timestamp()) for day in (first_day, last_day))
    hours = spark.range(start, end + DAY, HOUR, numPartitions=1)
    return hours.select(timestamp_seconds("id").alias("hour_start"))


def days_in(df: DataFrame, date_col: str = "event_date") -> list[date]:
    """Return a column's distinct non-null dates, sorted. Low cardinality makes collecting safe."""
    distinct_dates = df.select(date_col).filter(col(date_col).isNotNull()).distinct()
    return sorted(row[date_col] for row in distinct_dates.collect())


def _date_literals(days: Sequence[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(days)))
