"""Wall-clock time arithmetic that is independent of the session time zone.

Tills record local times without a zone. ``date_trunc``, ``unix_timestamp`` and ``timestampdiff``
would interpret them in the session time zone, shifting any that fall in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, expr, hour, lit, pmod, trunc

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def wall_clock(moment: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    if moment.tzinfo is not None:
        raise ValueError(
            f"expected a wall-clock time without a zone, not {moment.isoformat()}"
        )
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def add_seconds(moment: Column, seconds: Column | int) -> Column:
    return moment + expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, truncated toward zero."""
    return (end - start).cast("bigint")


def period_number(moment: Column, seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counting from year 1."""
    return call_function(
        "div", whole_seconds_between(wall_clock(datetime.min), moment), lit(seconds)
    )


def day_of(moment: Column) -> Column:
    return moment.cast("date")


def day_column_name(time_column: str) -> str:
    """Return the name of the optional date column that a table derives from a timestamp column."""
    return f"{time_column}_day"


def filter_since(df: DataFrame, time_column: str, moment: Column) -> DataFrame:
    """Return the rows at or after a literal timestamp.

    Spark's Parquet reader supports data skipping on dates but not on ``timestamp_ntz``, so the filter is
    also applied to the derived date column (see ``day_column_name``) if the table has one.
    """
    if day_column_name(time_column) in df.columns:
        df = df.filter(col(day_column_name(time_column)) >= day_of(moment))
    return df.filter(col(time_column) >= moment)


def month_of(moment: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(moment), "month")


def hour_start(moment: Column) -> Column:
    return add_seconds(_start_of_day(moment), hour(moment) * HOUR)


def in_daily_range(moment: Column, start: time, end: time) -> Column:
    """Check whether the time of day is between ``start`` and ``end``, inclusive.

    The range wraps past midnight if ``end`` is before ``start``, and covers the whole day if they are equal.
    """
    micros_per_day = DAY * 1_000_000
    time_micros = (seconds_between(_start_of_day(moment), moment) * 1_000_000).cast(
        "bigint"
    )
    range_micros = (
        _microseconds_since_midnight(end) - _microseconds_since_midnight(start)
    ) % micros_per_day or micros_per_day
    return (
        pmod(time_micros - _microseconds_since_midnight(start), lit(micros_per_day))
        <= range_micros
    )


def _start_of_day(moment: Column) -> Column:
    return day_of(moment).cast("timestamp_ntz")


def _microseconds_since_midnight(time_of_day: time) -> int:
    return (
        time_of_day.hour * HOUR + time_of_day.minute * MINUTE + time_of_day.second
    ) * 1_000_000 + time_of_day.microsecond
