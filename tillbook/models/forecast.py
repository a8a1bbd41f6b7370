"""Forecast each shop's daily card spend, as a baseline for detecting incomplete data loads.

The forecast is the shop's level multiplied by a weekday seasonality factor. Factors are estimated across
the whole chain, because a single shop's daily spend is too noisy to reveal its weekly pattern.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    try_divide,
)
from pyspark.sql.types import DateType, DoubleType

from tillbook.functions.clock import day_of
from tillbook.functions.money import money_or_zero, sum_or_zero
from tillbook.models.fitting import settled
from tillbook.operators.purchases import filter_dated
from tillbook.schemas import ID, make_schema
from tillbook.session import materialize, new_scratch_path
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import VersionedTable

FORECASTS_SCHEMA = make_schema(shop_id=ID, sale_date=DateType(), forecast=DoubleType())
FORECAST_START_DATE = date(2024, 11, 4)
HALF_LIFE_DAYS = 56


def daily_spend(purchases: DataFrame) -> DataFrame:
    """Aggregate ``actual`` spend per shop and day, for days with card purchases."""
    by_shop_day = filter_dated(purchases).groupBy(
        "shop_id", day_of(col("event_time")).alias("sale_date")
    )
    return by_shop_day.agg(sum_or_zero("amount").alias("actual"))


def _decay_weight(age_days: Column | int) -> Column:
    """Return the exponential decay weight of a date ``age_days`` before the forecast start."""
    return F.pow(0.5, lit(age_days) / HALF_LIFE_DAYS)


def _to_decimal(value: Column) -> Column:
    """Cast to decimal so that sums do not depend on task completion order."""
    return value.cast("decimal(12,9)")


def _aggregate_weekday_history(actuals: DataFrame, start_date: date) -> DataFrame:
    """Aggregate ``spend`` and ``days`` since the first sale per shop and weekday, both unweighted and weighted.

    ``sale_date`` is the weekday's last occurrence before ``start_date``. The day weights form a geometric series,
    so no date spine is generated, however far back a till's clock was set.
    """
    start = lit(start_date)
    age_days = datediff(start, "sale_date")
    past_actuals = actuals.filter(age_days > 0)
    weekday_spend = past_actuals.groupBy(
        "shop_id", ((age_days - 1) % 7 + 1).alias("days_back")
    ).agg(
        F.sum("actual").alias("spend"),
        F.sum(_to_decimal(_decay_weight(age_days)) * col("actual")).alias(
            "weighted_spend"
        ),
    )
    shop_ages = past_actuals.groupBy("shop_id").agg(F.max(age_days).alias("age"))
    shop_weekdays = shop_ages.withColumn("days_back", explode(lit(list(range(1, 8)))))
    num_days = floor((col("age") - col("days_back")) / 7) + 1
    return shop_weekdays.join(
        weekday_spend, ["shop_id", "days_back"], "left"
    ).withColumns(
        {
            "sale_date": start - col("days_back"),
            "days": num_days,
            "weighted_days": _decay_weight(col("days_back"))
            * (1 - _decay_weight(7 * num_days))
            / (1 - _decay_weight(7)),
        }
    )


def _weekday_factor(weekday_history: DataFrame) -> Column:
    """Return a weekday's chain-wide mean spend relative to all weekdays, or 1 if it cannot be estimated."""
    by_weekday = weekday_history.filter("days > 0").groupBy(F.weekday("sale_date"))
    means = dict(by_weekday.agg(sum_or_zero("spend") / F.sum("days")).collect())
    if len(means) < 7 or min(means.values()) < 0 or not any(means.values()):
        return lit(1.0)
    factors = [
        settled(7 * means[weekday] / sum(means.values())) for weekday in range(7)
    ]
    return lit(factors)[F.weekday("sale_date")]


def forecast_spend(
    actuals: DataFrame, start_date: date, day_count: int = 28
) -> DataFrame:
    """Forecast daily spend from ``start_date`` for every shop with earlier sales, using only data before that date.

    A shop's level is an exponentially weighted mean of its full history. After its first sale, days without
    sales count as zero.
    """
    weekday_history = _aggregate_weekday_history(actuals, start_date)
    start = lit(start_date)
    factor = _weekday_factor(weekday_history)
    level = try_divide(
        F.sum("weighted_spend"), F.sum(_to_decimal(col("weighted_days") * factor))
    )
    return (
        weekday_history.groupBy("shop_id")
        .agg(greatest(level.cast("double"), lit(0.0)).alias("level"))
        .withColumn("sale_date", explode(sequence(start, start + (day_count - 1))))
        .select("shop_id", "sale_date", (col("level") * factor).alias("forecast"))
    )


def shop_spend_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START_DATE
) -> DataFrame:
    """Store four weeks of daily forecasts per shop, and return them joined with the actual spend."""
    actuals = materialize(
        daily_spend(ChainTables(spark, data_dir).purchases), "daily-spend"
    )
    forecast_table = VersionedTable(
        spark, new_scratch_path(spark, "forecasts"), FORECASTS_SCHEMA
    )
    forecast_table.overwrite(forecast_spend(actuals, start_date))
    joined = forecast_table.read().join(actuals, ["shop_id", "sale_date"], "left")
    return joined.select(
        "shop_id", "sale_date", money_or_zero("actual").alias("actual"), "forecast"
    )
