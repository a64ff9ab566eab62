"""Daily revenue forecasts per truck, based on level and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.money import MONEY_TYPE


def _sum(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (total, number) -> total + number)"


def _mean(array_sql: str) -> str:
    return f"{_sum(array_sql)} / size({array_sql})"


def forecast_truck_revenue(
    orders_df: DataFrame,
    training_start: date,
    forecast_start: date,
    horizon_days: int = 14,
) -> DataFrame:
    """Return actual, baseline and predicted revenue per forecast day for trucks with training data.

    The baseline is the truck's mean daily revenue, counting days without orders as 0. The forecast
    shrinks the day-of-week mean towards the baseline, more strongly when day-to-day noise is large
    relative to the variance between weekdays (a James-Stein estimate).

    Orders are aggregated by day first, so each series has one entry per day regardless of order volume.
    Floating-point sums run over that series in date order, which makes the result deterministic.
    """
    training_days = (forecast_start - training_start).days
    if training_days < 14:
        raise ValueError("a weekly pattern takes at least two weeks of training days")
    last_day = training_days + horizon_days - 1

    series_df = (
        orders_df.withColumn("day", F.datediff("order_date", F.lit(training_start)))
        .where(f"truck_id IS NOT NULL AND day BETWEEN 0 AND {last_day}")
        .groupBy("truck_id", "day")
        .agg(F.sum("gross_revenue").alias("revenue"))
        .groupBy("truck_id")
        .agg(F.expr("map_from_entries(collect_list((day, revenue))) AS revenue_on"))
        .where(f"array_min(map_keys(revenue_on)) < {training_days}")
    )
    history_sql = f"transform(sequence(0, {training_days - 1}), day -> double(coalesce(revenue_on[day], 0)))"
    same_weekday_sql = "filter(past, (revenue, day) -> day % 7 = weekday)"
    explained_sum_squares = _sum(
        "transform(past, (revenue, day) -> pow(pattern[day % 7] - level, 2))"
    )
    residual_sum_squares = _sum(
        "transform(past, (revenue, day) -> pow(revenue - pattern[day % 7], 2))"
    )
    shrinkage = f"try_divide((7 - 3) * {residual_sum_squares} / {training_days - 7}, {explained_sum_squares})"
    return (
        series_df.withColumn("past", F.expr(history_sql))
        .withColumn("level", F.expr(_mean("past")))
        .withColumn(
            "pattern",
            F.expr(f"transform(sequence(0, 6), weekday -> {_mean(same_weekday_sql)})"),
        )
        .withColumn("trust", F.expr(f"greatest(0, 1 - {shrinkage})"))
        .withColumn("day", F.expr(f"explode(sequence({training_days}, {last_day}))"))
        .selectExpr(
            "truck_id",
            f"date_add(DATE '{training_start}', day) AS business_date",
            f"CAST(coalesce(revenue_on[day], 0) AS {MONEY_TYPE}) AS actual_revenue",
            "level AS baseline_revenue",
            "greatest(0, level + trust * (pattern[day % 7] - level)) AS predicted_revenue",
        )
    )
