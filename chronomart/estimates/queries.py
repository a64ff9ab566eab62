"""Queries that compute approximate aggregates and predictions from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from chronomart import defaults
from chronomart.estimates import cancellations, forecast, sketches
from chronomart.models.catalog import Models
from chronomart.sources.feeds import Sources
from chronomart.storage.warehouse import Warehouse


def approx_distinct_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct customers per truck, per month and overall by merging stored daily sketches."""
    sketches_df = sketches.customer_sketches(Models.over(spark, input_dir).sold_lines)
    sketch_table = Warehouse.scratch(spark)["daily_customer_sketches"].replace(
        sketches_df
    )
    return sketches.distinct_customers(sketch_table.read())


def approx_load_delay_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of the load delays that the incremental lookback window must cover."""
    sources = Sources(spark, input_dir)
    return sketches.load_delay_quantiles(
        sources["raw_order_header"], sources["raw_order_line"]
    )


def forecast_truck_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast two weeks of daily revenue per truck, alongside actuals and a flat baseline."""
    orders_df = Models.over(spark, input_dir).fct_orders
    return forecast.forecast_truck_revenue(
        orders_df, defaults.FIRST_TRADING_DAY, defaults.FORECAST_START
    )


def predict_cancellations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the cancellation risk of recent orders with a model trained on earlier ones."""
    headers_df = Models.over(spark, input_dir).stg_order_headers
    return cancellations.predict_cancellations(headers_df, defaults.SCORING_START)
