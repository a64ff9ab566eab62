"""Query entry points that build each model from an input folder.

Staging and intermediate models are views. Marts are tables: they are published to a scratch
warehouse, fully overwriting any previous version, and then read back.
"""

from pyspark.sql import DataFrame, SparkSession

from chronomart.functions.keys import surrogate_key
from chronomart.models import dimensions
from chronomart.models.catalog import Models
from chronomart.storage.warehouse import Warehouse


def _publish_and_read(spark: SparkSession, folder: str, model_name: str) -> DataFrame:
    return (
        Warehouse.scratch(spark)[model_name]
        .replace(Models.over(spark, folder)[model_name])
        .read()
    )


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return current customers with whitespace trimmed and case normalized."""
    return Models.over(spark, folder).stg_customers


def stg_trucks(spark: SparkSession, folder: str) -> DataFrame:
    """Return current trucks with whitespace trimmed and case normalized."""
    return Models.over(spark, folder).stg_trucks


def stg_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return current locations with whitespace trimmed and case normalized."""
    return Models.over(spark, folder).stg_locations


def stg_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return current orders of any status, with business date and normalized codes."""
    return Models.over(spark, folder).stg_order_headers


def stg_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return current order lines with gross revenue at the price paid."""
    return Models.over(spark, folder).stg_order_lines


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's surrogate keys, including a visit key of customer, timestamp and channel."""
    return Models.over(spark, folder).stg_order_headers.select(
        "order_id",
        surrogate_key("order_id").alias("order_key"),
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("customer_id", "order_ts", "order_channel_code").alias(
            "visit_key"
        ),
    )


def orders_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order with its channel, location, reporting region and cancellation flag."""
    return Models.over(spark, folder).orders_cleaned


def order_lines_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order line with its menu item, cost and margin."""
    return Models.over(spark, folder).order_lines_enriched


def order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return line totals and the latest line load time per order."""
    return Models.over(spark, folder).order_rollup


def order_lines_attributed(spark: SparkSession, folder: str) -> DataFrame:
    """Return every line that has a header, with the customer version valid at order time."""
    return Models.over(spark, folder).order_lines_attributed


def customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer history with the recorded and backdated start time of each version."""
    return Models.over(spark, folder).customer_versions


def truck_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return truck history with the recorded and backdated start time of each version."""
    return Models.over(spark, folder).truck_versions


def sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build a date dimension spanning full calendar years that covers every order date."""
    models = Models.over(spark, folder)
    date_spine = dimensions.full_year_date_spine(models.stg_order_headers, "order_date")
    return dimensions.build_date_dimension(date_spine, models.as_of.date())


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest version of each customer, including deleted customers."""
    return _publish_and_read(spark, folder, "dim_customer")


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every customer version with its validity interval and flags."""
    return _publish_and_read(spark, folder, "dim_customer_history")


def dim_truck(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each truck's current version with its primary location."""
    return _publish_and_read(spark, folder, "dim_truck")


def dim_truck_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every truck version, covering location, status and ownership changes."""
    return _publish_and_read(spark, folder, "dim_truck_history")


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Publish current locations with their reporting region and currency."""
    return _publish_and_read(spark, folder, "dim_location")


def dim_menu_item(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current menu with unit margins."""
    return _publish_and_read(spark, folder, "dim_menu_item")


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a full refresh of the order fact."""
    return _publish_and_read(spark, folder, "fct_orders")


def fct_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a full refresh of the order line fact, with current and point-in-time customer keys."""
    return _publish_and_read(spark, folder, "fct_order_lines")


def agg_daily_truck_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Publish revenue, margin and volume per truck and day."""
    return _publish_and_read(spark, folder, "agg_daily_truck_performance")
