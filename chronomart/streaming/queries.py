"""Query entry points for the streaming jobs. Each replays the stored feeds and returns the final table."""

from pyspark.sql import DataFrame, SparkSession

from chronomart.models.catalog import Models
from chronomart.sources.feeds import Sources
from chronomart.storage.scratch import materialize
from chronomart.storage.warehouse import Warehouse
from chronomart.streaming.customers import CustomerHistory
from chronomart.streaming.inbox import replay
from chronomart.streaming.lines import CurrentLines, LoadMonitor
from chronomart.streaming.orders import DailyCityRevenue, OrderTotals


def stream_order_line_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current order lines, upserted from the order line change stream."""
    return replay(CurrentLines(Warehouse.scratch(spark)), Sources(spark, data_dir))


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics on duplicate deliveries, invalid values and stalled loads in the line feed."""
    return replay(LoadMonitor(Warehouse.scratch(spark)), Sources(spark, data_dir))


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 customer history built from every change in the customer stream."""
    return replay(CustomerHistory(Warehouse.scratch(spark)), Sources(spark, data_dir))


def stream_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order totals built from the header and line streams."""
    return replay(OrderTotals(Warehouse.scratch(spark)), Sources(spark, data_dir)).drop(
        "order_ts"
    )


def stream_daily_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue by customer city at the time of sale, maintained from both order streams."""
    models = Models.over(spark, data_dir)
    job = DailyCityRevenue(
        Warehouse.scratch(spark), materialize(models.customer_versions)
    )
    return replay(job, models.sources)
