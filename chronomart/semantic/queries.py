"""Metric queries that run against a folder of input data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chronomart import defaults
from chronomart.models.catalog import Models
from chronomart.semantic import questions
from chronomart.semantic.model import MetricModel
from chronomart.semantic.registry import ModelRegistry
from chronomart.semantic.sales import SALES, SALES_AT_TIME_OF_SALE
from chronomart.semantic.view import Between, MetricView, Threshold
from chronomart.storage.warehouse import Warehouse

ALL_METRICS = [metric.name for metric in SALES.metrics]
DEFAULT_QUESTION = "How much turnover and profit did each operator make per weekday, and from how many orders?"


def _sales(spark: SparkSession, folder: str, model: MetricModel = SALES) -> MetricView:
    """Build a metric view that uses current customer attributes, skipping the point-in-time join."""
    models = Models.over(spark, folder)
    return MetricView(
        model, models.using(fct_order_lines=models.sold_lines), models.order_profile
    )


def _publish_and_reload(spark: SparkSession, model: MetricModel) -> MetricModel:
    registry = ModelRegistry(Warehouse.scratch(spark))
    registry.publish(model)
    return registry.load(model.name)


def publish_semantic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and reload the sales model, then validate its keys and relationships against the marts."""
    return _sales(spark, folder, _publish_and_reload(spark, SALES)).validate()


def metrics_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all sales metrics without grouping."""
    return _sales(spark, folder).query(ALL_METRICS)


def metrics_every_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all sales metrics grouped by each dimension separately."""
    return _sales(spark, folder).breakdowns(
        ALL_METRICS, [d.name for d in SALES.dimensions]
    )


def metrics_by_truck(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, units and orders by truck name."""
    return _sales(spark, folder).query(
        ["total_revenue", "total_units", "order_count"], ["truck_name"]
    )


def metrics_by_category_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue and margin by menu category and weekday."""
    return _sales(spark, folder).query(
        ["total_revenue", "total_margin", "gross_margin_pct"],
        ["item_category", "day_of_week_name"],
    )


def metrics_by_city_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue and orders by current customer city and loyalty tier."""
    return _sales(spark, folder).query(
        ["total_revenue", "order_count"], ["customer_city", "loyalty_tier"]
    )


def metrics_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, orders and units by business date."""
    return _sales(spark, folder).query(
        ["total_revenue", "order_count", "total_units"], ["order_date"]
    )


def metrics_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all sales metrics by customer city and loyalty tier at the time of sale."""
    models = Models.over(spark, folder)
    view = MetricView(
        _publish_and_reload(spark, SALES_AT_TIME_OF_SALE), models, models.order_profile
    )
    return view.query(ALL_METRICS, ["customer_city", "loyalty_tier"])


def metrics_by_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Query across three tables using business synonyms for metrics and dimensions."""
    return _sales(spark, folder).query(
        ["turnover", "gross profit", "transactions", "AOV"],
        ["operator", "food type", "how it was ordered"],
    )


def metrics_top_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trading city's top three items by March margin, among those in at least ten orders."""
    return _sales(spark, folder).query(
        ["total_revenue", "total_margin", "order_count"],
        ["trading_city", "item_name"],
        where={"order_date": Between(date(2026, 3, 1), date(2026, 3, 31))},
        having=[Threshold("orders", ">=", 10)],
        order_by=["-profit", "item_name"],
        limit=3,
        per=["trading_city"],
        numbered=True,
    )


def gold_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spend by customer name for current gold-tier customers."""
    return _sales(spark, folder).query(
        ["total_revenue", "order_count", "avg_order_value"],
        ["customer_name"],
        where={"loyalty_tier": ["GOLD"]},
    )


def answer_sales_question(
    spark: SparkSession, folder: str, question: str = DEFAULT_QUESTION
) -> DataFrame:
    """Answer a natural-language question using the sales model."""
    return questions.answer_question(
        _sales(spark, folder), question, defaults.AS_OF.date()
    )
