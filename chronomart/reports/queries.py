"""Report queries that run against a folder of input data."""

from pyspark.sql import DataFrame, SparkSession

from chronomart import defaults
from chronomart.models.catalog import Models
from chronomart.plans.incremental import ORDERS, load_in_runs
from chronomart.reports import attribution, customers, lateness, trading
from chronomart.storage.warehouse import Warehouse


def revenue_by_business_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders and revenue by business date, with late-arrival subtotals and the maximum lag."""
    return lateness.summarize_revenue_by_business_date(
        Models.over(spark, folder).fct_orders
    )


def late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders loaded more than one day after their business date."""
    return lateness.find_late_orders(Models.over(spark, folder).fct_orders)


def ingestion_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders and revenue by ingestion lag in days."""
    return lateness.build_lag_histogram(Models.over(spark, folder).fct_orders)


def order_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count source orders and distinct load dates for each business date."""
    return lateness.build_load_profile(Models.over(spark, folder).stg_order_headers)


def restated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return sold lines that were loaded after their header."""
    return lateness.find_restated_lines(Models.over(spark, folder).sold_lines)


def restated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return sold orders with lines loaded after their header, and the revenue from those lines."""
    return lateness.find_restated_orders(Models.over(spark, folder).sold_lines)


def closed_day_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return dates whose reported order count or revenue changed in a later incremental run."""
    fact = ORDERS.only("gross_revenue")
    table = load_in_runs(Models.over(spark, folder), Warehouse.scratch(spark), fact)
    order_snapshots = [
        table.version(version).read() for version in range(1, table.next_number())
    ]
    return lateness.find_closed_day_revisions(order_snapshots)


def city_attribution_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by the customer's current city and their city at the time of sale."""
    models = Models.over(spark, folder)
    return attribution.build_city_matrix(
        models.attributed_orders, models.latest_customer_versions
    )


def tier_attribution_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by the customer's loyalty tier at the time of sale and their current tier."""
    models = Models.over(spark, folder)
    return attribution.build_tier_matrix(
        models.attributed_orders, models.latest_customer_versions
    )


def city_revenue_two_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Compare revenue per customer city under current and point-in-time attribution."""
    models = Models.over(spark, folder)
    return attribution.compare_city_attribution(
        models.attributed_orders, models.latest_customer_versions
    )


def changed_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each customer's sales attributed to superseded customer versions."""
    models = Models.over(spark, folder)
    return attribution.summarize_changed_customer_sales(
        models.attributed_orders, models.latest_customer_versions
    )


def erased_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize daily sales for erased customers."""
    models = Models.over(spark, folder)
    return attribution.summarize_erased_customer_sales(
        models.fct_order_lines, models.latest_customer_versions, models.order_profile
    )


def franchisee_revenue_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Return each truck's revenue by franchisee at the time of sale, with its current franchisee."""
    models = Models.over(spark, folder)
    return attribution.summarize_franchisee_revenue(
        models.fct_orders, models.truck_versions, models.order_profile
    )


def customer_base_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by city and tier for each day through the as-of date."""
    models = Models.over(spark, folder)
    start_date = defaults.FIRST_TRADING_DAY
    end_date = models.as_of.date()
    return customers.count_customers_by_day(
        models.customer_versions, start_date, end_date
    )


def customer_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count all customers ever recorded by whether they are current or erased."""
    return customers.count_customers_by_status(
        Models.over(spark, folder).latest_customer_versions
    )


def customer_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group current customer IDs by person, matching on shared emails and phone numbers."""
    return customers.find_duplicate_groups(Models.over(spark, folder).stg_customers)


def weekly_sales_review(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize sales by truck and week for the weekly review."""
    models = Models.over(spark, folder).computing_once(
        "stg_order_headers", "stg_order_lines"
    )
    return trading.build_weekly_review(
        models.agg_daily_truck_performance, models.fct_order_lines, models.dim_date
    )


def cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cancellation rate and lost revenue by reporting region and channel."""
    models = Models.over(spark, folder)
    return trading.compute_cancellation_rates(
        models.orders_cleaned, models.order_rollup
    )


def truck_status_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each truck's contiguous status periods and their durations."""
    models = Models.over(spark, folder)
    return trading.compute_status_periods(models.truck_versions, models.as_of.date())


def sales_at_old_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize sales made at prices that differ from the current menu price."""
    models = Models.over(spark, folder)
    return trading.summarize_sales_at_old_prices(
        models.sold_lines, models.dim_menu_item
    )


def margin_at_historical_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each item's margin restatement from applying current costs to historical sales."""
    models = Models.over(spark, folder)
    menu_changes = models.sources["raw_menu_item"]
    return trading.compute_margin_at_historical_cost(
        models.sold_lines, menu_changes, models.line_profile
    )
