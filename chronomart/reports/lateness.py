"""Reports on how late-arriving orders and corrections affect previously reported figures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.money import to_money, total, sum_or_zero
from chronomart.session import union_all

# An order is on time if it is loaded by the day after the sale.
IS_LATE = "ingestion_lag_days > 1"
IS_RESTATED = "line_loaded_at > order_loaded_at"


def summarize_revenue_by_business_date(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by business date, with subtotals for late-arriving orders."""
    return orders.groupBy("order_date").agg(
        F.count("*").alias("order_count"),
        total("gross_revenue").alias("gross_revenue"),
        total("net_revenue").alias("net_revenue"),
        F.max("ingestion_lag_days").alias("worst_ingestion_lag_days"),
        F.count_if(F.expr(IS_LATE)).alias("orders_arriving_late"),
        sum_or_zero(f"if({IS_LATE}, gross_revenue, NULL)").alias(
            "revenue_arriving_late"
        ),
    )


def find_late_orders(orders: DataFrame) -> DataFrame:
    """Return late-arriving orders with their business date and arrival date."""
    return orders.where(IS_LATE).selectExpr(
        "order_id",
        "truck_id",
        "customer_id",
        "order_date",
        "CAST(order_loaded_at AS DATE) AS arrival_date",
        "ingestion_lag_days",
        "gross_revenue",
    )


def build_lag_histogram(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by ingestion lag in days."""
    return orders.groupBy("ingestion_lag_days").agg(
        F.count("*").alias("order_count"),
        total("gross_revenue").alias("revenue"),
        F.min("order_date").alias("earliest_business_date"),
        F.max("order_date").alias("latest_business_date"),
    )


def build_load_profile(headers: DataFrame) -> DataFrame:
    """Count source orders and distinct load dates for each business date."""
    return headers.groupBy("order_date").agg(
        F.count("*").alias("order_count"),
        F.expr("count(DISTINCT CAST(loaded_at AS DATE))").alias("distinct_load_dates"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def find_restated_lines(lines: DataFrame) -> DataFrame:
    """Return order lines loaded after their header, which indicates a correction."""
    return lines.where(IS_RESTATED).select(
        "order_line_id",
        "order_id",
        "order_date",
        "item_name",
        "quantity",
        "line_gross_revenue",
        "order_loaded_at",
        "line_loaded_at",
        F.datediff("line_loaded_at", "order_loaded_at").alias(
            "days_between_order_and_correction"
        ),
    )


def find_restated_orders(lines: DataFrame) -> DataFrame:
    """Return orders with at least one restated line, along with the revenue from those lines."""
    return (
        lines.groupBy("order_id", "order_date")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.expr(IS_RESTATED)).alias("restated_lines"),
            sum_or_zero("line_gross_revenue").alias("gross_revenue"),
            sum_or_zero(f"if({IS_RESTATED}, line_gross_revenue, NULL)").alias(
                "restated_revenue"
            ),
            F.max("line_loaded_at").alias("last_restated_at"),
        )
        .where("restated_lines > 0")
    )


def find_closed_day_revisions(order_snapshots: Sequence[DataFrame]) -> DataFrame:
    """Compare consecutive run snapshots and return previously reported dates whose totals changed."""
    all_snapshots = union_all(
        orders.selectExpr(f"{run_number} AS run", "order_date", "gross_revenue")
        for run_number, orders in enumerate(order_snapshots, start=1)
    )
    daily_totals = (
        all_snapshots.where("order_date IS NOT NULL")
        .groupBy("run", "order_date")
        .agg(F.count("*").alias("orders"), F.sum("gross_revenue").alias("revenue"))
    )
    # Each snapshot is both the "after" state of its own run and the "before" state of the next.
    stacked = daily_totals.selectExpr(
        "*", "stack(2, run, true, run + 1, false) AS (run_number, is_after)"
    )
    return (
        stacked.where(f"run_number <= {len(order_snapshots)}")
        .groupBy("run_number", "order_date")
        .agg(
            F.expr("sum(if(is_after, 0, orders))").alias("orders_before"),
            F.expr("sum(if(is_after, orders, 0))").alias("orders_after"),
            sum_or_zero("if(is_after, NULL, revenue)").alias("revenue_before"),
            sum_or_zero("if(is_after, revenue, NULL)").alias("revenue_after"),
        )
        .withColumn("revenue_change", to_money("revenue_after - revenue_before"))
        .where(
            "orders_before > 0 AND (orders_after <> orders_before OR revenue_change <> 0)"
        )
    )
