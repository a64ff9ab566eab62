"""Reports comparing point-in-time and current-state sales attribution.

To avoid join skew, lines are aggregated per order before the header join, and per customer before the
customer dimension join. A high-volume account therefore contributes only a few rows to that join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.money import MONEY_TYPE, to_money, total
from chronomart.operators.asof import join_as_of
from chronomart.operators.joins import join_lookup


def _aggregate_by_customer(
    orders_df: DataFrame, customers_df: DataFrame, *group_columns: str
) -> DataFrame:
    totals_df = orders_df.groupBy("customer_id", *group_columns).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("order_gross_revenue").alias("revenue"),
    )
    return totals_df.join(
        customers_df.withColumn("is_known", F.lit(True)), "customer_id", "left"
    )


def _build_attribution_matrix(
    sales_df: DataFrame, **columns_by_alias: str
) -> DataFrame:
    return (
        sales_df.where("is_known")
        .groupBy(
            *(F.col(column).alias(alias) for alias, column in columns_by_alias.items())
        )
        .agg(F.sum("line_count").alias("line_count"), total("revenue").alias("revenue"))
    )


def build_city_matrix(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Aggregate known customers' sales by current city and city at the time of sale."""
    sales_df = _aggregate_by_customer(orders_df, customers_df, "customer_city_at_order")
    return _build_attribution_matrix(
        sales_df, city_today="city", city_at_time_of_sale="customer_city_at_order"
    ).selectExpr(
        "city_today",
        "city_at_time_of_sale",
        "(city_today = city_at_time_of_sale) IS NOT TRUE AS methods_disagree",
        "line_count",
        "revenue",
    )


def build_tier_matrix(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Aggregate known customers' sales by loyalty tier at the time of sale and current tier."""
    sales_df = _aggregate_by_customer(orders_df, customers_df, "customer_tier_at_order")
    return _build_attribution_matrix(
        sales_df,
        tier_at_time_of_sale="customer_tier_at_order",
        tier_today="loyalty_tier",
    )


def compare_city_attribution(
    orders_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Compare each city's current-state and point-in-time revenue in one pass over the lines.

    Null cities are not treated as equal, so each attribution method keeps its own null row.
    """
    attributed_df = _aggregate_by_customer(
        orders_df, customers_df, "customer_city_at_order"
    ).selectExpr(
        "is_known",
        "revenue",
        "stack(2, true, city, false, customer_city_at_order) AS (is_today, city)",
    )
    return (
        attributed_df.where("is_known OR NOT is_today")
        .groupBy("city", F.expr("city IS NULL AND is_today").alias("null_side"))
        .agg(
            total("if(is_today, revenue, NULL)").alias("revenue_current_state"),
            total("if(is_today, NULL, revenue)").alias("revenue_point_in_time"),
        )
        .drop("null_side")
        .withColumn(
            "difference",
            to_money(
                "zeroifnull(revenue_point_in_time) - zeroifnull(revenue_current_state)"
            ),
        )
    )


def summarize_changed_customer_sales(
    orders_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Summarize the sales attributed to each customer's expired versions."""
    affected_orders_df = orders_df.where("customer_has_changed_since")
    sales_df = _aggregate_by_customer(
        affected_orders_df,
        customers_df,
        "customer_city_at_order",
        "customer_tier_at_order",
    )
    return sales_df.selectExpr(
        "customer_id",
        "full_name",
        "customer_city_at_order AS city_then",
        "city AS city_now",
        "customer_tier_at_order AS tier_then",
        "loyalty_tier AS tier_now",
        "line_count AS affected_lines",
        f"CAST(revenue AS {MONEY_TYPE}) AS affected_revenue",
    )


def summarize_erased_customer_sales(
    lines_df: DataFrame, customers_df: DataFrame, profile_df: DataFrame | None = None
) -> DataFrame:
    """Summarize daily sales for erased customers, whose sales are retained after deletion in the source."""
    erased_ids_df = customers_df.where("is_deleted_in_source").select("customer_id")
    matched_df = join_lookup(
        lines_df,
        erased_ids_df,
        "customer_id",
        spread_by="order_line_id",
        profile=profile_df,
        how="left_semi",
    )
    return matched_df.groupBy("customer_id", "order_date").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count("*").alias("line_count"),
        total("line_gross_revenue").alias("revenue"),
        F.max("customer_city_at_order").alias("city_at_time_of_sale"),
    )


def summarize_franchisee_revenue(
    orders_df: DataFrame,
    truck_versions_df: DataFrame,
    profile_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each truck's sales by franchisee at the time of sale, and add its current franchisee."""
    owners_df = truck_versions_df.selectExpr(
        "truck_id",
        "effective_from AS valid_from",
        "valid_to",
        "franchisee_name AS franchisee_at_sale",
    )
    sales_df = (
        join_as_of(
            orders_df,
            owners_df,
            "truck_id",
            "order_ts",
            spread_by="order_id",
            profile=profile_df,
        )
        .groupBy("truck_id", "franchisee_at_sale")
        .agg(
            F.count("*").alias("order_count"),
            total("gross_revenue").alias("gross_revenue"),
            total("net_revenue").alias("net_revenue"),
            F.min("order_ts").alias("first_sale_ts"),
            F.max("order_ts").alias("last_sale_ts"),
        )
    )
    current_owners_df = truck_versions_df.where("is_current").selectExpr(
        "truck_id", "franchisee_name AS franchisee_now"
    )
    return sales_df.join(current_owners_df, "truck_id", "left").select(
        "truck_id", "franchisee_at_sale", "franchisee_now", *sales_df.columns[2:]
    )
