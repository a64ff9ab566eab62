"""Truck and menu performance reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.clock import END_OF_TIME, timestamp_literal
from chronomart.functions.money import to_money, sum_or_zero
from chronomart.operators.asof import join_as_of
from chronomart.operators.changes import latest_changes
from chronomart.operators.joins import join_lookup
from chronomart.operators.windows import with_lead

TOP_TIERS = ("GOLD", "PLATINUM")


def build_weekly_review(
    daily_performance: DataFrame, lines: DataFrame, dates: DataFrame
) -> DataFrame:
    """Aggregate weekly sales per truck, with prior-week and point-in-time top-tier revenue.

    Distinct customer counts are not additive across days, so they are recomputed from order lines.
    """
    daily_totals = daily_performance.where(
        "truck_id IS NOT NULL AND business_date IS NOT NULL"
    ).withColumn(
        "week_start", F.expr("date_sub(business_date, weekday(business_date))")
    )
    weekly_totals = daily_totals.groupBy("week_start", "truck_id", "truck_name").agg(
        F.count("*").alias("trading_days"),
        F.sum("order_count").alias("order_count"),
        *(
            sum_or_zero(name).alias(name)
            for name in ("gross_revenue", "net_revenue", "gross_margin")
        ),
    )
    week_lookup = dates.selectExpr(
        "date_key", "date_sub(date_day, weekday(date_day)) AS week_start"
    )
    top_tier_revenue = (
        f"if(customer_tier_at_order IN {TOP_TIERS}, line_gross_revenue, NULL)"
    )
    customer_metrics = (
        join_lookup(
            lines, week_lookup, "date_key", spread_by="order_line_id", how="inner"
        )
        .groupBy("week_start", "truck_id")
        .agg(
            F.count_distinct("customer_id").alias("distinct_customers"),
            sum_or_zero(top_tier_revenue).alias("top_tier_revenue"),
        )
    )
    prior_week_window = (
        Window.partitionBy("truck_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_totals.join(customer_metrics, ["week_start", "truck_id"]).withColumn(
        "previous_week_revenue", F.max("gross_revenue").over(prior_week_window)
    )


def compute_cancellation_rates(orders: DataFrame, order_rollup: DataFrame) -> DataFrame:
    """Compute cancellation rate and lost revenue by region and channel. The rate ignores null statuses."""
    return (
        orders.join(order_rollup.hint("merge"), "order_id", "left")
        .groupBy("reporting_region", "order_channel_name")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_cancelled").alias("cancelled_orders"),
            F.count_if(F.isnull("is_cancelled")).alias("no_status_orders"),
            F.try_divide(F.count_if("is_cancelled"), F.count("is_cancelled")).alias(
                "cancellation_rate"
            ),
            sum_or_zero("if(is_cancelled, order_gross_revenue, NULL)").alias(
                "cancelled_revenue"
            ),
        )
    )


def compute_status_periods(truck_versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return each truck's contiguous status periods. Open periods are measured up to `as_of_date`."""
    truck_window = Window.partitionBy("truck_id").orderBy("valid_from")
    status_changed = ~F.col("truck_status").eqNullSafe(
        F.lag("truck_status").over(truck_window)
    )
    return (
        truck_versions.withColumn("starts_spell", status_changed)
        .withColumn("spell", F.count_if("starts_spell").over(truck_window))
        .groupBy("truck_id", "truck_status", "spell")
        .agg(
            F.min("valid_from").alias("spell_start"),
            F.nullif(F.max("valid_to"), timestamp_literal(END_OF_TIME)).alias(
                "spell_end"
            ),
            F.count("*").alias("version_count"),
        )
        .drop("spell")
        .withColumn(
            "duration_days",
            F.expr(
                f"datediff(coalesce(date(spell_end), DATE '{as_of_date}'), spell_start)"
            ),
        )
    )


def summarize_sales_at_old_prices(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Aggregate sales by item and outdated price, with the equivalent revenue at the current price."""
    sales_by_price = lines.groupBy("menu_item_id", "unit_price_usd").agg(
        F.count("*").alias("line_count"),
        F.expr("zeroifnull(sum(CAST(quantity AS BIGINT)))").alias("units"),
        F.max("order_date").alias("last_sold_date"),
    )
    old_price_sales = sales_by_price.join(menu_items, "menu_item_id").where(
        "unit_price_usd <> current_sale_price_usd"
    )
    return old_price_sales.select(
        "menu_item_id",
        "item_name",
        "unit_price_usd",
        "current_sale_price_usd",
        "line_count",
        "units",
        to_money("units * unit_price_usd").alias("revenue"),
        to_money("units * current_sale_price_usd").alias("revenue_at_current_price"),
        "last_sold_date",
    )


def compute_margin_at_historical_cost(
    lines: DataFrame, menu_changes: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Compare each item's cost of goods sold at point-in-time costs and at current costs.

    Costs come from the menu change feed, ignoring deletes. Sales with a null timestamp, or that
    predate the item's first change, fall back to the earliest recorded cost.
    """
    item_key = "menu_item_id"
    upserts = menu_changes.where("_op <> 'D'")
    initial_costs = upserts.groupBy(item_key).agg(
        F.expr(
            "min_by(zeroifnull(cost_of_goods_usd), (_loaded_at, _seq)) AS opening_cost"
        )
    )
    cost_versions = latest_changes(upserts, item_key, "_loaded_at").selectExpr(
        item_key,
        "_loaded_at AS valid_from",
        "zeroifnull(cost_of_goods_usd) AS cost_then",
    )
    cost_periods = with_lead(
        cost_versions, "valid_to", F.col("valid_from"), item_key, "valid_from"
    ).withColumn("valid_to", F.coalesce("valid_to", timestamp_literal(datetime.max)))
    lines_with_cost = join_as_of(
        lines,
        cost_periods,
        item_key,
        "order_ts",
        spread_by="order_line_id",
        profile=profile,
    )
    return (
        join_lookup(
            lines_with_cost,
            initial_costs,
            item_key,
            spread_by="order_line_id",
            profile=profile,
        )
        .groupBy(item_key)
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero("line_gross_revenue").alias("gross_revenue"),
            sum_or_zero("line_cogs").alias("cogs_current"),
            sum_or_zero("quantity * coalesce(cost_then, opening_cost)").alias(
                "cogs_at_sale"
            ),
        )
        .withColumn("margin_restated_by", to_money("cogs_at_sale - cogs_current"))
    )
