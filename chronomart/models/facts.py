"""Order and order line fact tables, and the daily truck performance aggregate.

All upstream joins use integer ids. The 32-character surrogate keys are added last to keep them
out of upstream shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.keys import date_key, month_key, surrogate_key
from chronomart.functions.money import to_money, ratio, total
from chronomart.models.orders import (
    AT_ORDER_COLUMNS,
    CHANNEL_COLUMNS,
    LOAD_TIME_COLUMNS,
)
from chronomart.operators.joins import broadcast_if_small, hot_keys, join_lookup

# Order dates more than this many years before the load date are treated as invalid.
MAX_SALE_AGE_YEARS = 25


def _surrogate_keys(*entities: str) -> list[Column]:
    return [surrogate_key(f"{entity}_id").alias(f"{entity}_key") for entity in entities]


def sale_month_partition() -> Column:
    """Return the month partition value for a fact row.

    Null and out-of-range dates go to partition 0, so bad timestamps can't create spurious partitions.
    """
    load_date = "date(effective_loaded_at)"
    is_valid_date = f"order_date BETWEEN add_months({load_date}, -{12 * MAX_SALE_AGE_YEARS}) AND {load_date}"
    return month_key(f"if({is_valid_date}, order_date, NULL)")


def build_order_fact(sold_orders: DataFrame, rollup: DataFrame) -> DataFrame:
    """Build the order fact: one row per sold order, with line totals of 0 if it has no lines.

    `effective_loaded_at` is the latest load time of the header and its lines, so an incremental
    load picks up a corrected line even when the header is unchanged.
    """
    return sold_orders.join(rollup.hint("merge"), "order_id", "left").select(
        *_surrogate_keys("order"),
        "order_id",
        *_surrogate_keys("customer", "truck", "location"),
        date_key("order_date").alias("date_key"),
        "customer_id",
        "truck_id",
        "location_id",
        "order_ts",
        "order_date",
        *CHANNEL_COLUMNS,
        "order_status",
        "order_currency",
        F.zeroifnull("line_count").alias("line_count"),
        F.zeroifnull("total_units").alias("total_units"),
        to_money("zeroifnull(order_gross_revenue)").alias("gross_revenue"),
        to_money("zeroifnull(order_cogs)").alias("cogs"),
        to_money("zeroifnull(order_gross_margin)").alias("gross_margin"),
        "discount_amount",
        to_money("zeroifnull(order_gross_revenue) - discount_amount").alias(
            "net_revenue"
        ),
        F.col("loaded_at").alias("order_loaded_at"),
        "lines_last_loaded_at",
        F.greatest("loaded_at", "lines_last_loaded_at").alias("effective_loaded_at"),
        F.datediff("loaded_at", "order_date").alias("ingestion_lag_days"),
    )


def build_line_fact(sold_lines: DataFrame, *, point_in_time: bool = True) -> DataFrame:
    """Build the order line fact: one row per line of a sold order.

    `customer_key` references the current customer record and `customer_history_key` the version
    valid at order time. Pass `point_in_time=False` for lines with no customer version columns.
    """
    version_keys, at_order_columns = [], ()
    if point_in_time:
        history_key = surrogate_key("customer_id", "customer_valid_from_at_order")
        default_version_id = F.when(
            F.isnotnull("customer_version_at_order"), history_key
        )
        version_id = F.nvl2(
            "other_version_id", "other_version_id.version_id", default_version_id
        )
        version_keys = [
            history_key.alias("customer_history_key"),
            version_id.alias("customer_version_id_at_order"),
        ]
        at_order_columns = AT_ORDER_COLUMNS
    return sold_lines.select(
        *_surrogate_keys("order_line", "order"),
        "order_line_id",
        "order_id",
        "line_number",
        *_surrogate_keys("customer", "truck", "location", "menu_item"),
        date_key("order_date").alias("date_key"),
        *version_keys,
        "customer_id",
        "truck_id",
        "location_id",
        "menu_item_id",
        "order_ts",
        "order_date",
        *CHANNEL_COLUMNS,
        "item_name",
        "item_category",
        "is_healthy",
        *at_order_columns,
        "quantity",
        "unit_price_usd",
        "line_gross_revenue",
        "line_cogs",
        "line_gross_margin",
        *LOAD_TIME_COLUMNS,
    )


def truck_days_from_facts(
    orders: DataFrame, lines: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Aggregate both facts by truck and day. The facts may be inconsistent after incremental merges.

    Each fact is aggregated before the join; joining first would count an order's discount once per
    line. Distinct customers are counted with `collect_set` in the same shuffle as the sums. If `truck_id`
    is skewed in the lines (or in `profile`, if given), `count_distinct` is used, which adds a shuffle.
    """
    grain = ["date_key", "truck_id"]
    customer_count = F.size(F.collect_set("customer_id")).cast("bigint")
    if hot_keys(lines if profile is None else profile, "truck_id"):
        customer_count = F.count_distinct("customer_id")
    order_totals = orders.groupBy(*grain).agg(
        F.count("*").alias("order_count"),
        total("discount_amount").alias("total_discount"),
        total("net_revenue").alias("net_revenue"),
    )
    line_totals = lines.groupBy(
        *(F.col(name).alias(f"line_{name}") for name in grain)
    ).agg(
        F.count("*").alias("line_count"),
        F.expr("sum(CAST(quantity AS BIGINT))").alias("units_sold"),
        customer_count.alias("distinct_customers"),
        total("line_gross_revenue").alias("gross_revenue"),
        total("line_cogs").alias("cogs"),
        total("line_gross_margin").alias("gross_margin"),
    )
    return order_totals.join(
        line_totals, F.expr("date_key = line_date_key AND truck_id <=> line_truck_id")
    )


def truck_days_from_rollup(sold_orders: DataFrame, rollup: DataFrame) -> DataFrame:
    """Compute the same truck-day totals as fully rebuilt facts, scanning the lines once instead of twice."""
    return (
        sold_orders.where("order_date IS NOT NULL")
        .join(rollup.hint("merge"), "order_id", "left")
        .groupBy(date_key("order_date").alias("date_key"), "truck_id")
        .agg(
            F.count("*").alias("order_count"),
            total("discount_amount").alias("total_discount"),
            to_money(
                "zeroifnull(sum(order_gross_revenue)) - sum(discount_amount)"
            ).alias("net_revenue"),
            F.sum("line_count").alias("line_count"),
            F.sum("total_units").alias("units_sold"),
            F.expr("count(DISTINCT if(line_count > 0, customer_id, NULL))").alias(
                "distinct_customers"
            ),
            total("order_gross_revenue").alias("gross_revenue"),
            total("order_cogs").alias("cogs"),
            total("order_gross_margin").alias("gross_margin"),
        )
        .where("line_count > 0")
    )


def build_daily_truck_performance(
    truck_days: DataFrame, trucks: DataFrame, dates: DataFrame
) -> DataFrame:
    """Join daily truck totals to the truck and date dimensions and add ratio metrics."""
    keyed_totals = truck_days.select("*", *_surrogate_keys("truck")).drop("truck_id")
    enriched_totals = keyed_totals.join(broadcast_if_small(trucks), "truck_key", "left")
    return join_lookup(
        enriched_totals, dates, "date_key", spread_by="truck_key"
    ).select(
        "date_key",
        "truck_key",
        F.col("date_day").alias("business_date"),
        "year_month",
        "day_of_week_name",
        "is_weekend",
        "truck_id",
        "truck_name",
        "franchisee_name",
        "truck_status",
        "primary_location_city",
        "order_count",
        "line_count",
        "units_sold",
        "distinct_customers",
        "gross_revenue",
        "total_discount",
        "net_revenue",
        "cogs",
        "gross_margin",
        ratio("gross_margin", "gross_revenue", places=4).alias("gross_margin_pct"),
        ratio("gross_revenue", "order_count", places=2).alias("avg_order_value"),
        ratio("units_sold", "order_count", places=2).alias("avg_units_per_order"),
    )
