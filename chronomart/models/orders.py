"""Intermediate order and order line transformations between staging and the fact tables.

`profile` is forwarded to the joins, which use it to detect hot keys without evaluating their input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.keys import surrogate_key
from chronomart.functions.money import to_money, total
from chronomart.models.staging import LINE_REVENUE_EXPR
from chronomart.operators.asof import join_as_of
from chronomart.operators.joins import salted_join, join_lookup

CHANNEL_COLUMNS = (
    "order_channel_code",
    "order_channel_name",
    "order_channel_group",
    "is_digital_channel",
)
AT_ORDER_COLUMNS = (
    "customer_city_at_order",
    "customer_postal_code_at_order",
    "customer_tier_at_order",
    "customer_country_at_order",
    "customer_version_at_order",
    "customer_has_changed_since",
)
LOAD_TIME_COLUMNS = ("line_loaded_at", "order_loaded_at", "effective_loaded_at")


def _ensure_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on `key` so the optimizer can prove uniqueness and eliminate an unused left join."""
    return df.dropDuplicates([key])


def flag_cancelled(headers: DataFrame) -> DataFrame:
    """Add `is_cancelled`, which is null for an order without a status."""
    return headers.selectExpr("*", "order_status = 'CANCELLED' AS is_cancelled")


def filter_sold_orders(headers: DataFrame) -> DataFrame:
    """Return the orders that count as sales, excluding cancelled orders and null statuses."""
    return flag_cancelled(headers).where("NOT is_cancelled")


def with_channel(orders: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Add channel attributes by looking up each order's channel code."""
    channels = _ensure_unique_key(channel_map, "channel_code").selectExpr(
        "channel_code AS order_channel_code",
        "channel_name AS order_channel_name",
        "is_digital AS is_digital_channel",
        "channel_group AS order_channel_group",
    )
    return join_lookup(orders, channels, "order_channel_code", spread_by="order_id")


def clean_orders(
    headers: DataFrame,
    channel_map: DataFrame,
    locations: DataFrame,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Enrich every order with its channel, location and reporting region, or nulls if unmatched."""
    location_lookup = locations.selectExpr(
        "location_id",
        "city AS location_city",
        "region AS location_region",
        "country AS location_country",
        "reporting_region",
        "reporting_currency",
    )
    enriched = join_lookup(
        headers, location_lookup, "location_id", spread_by="order_id", profile=profile
    )
    return with_channel(flag_cancelled(enriched), channel_map).select(
        "order_id",
        "truck_id",
        "customer_id",
        "location_id",
        "order_ts",
        "order_date",
        "order_channel_code",
        "order_channel_name",
        "is_digital_channel",
        "order_channel_group",
        *location_lookup.columns[1:],
        "order_status",
        "is_cancelled",
        "order_currency",
        "discount_amount",
        "loaded_at",
    )


def with_item(
    lines: DataFrame, menu: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Add menu item attributes, revenue, cost and margin, using the current item cost (0 if unknown).

    All amounts are derived here from quantity, price and cost, so upstream steps need not carry them.
    """
    items = _ensure_unique_key(menu.drop("loaded_at"), "menu_item_id")
    cost_expr = "quantity * coalesce(current_cost_of_goods_usd, 0)"
    return join_lookup(
        lines, items, "menu_item_id", spread_by="order_line_id", profile=profile
    ).withColumns(
        {
            "line_gross_revenue": F.expr(LINE_REVENUE_EXPR),
            "line_cogs": to_money(cost_expr),
            "line_gross_margin": to_money(f"{LINE_REVENUE_EXPR} - {cost_expr}"),
        }
    )


def enrich_lines(
    lines: DataFrame, menu: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Enrich order lines with menu item attributes, cost and margin."""
    return with_item(lines, menu, profile).select(
        "order_line_id",
        "order_id",
        "menu_item_id",
        "line_number",
        "item_name",
        "item_category",
        "menu_type_id",
        "is_healthy",
        "quantity",
        "unit_price_usd",
        "line_gross_revenue",
        "line_cogs",
        "line_gross_margin",
        "current_sale_price_usd",
        "loaded_at",
    )


def aggregate_lines_by_order(enriched_lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order id, so the join to headers does not fan out."""
    return enriched_lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.expr("sum(CAST(quantity AS BIGINT))").alias("total_units"),
        total("line_gross_revenue").alias("order_gross_revenue"),
        total("line_cogs").alias("order_cogs"),
        total("line_gross_margin").alias("order_gross_margin"),
        F.max("loaded_at").alias("lines_last_loaded_at"),
    )


def with_customer_at_order(
    orders: DataFrame, customer_versions: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Join each order to the customer version valid at order time.

    All lines of an order share its timestamp, so the as-of join runs before lines are joined.
    A version id is normally the surrogate key of `customer_id` and `valid_from` and can be recomputed
    later. Only ids that differ are carried through the join, as `other_version_id`.
    """
    has_default_id = F.col("version_id").eqNullSafe(
        surrogate_key("customer_id", "valid_from")
    )
    history = customer_versions.withColumn(
        "other_version_id", F.when(~has_default_id, F.struct("version_id"))
    )
    versions = history.selectExpr(
        "customer_id",
        "valid_from AS customer_valid_from_at_order",
        "effective_from AS valid_from",
        "valid_to",
        "other_version_id",
        "city AS customer_city_at_order",
        "postal_code AS customer_postal_code_at_order",
        "loyalty_tier AS customer_tier_at_order",
        "country AS customer_country_at_order",
        "version_number AS customer_version_at_order",
        "NOT is_current AS customer_has_changed_since",
    )
    return join_as_of(
        orders,
        versions,
        "customer_id",
        "order_ts",
        spread_by="order_id",
        profile=profile,
    )


def join_lines_to_orders(
    lines: DataFrame, orders: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Inner join lines to orders and add `effective_loaded_at`, the later of the two load times.

    Orders are already partitioned and sorted by id, which the sort-merge join reuses.
    """
    joined = salted_join(
        lines.withColumnRenamed("loaded_at", "line_loaded_at"),
        orders.withColumnRenamed("loaded_at", "order_loaded_at").hint("merge"),
        "order_id",
        spread_by="order_line_id",
        profile=profile,
        how="inner",
    )
    return joined.selectExpr(
        "*", "greatest(line_loaded_at, order_loaded_at) AS effective_loaded_at"
    )
