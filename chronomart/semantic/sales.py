"""Two sales models with shared metrics, using current and point-in-time customer attribution."""

from dataclasses import replace

from chronomart.functions.money import MONEY_TYPE
from chronomart.semantic.model import (
    Dimension,
    Fact,
    Metric,
    MetricModel,
    ModelTable,
    Relationship,
)

# Saved requests and dashboards depend on these names and synonyms.
SALES = MetricModel(
    name="sales",
    comment="Sales by customers as they are now: someone who moves takes past purchases along.",
    order_column="order_id",
    tables=(
        ModelTable(
            "order_lines",
            "fct_order_lines",
            "order_line_key",
            synonyms=("sales", "line items", "transactions"),
        ),
        ModelTable(
            "customers",
            "dim_customer",
            "customer_key",
            ("customer_id",),
            synonyms=("buyers", "guests"),
        ),
        ModelTable(
            "trucks",
            "dim_truck",
            "truck_key",
            ("truck_id",),
            synonyms=("food trucks", "vans", "fleet"),
        ),
        ModelTable(
            "menu_items",
            "dim_menu_item",
            "menu_item_key",
            ("menu_item_id",),
            synonyms=("products", "dishes", "menu"),
        ),
        ModelTable(
            "locations",
            "dim_location",
            "location_key",
            ("location_id",),
            synonyms=("pitches", "sites", "venues"),
        ),
        ModelTable("dates", "dim_date", "date_key", synonyms=("calendar", "time")),
    ),
    relationships=(
        Relationship("bought_by", "customer_key", "customers", ("customer_id",)),
        Relationship("sold_from", "truck_key", "trucks", ("truck_id",)),
        Relationship(
            "item_sold",
            "menu_item_key",
            "menu_items",
            ("menu_item_id",),
            per_order=False,
        ),
        Relationship("sold_at", "location_key", "locations", ("location_id",)),
        Relationship("sold_on", "date_key", "dates"),
    ),
    facts=(
        Fact(
            "gross_revenue",
            "line_gross_revenue",
            comment="At the price paid, before discounts.",
        ),
        Fact(
            "cogs",
            "line_cogs",
            comment="At the menu cost known when the line was built.",
        ),
        Fact("margin", "line_gross_margin"),
        Fact("units", "CAST(quantity AS BIGINT)"),
    ),
    dimensions=(
        Dimension("customer_name", "customers", "full_name", synonyms=("customer",)),
        Dimension(
            "customer_city",
            "customers",
            "city",
            synonyms=("customer city", "where the customer lives"),
        ),
        Dimension(
            "loyalty_tier",
            "customers",
            "loyalty_tier",
            synonyms=("tier", "membership level"),
        ),
        Dimension("region", "customers", "region"),
        Dimension("truck_name", "trucks", "truck_name", synonyms=("truck", "van")),
        Dimension(
            "franchisee", "trucks", "franchisee_name", synonyms=("operator", "owner")
        ),
        Dimension("truck_status", "trucks", "truck_status"),
        Dimension("item_name", "menu_items", "item_name", synonyms=("product", "dish")),
        Dimension(
            "item_category",
            "menu_items",
            "item_category",
            synonyms=("category", "food type"),
        ),
        Dimension("is_healthy", "menu_items", "is_healthy"),
        Dimension(
            "location_name", "locations", "location_name", synonyms=("pitch", "site")
        ),
        Dimension(
            "trading_city",
            "locations",
            "city",
            synonyms=("trading city", "location city"),
        ),
        Dimension("order_date", "dates", "date_day", synonyms=("date", "day")),
        Dimension("month_name", "dates", "month_name"),
        Dimension(
            "day_of_week_name", "dates", "day_of_week_name", synonyms=("weekday",)
        ),
        Dimension("is_weekend", "dates", "is_weekend"),
        Dimension(
            "order_channel",
            "order_lines",
            "order_channel_name",
            synonyms=("channel", "how it was ordered"),
        ),
    ),
    metrics=(
        Metric(
            "total_revenue",
            f"CAST(gross_revenue AS {MONEY_TYPE})",
            synonyms=("revenue", "sales", "turnover"),
        ),
        Metric("total_cogs", f"CAST(cogs AS {MONEY_TYPE})"),
        Metric(
            "total_margin",
            f"CAST(margin AS {MONEY_TYPE})",
            synonyms=("profit", "gross profit"),
        ),
        Metric(
            "gross_margin_pct",
            "try_divide(double(margin), double(gross_revenue))",
            synonyms=("margin percent", "profitability"),
            comment="0.25 means a quarter of revenue.",
        ),
        Metric("total_units", "units", synonyms=("units sold", "items sold")),
        Metric(
            "order_count",
            "orders",
            synonyms=("orders", "number of orders", "transactions"),
            comment="An order counts in every group that holds one of its lines.",
        ),
        Metric(
            "avg_order_value",
            "try_divide(double(gross_revenue), orders)",
            synonyms=("AOV", "average basket", "average spend"),
        ),
    ),
)

SALES_AT_TIME_OF_SALE = replace(
    SALES,
    name="sales_at_time_of_sale",
    comment="Sales by customers as they were then: a later move or upgrade shifts no revenue.",
    tables=tuple(
        (
            replace(
                table,
                mart="dim_customer_history",
                primary_key="customer_history_key",
                ids=("customer_id", "version_number"),
            )
            if table.name == "customers"
            else table
        )
        for table in SALES.tables
    ),
    relationships=tuple(
        (
            replace(
                rel,
                column="customer_history_key",
                ids=("customer_id", "customer_version_at_order"),
            )
            if rel.table == "customers"
            else rel
        )
        for rel in SALES.relationships
    ),
    # The customer history table has no region column.
    dimensions=tuple(
        dimension for dimension in SALES.dimensions if dimension.name != "region"
    ),
)
