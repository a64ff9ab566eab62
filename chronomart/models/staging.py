"""One staging view per source, normalizing column names, whitespace and case. No filters or joins."""

from pyspark.sql import DataFrame

from chronomart.functions.money import MONEY_TYPE

FULL_NAME_EXPR = "concat(trim(first_name), ' ', trim(last_name)) AS full_name"
EMAIL_EXPR = "lower(trim(email)) AS email"
LINE_REVENUE_EXPR = f"CAST(quantity * unit_price_usd AS {MONEY_TYPE})"


def trim_columns(*columns: str) -> list[str]:
    """Return SQL expressions that trim leading and trailing spaces from each column."""
    return [f"trim({column}) AS {column}" for column in columns]


def normalize_codes(*columns: str) -> list[str]:
    """Return SQL expressions that trim and uppercase codes to match the lookup tables."""
    return [f"upper(trim({column})) AS {column}" for column in columns]


def clean_customers(raw: DataFrame) -> DataFrame:
    """Standardize customer records and add `full_name`, which is null if either name part is null."""
    return raw.selectExpr(
        "customer_id",
        *trim_columns("first_name", "last_name"),
        FULL_NAME_EXPR,
        EMAIL_EXPR,
        *trim_columns("phone", "city"),
        *normalize_codes("country"),
        *trim_columns("postal_code"),
        *normalize_codes("loyalty_tier"),
        "sign_up_date",
        "marketing_opt_in",
        "_loaded_at AS loaded_at",
    )


def clean_trucks(raw: DataFrame) -> DataFrame:
    """Standardize current truck records."""
    return raw.selectExpr(
        "truck_id",
        "primary_location_id",
        "menu_type_id",
        *trim_columns("truck_name", "make", "model"),
        "year AS model_year",
        *trim_columns("franchisee_name"),
        *normalize_codes("truck_status"),
        "updated_at",
        "_loaded_at AS loaded_at",
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Standardize the locations where trucks operate."""
    return raw.selectExpr(
        "location_id",
        *trim_columns("location_name", "street", "city", "region"),
        *normalize_codes("country"),
        "latitude",
        "longitude",
        "_loaded_at AS loaded_at",
    )


def clean_menu_items(raw: DataFrame) -> DataFrame:
    """Standardize menu items. Price and cost are prefixed `current_`, as historical values may differ."""
    return raw.selectExpr(
        "menu_item_id",
        "menu_type_id",
        *trim_columns("item_name", "item_category"),
        "is_healthy_flag AS is_healthy",
        "sale_price_usd AS current_sale_price_usd",
        "cost_of_goods_usd AS current_cost_of_goods_usd",
        "_loaded_at AS loaded_at",
    )


def clean_order_headers(raw: DataFrame) -> DataFrame:
    """Standardize orders of any status, add the business date and default null discounts to 0."""
    return raw.selectExpr(
        "order_id",
        "truck_id",
        "customer_id",
        "location_id",
        "order_ts",
        "CAST(order_ts AS DATE) AS order_date",
        "upper(trim(order_channel)) AS order_channel_code",
        *normalize_codes("order_status", "order_currency"),
        "CAST(coalesce(discount_amount, 0) AS DECIMAL(10,2)) AS discount_amount",
        "_loaded_at AS loaded_at",
    )


def order_lines(raw: DataFrame) -> DataFrame:
    """Standardize order lines and add gross revenue at the price paid."""
    return raw.selectExpr(
        "order_line_id",
        "order_id",
        "menu_item_id",
        "line_number",
        "quantity",
        "unit_price_usd",
        f"{LINE_REVENUE_EXPR} AS line_gross_revenue",
        "_loaded_at AS loaded_at",
    )
