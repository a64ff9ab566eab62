"""Explicit schemas for all inputs. Nothing is inferred; the first column of each source is its ID."""

ColumnTypes = dict[str, str]

TIMESTAMP_TYPE = "TIMESTAMP_NTZ"
PRICE_TYPE = "DECIMAL(10,2)"

# Record schema of each operational source, as loaded.
RECORDS: dict[str, ColumnTypes] = {
    "raw_customer": {
        "customer_id": "BIGINT",
        "first_name": "STRING",
        "last_name": "STRING",
        "email": "STRING",
        "phone": "STRING",
        "city": "STRING",
        "country": "STRING",
        "postal_code": "STRING",
        "loyalty_tier": "STRING",
        "sign_up_date": "DATE",
        "marketing_opt_in": "BOOLEAN",
        "_loaded_at": TIMESTAMP_TYPE,
    },
    "raw_truck": {
        "truck_id": "BIGINT",
        "truck_name": "STRING",
        "make": "STRING",
        "model": "STRING",
        "year": "INT",
        "primary_location_id": "BIGINT",
        "franchisee_name": "STRING",
        "menu_type_id": "BIGINT",
        "truck_status": "STRING",
        "updated_at": TIMESTAMP_TYPE,
        "_loaded_at": TIMESTAMP_TYPE,
    },
    "raw_location": {
        "location_id": "BIGINT",
        "location_name": "STRING",
        "street": "STRING",
        "city": "STRING",
        "region": "STRING",
        "country": "STRING",
        "latitude": "DECIMAL(9,4)",
        "longitude": "DECIMAL(9,4)",
        "_loaded_at": TIMESTAMP_TYPE,
    },
    "raw_menu_item": {
        "menu_item_id": "BIGINT",
        "menu_type_id": "BIGINT",
        "item_name": "STRING",
        "item_category": "STRING",
        "cost_of_goods_usd": PRICE_TYPE,
        "sale_price_usd": PRICE_TYPE,
        "is_healthy_flag": "BOOLEAN",
        "_loaded_at": TIMESTAMP_TYPE,
    },
    "raw_order_header": {
        "order_id": "BIGINT",
        "truck_id": "BIGINT",
        "customer_id": "BIGINT",
        "location_id": "BIGINT",
        "order_ts": TIMESTAMP_TYPE,
        "order_channel": "STRING",
        "order_status": "STRING",
        "order_currency": "STRING",
        "discount_amount": PRICE_TYPE,
        "_loaded_at": TIMESTAMP_TYPE,
    },
    "raw_order_line": {
        "order_line_id": "BIGINT",
        "order_id": "BIGINT",
        "menu_item_id": "BIGINT",
        "line_number": "INT",
        "quantity": "DECIMAL(10,0)",
        "unit_price_usd": PRICE_TYPE,
        "_loaded_at": TIMESTAMP_TYPE,
    },
}

# These feeds also have a commit timestamp: a row can become visible days after it was loaded.
ORDER_FEEDS = ("raw_order_header", "raw_order_line")

FEEDS: dict[str, ColumnTypes] = {
    name: columns
    | {"_op": "STRING", "_seq": "BIGINT"}
    | ({"_committed_at": TIMESTAMP_TYPE} if name in ORDER_FEEDS else {})
    for name, columns in RECORDS.items()
}

LOOKUPS: dict[str, ColumnTypes] = {
    "country_region": {
        "country": "STRING",
        "region": "STRING",
        "currency_code": "STRING",
    },
    "loyalty_tier_benefit": {
        "loyalty_tier": "STRING",
        "tier_rank": "INT",
        "discount_pct": "DECIMAL(4,2)",
        "free_delivery": "BOOLEAN",
    },
    "order_channel_map": {
        "channel_code": "STRING",
        "channel_name": "STRING",
        "is_digital": "BOOLEAN",
        "channel_group": "STRING",
    },
}

INPUTS: dict[str, ColumnTypes] = {
    **FEEDS,
    **LOOKUPS,
    "landing_csv": {"file_name": "STRING", "line_no": "BIGINT", "line_text": "STRING"},
    "customer_extract": RECORDS["raw_customer"],
    "legacy_customer_history": {
        "customer_id": "BIGINT",
        "city": "STRING",
        "loyalty_tier": "STRING",
        "valid_from": TIMESTAMP_TYPE,
        "valid_to": TIMESTAMP_TYPE,
        "is_current": "BOOLEAN",
        "is_deleted_in_source": "BOOLEAN",
    },
}


def get_ddl(name: str) -> str:
    """Return an input's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in INPUTS[name].items()
    )


def id_column(name: str) -> str:
    """Return the ID column of a source or lookup table."""
    return next(iter(INPUTS[name]))


def arrival_column(feed: str) -> str:
    """Return the timestamp column that determines when a feed row becomes visible to a run."""
    return "_committed_at" if feed in ORDER_FEEDS else "_loaded_at"
