"""Data quality check suites for each warehouse layer."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chronomart.models.catalog import Models
from chronomart.operators.changes import find_duplicate_inserts
from chronomart.quality import findings, reconciliation
from chronomart.quality.checks import (
    Check,
    accepted_values,
    exactly_one_current,
    no_overlapping_versions,
    not_negative,
    not_null,
    relationship,
    rule,
    unique,
    unique_combination,
)
from chronomart.sources import schemas

# Accepted values, as defined by the business.
LOYALTY_TIERS = ("BRONZE", "SILVER", "GOLD", "PLATINUM")
TRUCK_STATUSES = ("ACTIVE", "MAINTENANCE", "RETIRED")
ORDER_STATUSES = ("COMPLETED", "CANCELLED")
CHANNEL_GROUPS = ("In Person", "Remote")


def _each(
    check_factory: Callable[[str, str], Check], table: str, *columns: str
) -> list[Check]:
    return [check_factory(table, column) for column in columns]


def _primary_key_checks(table: str, *columns: str) -> list[Check]:
    return [*_each(unique, table, *columns), *_each(not_null, table, *columns)]


def _feed_key_checks(feed: str) -> list[Check]:
    """Build primary key checks for a CDC feed, where a duplicate is a second insert of a live ID."""
    key = schemas.id_column(feed)
    unique_check = Check(
        feed,
        key,
        "unique",
        query=lambda models: find_duplicate_inserts(models.sources[feed], key),
    )
    return [unique_check, not_null(feed, key)]


LOOKUP_CHECKS = (
    *_primary_key_checks("country_region", "country"),
    *_each(not_null, "country_region", "region", "currency_code"),
    *_primary_key_checks("loyalty_tier_benefit", "loyalty_tier", "tier_rank"),
    not_null("loyalty_tier_benefit", "discount_pct"),
    accepted_values("loyalty_tier_benefit", "loyalty_tier", LOYALTY_TIERS),
    *_primary_key_checks("order_channel_map", "channel_code"),
    *_each(not_null, "order_channel_map", "channel_name", "is_digital"),
    accepted_values("order_channel_map", "channel_group", CHANNEL_GROUPS),
)

SOURCE_CHECKS = (
    *(check for feed in schemas.FEEDS for check in _feed_key_checks(feed)),
    not_null("raw_truck", "updated_at"),
    accepted_values("raw_order_header", "order_status", ORDER_STATUSES),
    # Warn only: orphaned orders are expected after a customer is erased.
    relationship("raw_order_header", "customer_id", "raw_customer").as_warning(),
    not_null("raw_order_line", "order_id"),
    relationship("raw_order_line", "order_id", "raw_order_header"),
    relationship("raw_order_line", "menu_item_id", "raw_menu_item"),
)

STAGING_CHECKS = (
    *_primary_key_checks("stg_customers", "customer_id"),
    not_null("stg_customers", "loaded_at"),
    accepted_values("stg_customers", "loyalty_tier", LOYALTY_TIERS),
    *_primary_key_checks("stg_trucks", "truck_id"),
    not_null("stg_trucks", "updated_at"),
    accepted_values("stg_trucks", "truck_status", TRUCK_STATUSES),
    relationship("stg_trucks", "primary_location_id", "stg_locations", "location_id"),
    *_primary_key_checks("stg_locations", "location_id"),
    not_null("stg_locations", "location_name"),
    relationship("stg_locations", "country", "country_region"),
    *_primary_key_checks("stg_menu_items", "menu_item_id"),
    *_each(
        not_negative,
        "stg_menu_items",
        "current_sale_price_usd",
        "current_cost_of_goods_usd",
    ),
    *_primary_key_checks("stg_order_headers", "order_id"),
    *_each(not_null, "stg_order_headers", "order_date", "loaded_at"),
    accepted_values("stg_order_headers", "order_status", ORDER_STATUSES),
    not_negative("stg_order_headers", "discount_amount"),
    relationship(
        "stg_order_headers", "order_channel_code", "order_channel_map", "channel_code"
    ),
    relationship("stg_order_headers", "truck_id", "stg_trucks"),
    *_primary_key_checks("stg_order_lines", "order_line_id"),
    not_null("stg_order_lines", "order_id"),
    *_each(
        not_negative,
        "stg_order_lines",
        "quantity",
        "unit_price_usd",
        "line_gross_revenue",
    ),
    relationship("stg_order_lines", "order_id", "stg_order_headers"),
    relationship("stg_order_lines", "menu_item_id", "stg_menu_items"),
)

INTERMEDIATE_CHECKS = (
    *_primary_key_checks("orders_cleaned", "order_id"),
    *_each(
        not_null, "orders_cleaned", "order_channel_name", "is_cancelled", "loaded_at"
    ),
    *_primary_key_checks("order_lines_enriched", "order_line_id"),
    not_null("order_lines_enriched", "item_name"),
    *_each(not_negative, "order_lines_enriched", "line_gross_revenue", "line_cogs"),
    *_primary_key_checks("order_lines_attributed", "order_line_id"),
    not_null("order_lines_attributed", "effective_loaded_at"),
)

VERSION_CHECKS = (
    *_primary_key_checks("customer_versions", "version_id"),
    *_each(
        not_null, "customer_versions", "customer_id", "version_number", "effective_from"
    ),
    *_each(
        not_null,
        "customer_versions",
        "is_current",
        "is_latest_version",
        "is_deleted_in_source",
    ),
    *_primary_key_checks("truck_versions", "version_id"),
    *_each(not_null, "truck_versions", "truck_id", "is_current"),
)

DIMENSION_CHECKS = (
    *_primary_key_checks("dim_customer", "customer_key", "customer_id"),
    not_null("dim_customer", "is_deleted_in_source"),
    accepted_values("dim_customer", "loyalty_tier", LOYALTY_TIERS),
    not_negative("dim_customer", "loyalty_discount_pct"),
    *_primary_key_checks("dim_customer_history", "customer_history_key"),
    *_each(
        not_null, "dim_customer_history", "customer_key", "version_number", "is_current"
    ),
    *_each(not_null, "dim_customer_history", "valid_from", "valid_to"),
    no_overlapping_versions("dim_customer_history", "customer_id"),
    exactly_one_current("dim_customer_history", "customer_id").where(
        "NOT is_deleted_in_source"
    ),
    *_primary_key_checks("dim_truck", "truck_key", "truck_id"),
    accepted_values("dim_truck", "truck_status", TRUCK_STATUSES),
    *_primary_key_checks("dim_truck_history", "truck_history_key"),
    *_each(not_null, "dim_truck_history", "truck_key", "valid_from", "valid_to"),
    no_overlapping_versions("dim_truck_history", "truck_id"),
    exactly_one_current("dim_truck_history", "truck_id"),
    *_primary_key_checks("dim_location", "location_key", "location_id"),
    not_null("dim_location", "location_name"),
    *_primary_key_checks("dim_menu_item", "menu_item_key", "menu_item_id"),
    not_negative("dim_menu_item", "current_sale_price_usd"),
    # Warn only, here and on fct_order_lines: a promotion can cause a negative margin.
    not_negative("dim_menu_item", "current_margin_pct").as_warning(),
    *_primary_key_checks("dim_date", "date_key", "date_day"),
)

FACT_CHECKS = (
    *_primary_key_checks("fct_orders", "order_key", "order_id"),
    *_each(not_null, "fct_orders", "customer_key", "effective_loaded_at"),
    *_each(
        not_negative, "fct_orders", "gross_revenue", "net_revenue", "ingestion_lag_days"
    ),
    relationship("fct_orders", "customer_key", "dim_customer"),
    relationship("fct_orders", "truck_key", "dim_truck"),
    relationship("fct_orders", "date_key", "dim_date"),
    *_primary_key_checks("fct_order_lines", "order_line_key", "order_line_id"),
    *_each(
        not_null, "fct_order_lines", "order_key", "customer_key", "customer_history_key"
    ),
    not_null("fct_order_lines", "customer_city_at_order"),
    *_each(not_negative, "fct_order_lines", "quantity", "line_gross_revenue"),
    not_negative("fct_order_lines", "line_gross_margin").as_warning(),
    relationship("fct_order_lines", "order_key", "fct_orders"),
    relationship("fct_order_lines", "customer_key", "dim_customer"),
    relationship("fct_order_lines", "customer_history_key", "dim_customer_history"),
    relationship("fct_order_lines", "menu_item_key", "dim_menu_item"),
    unique_combination("agg_daily_truck_performance", "date_key", "truck_key"),
    *_each(not_null, "agg_daily_truck_performance", "order_count", "business_date"),
    *_each(not_negative, "agg_daily_truck_performance", "gross_revenue", "order_count"),
)


def _find_order_count_mismatch(models: Models) -> DataFrame:
    return reconciliation.order_counts(
        models.fct_orders, models.stg_order_headers
    ).where("NOT passed")


def _find_revenue_mismatch(models: Models) -> DataFrame:
    return reconciliation.total_revenue(models.fct_orders, models.sold_lines).where(
        "NOT passed"
    )


def _find_orphans(models: Models) -> DataFrame:
    return findings.orphans(
        models.stg_order_headers, models.stg_order_lines, models.line_profile
    )


def _find_unattributed_lines(models: Models) -> DataFrame:
    return findings.unattributed_lines(models.fct_order_lines)


# Each suite is named after the query that reports on it.
SUITES = {
    "load_seed_tables": LOOKUP_CHECKS,
    "source_checks": SOURCE_CHECKS,
    "staging_checks": STAGING_CHECKS,
    "intermediate_checks": INTERMEDIATE_CHECKS,
    "version_checks": VERSION_CHECKS,
    "dimension_checks": DIMENSION_CHECKS,
    "fact_checks": FACT_CHECKS,
    "reconcile_orders_to_source": (
        Check(
            "fct_orders",
            "order_id",
            "reconciles_to_source",
            query=_find_order_count_mismatch,
        ),
    ),
    "revenue_tie_out": (
        Check(
            "fct_orders", "gross_revenue", "ties_to_lines", query=_find_revenue_mismatch
        ),
    ),
    "orphan_lines_and_orders": (
        Check("stg_order_lines", "order_id", "no_orphans", query=_find_orphans),
    ),
    "unattributed_lines": (
        Check(
            "fct_order_lines",
            "customer_id",
            "attributed",
            query=_find_unattributed_lines,
        ).keeping_failures("unattributed_lines"),
    ),
}

ORDER_RULES = (
    rule("fct_orders", "net_not_above_gross", "net_revenue <= gross_revenue"),
    rule("fct_orders", "has_lines", "line_count > 0").where(
        "order_date >= DATE '2026-01-01'"
    ),
    rule("fct_orders", "loaded_after_sale", "ingestion_lag_days >= 0"),
)
