"""Dimension tables: SCD Type 2 customer and truck histories, Type 1 dimensions and the date dimension."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.clock import timestamp_literal
from chronomart.functions.keys import date_key, surrogate_key
from chronomart.functions.money import to_money, ratio
from chronomart.models.staging import (
    EMAIL_EXPR,
    FULL_NAME_EXPR,
    normalize_codes,
    trim_columns,
)
from chronomart.operators.history import annotate_versions
from chronomart.operators.joins import join_lookup

# Personally identifiable information (PII), as opposed to the attributes used in sales reporting.
PERSONAL_COLUMNS = (
    "first_name",
    "last_name",
    "full_name",
    "email",
    "phone",
    "postal_code",
)

_CONTACT_COLUMNS = (
    "first_name",
    "last_name",
    "full_name",
    "email",
    "phone",
    "city",
    "postal_code",
    "country",
)
_VEHICLE_COLUMNS = (
    "truck_name",
    "make",
    "model",
    "model_year",
    "franchisee_name",
    "menu_type_id",
)


def customer_versions(snapshot: DataFrame) -> DataFrame:
    """Clean the reporting attributes of the customer snapshot and add version numbers and flags."""
    cleaned = snapshot.selectExpr(
        "customer_id",
        "first_name",
        "last_name",
        FULL_NAME_EXPR,
        EMAIL_EXPR,
        "phone",
        *trim_columns("city"),
        "postal_code",
        *normalize_codes("country", "loyalty_tier"),
        "sign_up_date",
        "marketing_opt_in",
        "version_id",
        "valid_from",
        "valid_to",
    )
    return annotate_versions(cleaned, "customer_id")


def truck_versions(snapshot: DataFrame) -> DataFrame:
    """Clean the truck snapshot and add version numbers and flags."""
    cleaned = snapshot.selectExpr(
        "truck_id",
        *trim_columns("truck_name", "make", "model"),
        "year AS model_year",
        *trim_columns("franchisee_name"),
        "menu_type_id",
        *normalize_codes("truck_status"),
        "primary_location_id",
        "updated_at AS source_updated_at",
        "version_id",
        "valid_from",
        "valid_to",
    )
    return annotate_versions(cleaned, "truck_id").drop("is_deleted_in_source")


def _duration_days(as_of: datetime) -> Column:
    end = F.least("valid_to", timestamp_literal(as_of))
    return F.datediff(end, "effective_from").alias("version_duration_days")


def _with_tier_benefits(customers: DataFrame, tiers: DataFrame) -> DataFrame:
    benefits = tiers.selectExpr(
        "loyalty_tier",
        "tier_rank AS loyalty_tier_rank",
        "discount_pct AS loyalty_discount_pct",
    )
    return join_lookup(customers, benefits, "loyalty_tier", spread_by="customer_id")


def _with_home_location(trucks: DataFrame, locations: DataFrame) -> DataFrame:
    primary_locations = locations.selectExpr(
        "location_id AS primary_location_id",
        "location_name AS primary_location_name",
        "city AS primary_location_city",
        "region AS primary_location_region",
    )
    return join_lookup(
        trucks, primary_locations, "primary_location_id", spread_by="truck_id"
    )


def build_customer_history(
    versions: DataFrame, tiers: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per customer version. The surrogate key uses the recorded start, not the backdated one."""
    return _with_tier_benefits(versions, tiers).select(
        surrogate_key("customer_id", "valid_from").alias("customer_history_key"),
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        *_CONTACT_COLUMNS,
        "loyalty_tier",
        "loyalty_tier_rank",
        "sign_up_date",
        "marketing_opt_in",
        "version_number",
        F.col("effective_from").alias("valid_from"),
        "valid_to",
        "is_current",
        "is_latest_version",
        "is_deleted_in_source",
        _duration_days(as_of),
    )


def customer(versions: DataFrame, tiers: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the latest version of each customer. Deleted customers are kept so their sales still join."""
    latest = _with_tier_benefits(versions.where("is_latest_version"), tiers)
    regions = countries.select("country", "region")
    return join_lookup(latest, regions, "country", spread_by="customer_id").select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        *_CONTACT_COLUMNS,
        "region",
        "sign_up_date",
        "marketing_opt_in",
        "loyalty_tier",
        "loyalty_tier_rank",
        "loyalty_discount_pct",
        F.col("version_number").alias("current_version_number"),
        F.col("valid_from").alias("current_version_from"),
        "is_deleted_in_source",
    )


def scrub_erased(customers: DataFrame) -> DataFrame:
    """Null out the PII of customers deleted in the source, keeping all rows, keys and validity intervals."""
    return customers.withColumns(
        {
            name: F.expr(f"if(is_deleted_in_source, NULL, {name})")
            for name in PERSONAL_COLUMNS
            if name in customers.columns
        }
    )


def build_truck_history(
    versions: DataFrame, locations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per truck version. Locations are not versioned, so their current attributes are used."""
    return _with_home_location(versions, locations).select(
        surrogate_key("truck_id", "valid_from").alias("truck_history_key"),
        surrogate_key("truck_id").alias("truck_key"),
        "truck_id",
        *_VEHICLE_COLUMNS,
        "truck_status",
        "primary_location_id",
        "primary_location_name",
        "primary_location_city",
        "version_number",
        F.col("effective_from").alias("valid_from"),
        "valid_to",
        "is_current",
        "source_updated_at",
        _duration_days(as_of),
    )


def build_truck_dimension(versions: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the current version of each truck with its primary location."""
    return _with_home_location(versions.where("is_current"), locations).select(
        surrogate_key("truck_id").alias("truck_key"),
        "truck_id",
        *_VEHICLE_COLUMNS,
        "truck_status",
        F.expr("truck_status = 'ACTIVE' AS is_active"),
        "primary_location_id",
        "primary_location_name",
        "primary_location_city",
        "primary_location_region",
        F.col("version_number").alias("current_version_number"),
        F.col("valid_from").alias("current_version_from"),
        "source_updated_at",
    )


def location(locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Build the location dimension, adding each country's reporting region and currency."""
    country_lookup = countries.selectExpr(
        "country", "region AS reporting_region", "currency_code AS reporting_currency"
    )
    return join_lookup(
        locations, country_lookup, "country", spread_by="location_id"
    ).select(
        surrogate_key("location_id").alias("location_key"),
        "location_id",
        "location_name",
        "street",
        "city",
        "region",
        *country_lookup.columns,
        "latitude",
        "longitude",
    )


def build_menu_item_dimension(items: DataFrame) -> DataFrame:
    """Build the menu item dimension, with margins based on current price and cost."""
    margin_expr = "current_sale_price_usd - current_cost_of_goods_usd"
    return items.drop("loaded_at").select(
        surrogate_key("menu_item_id").alias("menu_item_key"),
        "*",
        to_money(margin_expr).alias("current_unit_margin_usd"),
        ratio(margin_expr, "current_sale_price_usd", places=4).alias(
            "current_margin_pct"
        ),
    )


def date_spine(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate one `date_day` row per day from `start_date` to `end_date`, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE '{start_date}', CAST(id AS INT)) AS date_day"
    )


def full_year_date_spine(df: DataFrame, date_column: str) -> DataFrame:
    """Generate one `date_day` row per day of the full calendar years spanned by `date_column`."""
    bounds = df.agg(
        F.year(F.min(date_column)).alias("first"),
        F.year(F.max(date_column)).alias("last"),
    )
    return bounds.selectExpr(
        "explode(sequence(make_date(first, 1, 1), make_date(last, 12, 31))) AS date_day"
    )


def build_date_dimension(days: DataFrame, today: date) -> DataFrame:
    """Add calendar attributes to each `date_day`. Weeks are ISO weeks, and Sunday is day 0."""
    return days.select(date_key("date_day").alias("date_key"), "date_day").selectExpr(
        "*",
        "year(date_day) AS year_number",
        "quarter(date_day) AS quarter_number",
        "month(date_day) AS month_number",
        "monthname(date_day) AS month_name",
        "day(date_day) AS day_of_month",
        "dayofweek(date_day) - 1 AS day_of_week_number",
        "dayname(date_day) AS day_of_week_name",
        "weekofyear(date_day) AS week_of_year",
        "left(CAST(date_day AS STRING), 7) AS year_month",
        "trunc(date_day, 'MONTH') AS month_start_date",
        "last_day(date_day) AS month_end_date",
        "trunc(date_day, 'QUARTER') AS quarter_start_date",
        "weekday(date_day) >= 5 AS is_weekend",
        f"date_day = DATE '{today}' AS is_today",
    )
