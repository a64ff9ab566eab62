"""Queries that run data quality checks against an input directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chronomart import defaults
from chronomart.functions.money import to_money
from chronomart.models.catalog import Models
from chronomart.models.snapshots import WAREHOUSE_SNAPSHOTS
from chronomart.operators.changes import count_live_and_deleted_keys
from chronomart.plans.incremental import LINES, ORDERS, load_in_runs
from chronomart.quality import suites
from chronomart.quality.checks import (
    find_failing_values,
    find_rule_violations,
    run_checks,
)
from chronomart.quality.freshness import check_freshness
from chronomart.session import map_concurrently, union_all
from chronomart.sources import schemas
from chronomart.sources.feeds import Sources
from chronomart.storage.warehouse import Warehouse


def source_freshness(
    spark: SparkSession, input_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Compare the age of each source's latest load with its freshness thresholds."""
    return check_freshness(Sources(spark, input_dir), as_of)


def source_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the live rows and deleted IDs in each source, for load verification."""
    sources = Sources(spark, input_dir)
    return union_all(
        count_live_and_deleted_keys(sources[feed], schemas.id_column(feed)).selectExpr(
            f"'{feed}' AS source_table", "*"
        )
        for feed in schemas.FEEDS
    )


def source_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the checks on the raw sources."""
    return run_checks(suites.SOURCE_CHECKS, Models.over(spark, input_dir))


def staging_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the checks on the staging models."""
    return run_checks(suites.STAGING_CHECKS, Models.over(spark, input_dir))


def intermediate_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check order enrichment and attribution for duplicate rows and unmatched lookups."""
    return run_checks(suites.INTERMEDIATE_CHECKS, Models.over(spark, input_dir))


def version_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that every customer and truck version has a unique ID and non-null flags."""
    return run_checks(suites.VERSION_CHECKS, Models.over(spark, input_dir))


def dimension_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the checks on the dimensions, including SCD2 integrity of customer and truck history."""
    models = Models.over(spark, input_dir).computing_once(
        "customer_versions", "truck_versions"
    )
    return run_checks(suites.DIMENSION_CHECKS, models)


def fact_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the checks on both fact tables and the daily aggregate."""
    shared_models = (
        "stg_order_lines",
        "stg_order_headers",
        "customer_versions",
        "dim_truck",
    )
    return run_checks(
        suites.FACT_CHECKS, Models.over(spark, input_dir).computing_once(*shared_models)
    )


def _find_failing_staging_values(
    spark: SparkSession, input_dir: str, check_name: str
) -> DataFrame:
    checks = [check for check in suites.STAGING_CHECKS if check.name == check_name]
    return find_failing_values(checks, Models.over(spark, input_dir))


def unaccepted_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the tiers and statuses in staging that are not accepted values, with counts."""
    return _find_failing_staging_values(spark, input_dir, "accepted_values")


def broken_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the foreign key values in staging that have no parent row, with counts."""
    failing_df = _find_failing_staging_values(spark, input_dir, "relationships")
    return failing_df.withColumnRenamed("failing_value", "missing_value")


def negative_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the negative quantities, prices, costs and discounts in staging, with counts."""
    failing_df = _find_failing_staging_values(spark, input_dir, "not_negative")
    return failing_df.withColumn("failing_value", to_money("failing_value"))


def order_rule_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per order and violated business rule."""
    return find_rule_violations(
        suites.ORDER_RULES, Models.over(spark, input_dir).fct_orders
    ).select(
        "rule_name",
        "order_id",
        "order_date",
        "line_count",
        "gross_revenue",
        "net_revenue",
        "ingestion_lag_days",
    )


def _load_fact_revenues(
    spark: SparkSession, input_dir: str, *order_columns: str
) -> list[DataFrame]:
    """Load both fact tables incrementally, with only the columns needed for revenue reconciliation."""
    models = Models.over(spark, input_dir)
    warehouse = Warehouse.scratch(spark)
    facts = ORDERS.only("gross_revenue", *order_columns), LINES.only(
        "order_id", "line_gross_revenue"
    )
    return map_concurrently(
        spark, lambda fact: load_in_runs(models, warehouse, fact).read(), facts
    )
