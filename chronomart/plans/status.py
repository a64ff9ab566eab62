"""Status metrics for a stored warehouse. Each result is pinned to the versions published at its creation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.money import to_money, sum_or_zero
from chronomart.operators.bitmaps import count_rows_and_ids
from chronomart.plans.build import AGGREGATE_TABLE, LAYERS, SNAPSHOTS
from chronomart.session import union_all
from chronomart.storage.table import TableVersion
from chronomart.storage.warehouse import Warehouse

REVENUE_COLUMNS = {
    "fct_orders": "gross_revenue",
    "fct_order_lines": "line_gross_revenue",
    AGGREGATE_TABLE: "gross_revenue",
}
COST_COLUMNS = {"fct_orders": "cogs", "fct_order_lines": "line_cogs"}

_SIDES = ("before", "after")


def get_table_totals(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return one row with a published table's row count and, for sales tables, its revenue."""
    return compute_totals(table_name, warehouse[table_name].read())


def compute_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Compute the same totals as `get_table_totals` for a DataFrame that may be unpublished."""
    revenue = (
        sum_or_zero(REVENUE_COLUMNS[table_name])
        if table_name in REVENUE_COLUMNS
        else to_money("NULL")
    )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        revenue.alias("revenue"),
    )


def build_inventory(
    warehouse: Warehouse, prepared: Mapping[str, TableVersion] | None = None
) -> DataFrame:
    """Return each table's totals by layer, preferring its `prepared` version to the published one."""
    return union_all(
        compute_totals(table_name, version.read()).selectExpr(
            f"'{layer}' AS layer", "*"
        )
        for layer, table_names in LAYERS.items()
        for table_name in table_names
        if (
            version := (prepared or {}).get(table_name)
            or warehouse[table_name].current()
        )
    )


def summarize_suites(results_df: DataFrame) -> DataFrame:
    """Count the checks, errors and warnings in each suite."""
    conditions = {
        "checks": "true",
        "error_checks": "status = 'error'",
        "warn_checks": "status = 'warn'",
    }
    return results_df.groupBy("suite").agg(
        *(
            F.expr(f"int(count_if({condition})) AS {alias}")
            for alias, condition in conditions.items()
        )
    )


def compare_daily_totals(
    table_name: str, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Compare row count, revenue and cost per business date between two versions of a fact table."""
    metric_columns = {
        "revenue": REVENUE_COLUMNS[table_name],
        "cogs": COST_COLUMNS[table_name],
    }
    combined_df = union_all(
        df.selectExpr(f"'{side}' AS side", "order_date", *metric_columns.values())
        for side, df in zip(_SIDES, (before_df, after_df), strict=True)
    )
    return combined_df.groupBy(F.lit(table_name).alias("table_name"), "order_date").agg(
        *(F.count_if(F.col("side") == side).alias(f"rows_{side}") for side in _SIDES),
        *(
            sum_or_zero(f"if(side = '{side}', {column}, NULL)").alias(
                f"{metric}_{side}"
            )
            for metric, column in metric_columns.items()
            for side in _SIDES
        ),
    )


def compute_health_metrics(warehouse: Warehouse) -> DataFrame:
    """Return one row of metrics for detecting data loss or duplication in a run."""
    metrics_by_table = {
        "snapshot_customers": {"customer_versions": F.count("*")},
        "snapshot_trucks": {"truck_versions": F.count("*")},
        "dim_customer": {
            "active_customers": F.expr("count_if(NOT is_deleted_in_source)"),
            "erased_customers": F.count_if("is_deleted_in_source"),
        },
        "fct_orders": {
            "order_count": F.count("*"),
            "orders_revenue": sum_or_zero("gross_revenue"),
        },
        "fct_order_lines": {
            "line_count": F.count("*"),
            "lines_revenue": sum_or_zero("line_gross_revenue"),
        },
        AGGREGATE_TABLE: {
            "aggregate_rows": F.count("*"),
            "aggregate_revenue": sum_or_zero("gross_revenue"),
        },
    }
    metric_dfs = [
        warehouse[table_name]
        .read()
        .agg(*(metric.alias(alias) for alias, metric in metrics.items()))
        for table_name, metrics in metrics_by_table.items()
    ]
    id_counts_df = count_rows_and_ids(
        warehouse["fct_order_lines"].read(), "order_line_id"
    )
    sparse_df = union_all(
        [*metric_dfs, id_counts_df.selectExpr("ids AS distinct_line_ids")],
        allow_missing=True,
    )
    aliases = [alias for metrics in metrics_by_table.values() for alias in metrics]
    aliases.insert(aliases.index("lines_revenue"), "distinct_line_ids")
    return sparse_df.agg(*(F.max(alias).alias(alias) for alias in aliases))


def summarize_published_runs(warehouse: Warehouse) -> DataFrame:
    """Return the published run ID and totals for each table that persists between runs."""
    return union_all(
        get_table_totals(warehouse, table_name).select(
            "table_name",
            F.lit(warehouse[table_name].note("run_id"))
            .cast("int")
            .alias("visible_run"),
            "row_count",
            "revenue",
        )
        for table_name in (*SNAPSHOTS, *REVENUE_COLUMNS)
    )


def summarize_quarantine_by_day(
    published_df: DataFrame, quarantined_df: DataFrame, headers_df: DataFrame
) -> DataFrame:
    """Summarize published and quarantined lines per business date (null for lines with no header)."""
    quarantine_totals_df = (
        quarantined_df.groupBy("order_id")
        .agg(
            F.count("*").alias("held_lines"),
            F.sum("line_gross_revenue").alias("held_revenue"),
        )
        .join(headers_df.select("order_id", "order_date"), "order_id", "left")
    )
    published_lines_df = published_df.select(
        "order_date", "order_line_id", "line_gross_revenue"
    )
    return (
        union_all([published_lines_df, quarantine_totals_df], allow_missing=True)
        .groupBy("order_date")
        .agg(
            F.count("order_line_id").alias("published_lines"),
            sum_or_zero("line_gross_revenue").alias("published_revenue"),
            F.zeroifnull(F.sum("held_lines")).alias("quarantined_lines"),
            sum_or_zero("held_revenue").alias("quarantined_revenue"),
        )
    )
