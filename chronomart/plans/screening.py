"""Iterative quarantine of source records that fail a check, and their dependents, until no failures remain.

Removals cascade: removing a location orphans its trucks, removing those orphans their orders, and so on.
The first pass checks everything. Each later pass reruns the checks on the records that the previous removals
could have orphaned, to find the next ids to remove. The screened feeds are written once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart import defaults
from chronomart.models.catalog import Models
from chronomart.operators.joins import IdFilter, join_lookup
from chronomart.plans.audits import SHARED_MODELS, Audit, audit
from chronomart.plans.build import INPUT_TABLES, WarehouseRun
from chronomart.quality import findings, suites
from chronomart.quality.checks import find_failing_ids
from chronomart.session import map_concurrently, run_concurrently, union_all
from chronomart.sources import schemas
from chronomart.sources.feeds import Sources
from chronomart.storage.scratch import materialize
from chronomart.storage.warehouse import Warehouse

SCREENING_SUITES = (
    suites.SOURCE_CHECKS,
    suites.STAGING_CHECKS,
    suites.INTERMEDIATE_CHECKS,
    suites.DIMENSION_CHECKS,
    suites.FACT_CHECKS,
)

# For each feed, the checked downstream tables in which every row maps to one of the feed's ids.
TABLES_BY_FEED = {
    "raw_customer": ("stg_customers", "dim_customer", "dim_customer_history"),
    "raw_truck": ("stg_trucks", "dim_truck", "dim_truck_history"),
    "raw_location": ("stg_locations", "dim_location"),
    "raw_menu_item": ("stg_menu_items", "dim_menu_item"),
    "raw_order_header": ("stg_order_headers", "orders_cleaned", "fct_orders"),
    "raw_order_line": (
        "stg_order_lines",
        "order_lines_enriched",
        "order_lines_attributed",
        "fct_order_lines",
    ),
}
_FEED_BY_TABLE = {
    table: feed for feed, tables in TABLES_BY_FEED.items() for table in (feed, *tables)
}

# The order table that holds the foreign key to each non-order feed.
REFERENCING_TABLE_BY_FEED = {
    "raw_customer": "stg_order_headers",
    "raw_truck": "stg_order_headers",
    "raw_location": "stg_order_headers",
    "raw_menu_item": "stg_order_lines",
}


def screen_sources(sources: Sources, warehouse: Warehouse, run_id: int) -> Sources:
    """Write each feed to `screened/<feed>` without its quarantined ids, and return the screened sources.

    The audit table `screened_ids` lists each removed id with its `feed`, its `reasons`, and whether it failed
    in the input feeds (`offended`) or was only removed by cascade. Its rows go to `<feed>_screened_out`.
    """
    models = Models(sources).computing_once(*SHARED_MODELS)
    removed = newly_removed = _find_ids_to_remove(models, is_first=True)
    while not newly_removed.where(
        F.col("feed").isin(*REFERENCING_TABLE_BY_FEED)
    ).isEmpty():
        affected = Models(
            _get_affected_sources(models, newly_removed, removed)
        ).computing_once(*SHARED_MODELS)
        newly_removed = _find_ids_to_remove(affected, is_first=False)
        removed = removed.union(newly_removed)
    removed = warehouse.record("screened_ids", run_id, removed)

    def screen_feed(feed: str) -> DataFrame:
        key = schemas.id_column(feed)
        ids = _get_removed_ids(removed, feed)
        removed_filter = IdFilter(ids, key)
        quarantined = join_lookup(
            removed_filter.apply(sources[feed]), ids, key, spread_by="_seq", how="inner"
        )
        warehouse.record(f"{feed}_screened_out", run_id, quarantined)
        return (
            warehouse[f"screened/{feed}"]
            .replace(removed_filter.exclude(sources[feed]))
            .read()
        )

    feeds = map_concurrently(sources.spark, screen_feed, schemas.FEEDS)
    return sources.using(**dict(zip(schemas.FEEDS, feeds, strict=True)))


def screen_and_build(sources: Sources, warehouse: Warehouse, run_id: int = 1) -> Audit:
    """Screen the feeds and build every layer from the result, publishing marts only if there are no errors.

    Screened feeds lack some of the original feeds' history, so they need a separate target.
    """
    if (snapshot_run := warehouse["snapshot_customers"].note("run_id")) not in (
        None,
        run_id,
    ):
        raise ValueError(
            f"target {warehouse.target} already holds the history of run {snapshot_run}"
        )
    screened = screen_sources(sources, warehouse, run_id)
    run = WarehouseRun(
        Models(screened, screened.run_time or defaults.AS_OF),
        warehouse,
        run_id,
        full_refresh=True,
    )
    run.refresh(*INPUT_TABLES)
    return audit(run)


def _get_removed_ids(removed: DataFrame, feed: str) -> DataFrame:
    return removed.where(F.col("feed") == feed).select(
        F.col("id").alias(schemas.id_column(feed)), "reasons"
    )


def _get_affected_sources(
    models: Models, newly_removed: DataFrame, removed: DataFrame
) -> Sources:
    """Return the remaining rows that `newly_removed` could have orphaned, plus all rows they reference.

    Orders are removed as a unit, and no order or customer depends on another. So an order that has passed can
    only fail later if an id it references is removed, and a customer that has passed never fails later.
    """
    sources = models.sources
    spark = models.sources.spark

    def build_filter(ids: DataFrame, feed: str) -> IdFilter:
        return IdFilter(_get_removed_ids(ids, feed), schemas.id_column(feed))

    dependents = (
        build_filter(newly_removed, feed).apply(models[table])
        for feed, table in REFERENCING_TABLE_BY_FEED.items()
    )
    orders = union_all(df.select("order_id") for df in dependents)
    orders = IdFilter(
        materialize(build_filter(removed, "raw_order_header").exclude(orders)),
        "order_id",
    )
    feed_filters = {
        "raw_order_header": orders,
        "raw_order_line": IdFilter(
            orders.apply(models.stg_order_lines), "order_line_id"
        ),
        "raw_customer": IdFilter(orders.apply(models.stg_order_headers), "customer_id"),
    }

    def get_remaining_rows(feed: str) -> DataFrame:
        df = (
            feed_filters[feed].apply(sources[feed])
            if feed in feed_filters
            else sources[feed]
        )
        return materialize(build_filter(removed, feed).exclude(df))

    feeds = map_concurrently(spark, get_remaining_rows, schemas.FEEDS)
    return sources.using(**dict(zip(schemas.FEEDS, feeds, strict=True)))


def _find_ids_to_remove(models: Models, is_first: bool) -> DataFrame:
    """Return the ids that fail a check, plus the headers and lines that share an order with one."""
    violations = _offences(models)
    to_remove = violations.withColumn("offended", F.lit(is_first)).unionByName(
        _expand_to_full_orders(models, violations).withColumn("offended", F.lit(False))
    )
    reasons = F.sort_array(F.collect_set("reason")).alias("reasons")
    return materialize(
        to_remove.groupBy("feed", "id").agg(
            reasons, F.max("offended").alias("offended")
        )
    )


def _offences(models: Models) -> DataFrame:
    """Return the `feed`, `id` and `reason` for each violation of an error-level check."""
    spark = models.sources.spark
    id_columns = {
        name: schemas.id_column(feed) for name, feed in _FEED_BY_TABLE.items()
    }
    feed_by_table = F.create_map(
        *(F.lit(name) for pair in _FEED_BY_TABLE.items() for name in pair)
    )

    def find_violations(suite: tuple) -> DataFrame:
        checks = [
            check
            for check in suite
            if check.severity == "error" and check.table in id_columns
        ]
        reason = F.format_string(
            "%s on %s.%s", "check_name", "table_name", "column_name"
        )
        failing_ids = find_failing_ids(checks, models, id_columns)
        return materialize(
            failing_ids.select(
                feed_by_table[F.col("table_name")].alias("feed"),
                "id",
                reason.alias("reason"),
            )
        )

    orphans = findings.orphans(
        models.stg_order_headers, models.stg_order_lines, models.line_profile
    )
    orphans = orphans.selectExpr(
        "if(startswith(failure_type, 'order line'), 'raw_order_line', 'raw_order_header') AS feed",
        "failing_id AS id",
        "failure_type AS reason",
    )
    suite_violations, orphans = run_concurrently(
        spark,
        lambda: map_concurrently(spark, find_violations, SCREENING_SUITES),
        lambda: materialize(orphans),
    )
    return union_all([*suite_violations, orphans])


def _expand_to_full_orders(models: Models, violations: DataFrame) -> DataFrame:
    """Cascade each header or line violation to the other current records of the same order."""
    order_records = models.stg_order_headers.selectExpr(
        "'raw_order_header' AS feed", "order_id AS id", "order_id"
    )
    order_records = order_records.union(
        models.stg_order_lines.selectExpr(
            "'raw_order_line'", "order_line_id", "order_id"
        )
    )
    failing = union_all(
        IdFilter(violations.where(feed_predicate), "id").apply(
            order_records.where(feed_predicate)
        )
        for feed_predicate in (F.col("feed") == feed for feed in schemas.ORDER_FEEDS)
    )
    invalid_orders = materialize(
        failing.groupBy("order_id").agg(F.min(F.struct("feed", "id")).alias("followed"))
    )
    order_records = IdFilter(invalid_orders, "order_id").apply(order_records)
    return (
        join_lookup(
            order_records,
            invalid_orders,
            "order_id",
            spread_by="id",
            profile=models.line_profile,
            how="inner",
        )
        .where("feed <> followed.feed OR id <> followed.id")
        .selectExpr(
            "feed",
            "id",
            "concat_ws(' ', 'followed', followed.feed, followed.id) AS reason",
        )
    )
