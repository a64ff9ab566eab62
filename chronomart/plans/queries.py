"""Warehouse jobs exposed as queries. Each runs in a scratch warehouse and reports on the stored results."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart import defaults
from chronomart.functions.clock import in_time_range
from chronomart.models import snapshots as versioned
from chronomart.models.catalog import Models
from chronomart.models.dimensions import PERSONAL_COLUMNS
from chronomart.operators.extracts import with_run_action
from chronomart.operators.history import SnapshotConfig
from chronomart.plans import (
    build,
    corrections,
    gates,
    incremental,
    ingestion,
    screening,
    snapshots,
    status,
)
from chronomart.plans.incremental import LINES, ORDERS, load_in_runs
from chronomart.quality.checks import CHECK_NAME_COLUMNS, run_checks
from chronomart.quality.suites import LOOKUP_CHECKS
from chronomart.session import (
    map_concurrently,
    create_literal_df,
    run_concurrently,
    union_all,
)
from chronomart.sources import schemas
from chronomart.sources.feeds import Sources
from chronomart.sources.lookup_files import write_lookup
from chronomart.storage.warehouse import Warehouse


def load_csv_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed CSV files of all sources and return each file's load status."""
    lines = Sources(spark, folder)["landing_csv"]
    warehouse = Warehouse.scratch(spark)
    return union_all(
        map_concurrently(
            spark,
            lambda name: ingestion.load_csv(lines, warehouse, name),
            schemas.RECORDS,
        )
    )


def _load_csv_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    ingestion.load_csv(Sources(spark, folder)["landing_csv"], warehouse, table_name)
    return warehouse[table_name].read()


def load_csv_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed customer CSV files and return the typed raw table."""
    return _load_csv_table(spark, folder, "raw_customer")


def load_csv_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed order line CSV files and return the typed raw table."""
    return _load_csv_table(spark, folder, "raw_order_line")


def load_seed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export the lookups as CSV, overwrite the lookup tables from those files, and validate them."""
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    lookup_folder = warehouse.path("lookup_files")
    map_concurrently(
        spark,
        lambda name: write_lookup(sources[name], lookup_folder, name),
        schemas.LOOKUPS,
    )
    results = run_checks(
        LOOKUP_CHECKS, ingestion.load_lookups(lookup_folder, warehouse)
    )
    table_totals = union_all(
        status.get_table_totals(warehouse, name) for name in schemas.LOOKUPS
    )
    return results.join(table_totals, "table_name").select(
        *CHECK_NAME_COLUMNS, "row_count", "failing_rows", "status"
    )


def apply_source_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the keyed raw tables, apply the later CDC batches, and return a summary of each batch."""
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)

    def ingest_feed(feed: str) -> DataFrame:
        ingestion.apply_changes(
            sources, warehouse, feed, through=defaults.BACKFILL_RUN.date()
        )
        return ingestion.apply_changes(sources, warehouse, feed)

    return union_all(map_concurrently(spark, ingest_feed, schemas.FEEDS))


def correct_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Apply two correction batches after the initial load and report their effect on raw tables and facts.

    The first contains the later feed rows without their CDC columns, and the second the landed CSV files.
    """
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    loaded_at = defaults.LOAD_RUNS[0]
    initial_run = build.WarehouseRun(Models(sources.at(loaded_at)), warehouse, run_id=0)
    (csv_records, _), _ = run_concurrently(
        spark,
        lambda: corrections.parse_csv_files(sources["landing_csv"]),
        lambda: initial_run.refresh(*schemas.FEEDS, "order_channel_map"),
    )
    changes = {
        f: sources[f].where(in_time_range(schemas.arrival_column(f), loaded_at, None))
        for f in schemas.FEEDS
    }
    cdc_batch = corrections.Delivery(
        records={feed: df.where("_op <> 'D'") for feed, df in changes.items()},
        deletes={feed: df.where("_op = 'D'") for feed, df in changes.items()},
    )
    reports = []
    for batch_id, batch in enumerate(
        (cdc_batch, corrections.Delivery(csv_records)), start=1
    ):
        outcomes = corrections.apply_corrections(
            batch, warehouse, batch_id, defaults.DELIVERY_RUNS[batch_id - 1]
        )
        fact_totals = union_all(
            status.get_table_totals(warehouse, fact).selectExpr(
                f"'{feed}' AS source_table",
                "row_count AS fact_rows",
                "revenue AS fact_revenue",
            )
            for feed, fact in zip(
                schemas.ORDER_FEEDS, ("fct_orders", "fct_order_lines"), strict=True
            )
        )
        reports.append(
            outcomes.join(fact_totals, "source_table", "left").selectExpr(
                f"{batch_id} AS delivery", "*"
            )
        )
    return union_all(reports)


def _build_history(
    spark: SparkSession, folder: str, feed: str, config: SnapshotConfig
) -> DataFrame:
    """Backfill an SCD Type 2 history, then update it incrementally to the end of its feed."""
    table = Warehouse.scratch(spark)["history"]
    changes = Sources(spark, folder)[feed]
    snapshots.advance_from_feed(table, changes, config, defaults.BACKFILL_RUN)
    return snapshots.advance_from_feed(table, changes, config).read()


def snapshot_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build customer history by comparing tracked columns. A delete closes the open version."""
    return _build_history(spark, folder, "raw_customer", versioned.CUSTOMERS)


def snapshot_trucks(spark: SparkSession, folder: str) -> DataFrame:
    """Build truck history from the source's update timestamp. Deletes are ignored."""
    return _build_history(spark, folder, "raw_truck", versioned.TRUCKS)


def snapshot_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Build gapless customer history, recording each delete as a tombstone version."""
    history = _build_history(
        spark, folder, "raw_customer", versioned.CUSTOMERS_WITH_TOMBSTONES
    )
    return history.drop("version_id")


def snapshot_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Build customer history on all columns, dating each change by the run that detected it."""
    history = _build_history(
        spark, folder, "raw_customer", versioned.CUSTOMERS_ON_ALL_COLUMNS
    )
    return history.drop("version_id")


def snapshot_from_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a full extract to stored customer history and return each version with the action taken."""
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    table_name = "snapshot_customers"
    before = snapshots.advance_from_feed(
        warehouse[table_name], sources["raw_customer"], versioned.CUSTOMERS
    )
    after = snapshots.advance_from_extract(
        warehouse,
        table_name,
        sources["customer_extract"],
        versioned.CUSTOMERS,
        defaults.EXTRACT_RUN,
    )
    return with_run_action(
        before.read(), after.read().drop("version_id"), "customer_id"
    )


def scrub_erased_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published customer history after scrubbing the PII of erased customers."""
    warehouse = Warehouse.scratch(spark)
    history = warehouse["dim_customer_history"]
    history.replace(Models.over(spark, folder).dim_customer_history)
    snapshots.scrub_erased_customers(warehouse)
    return history.read().select(
        "customer_history_key",
        "customer_id",
        *PERSONAL_COLUMNS,
        "city",
        "country",
        "loyalty_tier",
        "valid_from",
        "valid_to",
        "is_deleted_in_source",
    )


def merge_fct_orders(
    spark: SparkSession, folder: str, lookback: timedelta = incremental.LOOKBACK
) -> DataFrame:
    """Load the order fact incrementally and return it with the run that last merged each order."""
    models = Models.over(spark, folder)
    return load_in_runs(
        models, Warehouse.scratch(spark), ORDERS, lookback=lookback
    ).read()


def merge_fct_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the line fact incrementally, attributing lines using the history available to each run."""
    return _load_lines_in_runs(Sources(spark, folder), Warehouse.scratch(spark))


def _load_lines_in_runs(sources: Sources, warehouse: Warehouse) -> DataFrame:
    for run_id, run_time in enumerate(defaults.LOAD_RUNS, start=1):
        run = build.WarehouseRun(Models(sources.at(run_time)), warehouse, run_id)
        run.refresh("snapshot_customers")
        run.refresh("fct_order_lines")
    return warehouse["fct_order_lines"].read()


def merge_with_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order fact incrementally, also removing cancelled and deleted orders."""
    fact = replace(ORDERS, removes=True)
    orders = load_in_runs(
        Models.over(spark, folder), Warehouse.scratch(spark), fact
    ).read()
    return orders.select(
        "order_id",
        "order_date",
        "order_status",
        "line_count",
        "gross_revenue",
        "net_revenue",
        "cogs",
        "effective_loaded_at",
        "merged_in_run",
    )


def merge_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order fact with schema evolution: the second run adds two columns without a rebuild."""
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for run_id, run_time in enumerate(defaults.LOAD_RUNS, start=1):
        fact = ORDERS if run_id == 1 else incremental.ORDERS_WITH_LOCATION
        version = incremental.load(
            Models(sources.at(run_time)), warehouse, fact, run_id
        )
    return version.read().select(
        "order_id",
        "order_date",
        "gross_revenue",
        "effective_loaded_at",
        "location_city",
        "reporting_region",
        "merged_in_run",
    )


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build and validate every layer in a single run, and return each table's row count and revenue."""
    warehouse = Warehouse.scratch(spark)
    build.build_warehouse(Sources(spark, folder), warehouse)
    return status.build_inventory(warehouse)


def incremental_warehouse_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse health metrics after each run of the recurring job."""
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    run_metrics = []
    for run_id, run_time in enumerate(defaults.LOAD_RUNS, start=1):
        build.run_warehouse(sources.at(run_time), warehouse, run_id)
        run_metrics.append(
            status.compute_health_metrics(warehouse).withColumn(
                "run_number", F.lit(run_id)
            )
        )
    return union_all(run_metrics).select(
        "run_number",
        "customer_versions",
        "truck_versions",
        "active_customers",
        "erased_customers",
        "order_count",
        "line_count",
        "distinct_line_ids",
        "orders_revenue",
        "lines_revenue",
        "aggregate_rows",
        "aggregate_revenue",
    )


def restart_interrupted_run(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure of the last run and report the published state before and after its restart.

    The run is interrupted with the line fact staged but not published.
    """
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    *earlier_runs, (last_run_id, last_run_time) = enumerate(defaults.LOAD_RUNS, start=1)
    for run_id, run_time in earlier_runs:
        build.run_warehouse(sources.at(run_time), warehouse, run_id)

    interrupted_run = build.WarehouseRun(
        Models(sources.at(last_run_time)), warehouse, last_run_id
    )
    interrupted_run.refresh(*build.SNAPSHOTS)
    run_concurrently(
        spark,
        lambda: interrupted_run.stage("fct_order_lines"),
        lambda: interrupted_run.refresh("fct_orders", *build.DIMENSIONS),
    )
    before_restart = status.summarize_published_runs(warehouse).selectExpr(
        "'stopped' AS phase", "*"
    )

    build.run_warehouse(sources.at(last_run_time), warehouse, last_run_id)
    return before_restart.union(
        status.summarize_published_runs(warehouse).selectExpr("'resumed' AS phase", "*")
    )


def gated_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build with quality gates on publication and report which tables pass, warn, fail or are skipped."""
    return gates.gated_build(Sources(spark, folder), Warehouse.scratch(spark), run_id=1)


def screen_sources_and_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build from the records that pass screening, and report table totals and quarantined id counts."""
    warehouse = Warehouse.scratch(spark)
    audit = screening.screen_and_build(Sources(spark, folder), warehouse, run_id=1)
    removed = warehouse.recorded("screened_ids", 1).groupBy(
        F.col("feed").alias("table_name")
    )
    removed = removed.agg(
        F.count_if("offended").alias("offending"),
        F.expr("count_if(NOT offended) AS dependent"),
    )
    return (
        status.build_inventory(warehouse, audit.prepared)
        .join(removed, "table_name", "left")
        .selectExpr(
            "layer",
            "table_name",
            "row_count",
            "revenue",
            "if(layer = 'RAW', zeroifnull(offending), NULL) AS offending_ids",
            "if(layer = 'RAW', zeroifnull(dependent), NULL) AS dependent_ids",
            f"{audit.published} AS published",
        )
    )


def publish_if_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each run's lines passed validation and which line fact version is then served."""
    sources = Sources(spark, folder)
    warehouse = Warehouse.scratch(spark)
    attempts = []
    for run_id, run_time in enumerate(defaults.PUBLICATION_RUNS, start=1):
        failing_count = gates.publish_lines_if_clean(
            Models(sources.at(run_time)), warehouse, run_id
        )
        served_run_id = warehouse["fct_order_lines"].note("run_id")
        line_count = None
        revenue = None
        if served_run_id is not None:
            _, line_count, revenue = status.get_table_totals(
                warehouse, "fct_order_lines"
            ).first()
        attempts.append(
            (
                run_id,
                failing_count,
                served_run_id == run_id,
                served_run_id,
                line_count,
                revenue,
            )
        )
    return create_literal_df(
        spark,
        attempts,
        "run_number INT, failing_lines BIGINT, published BOOLEAN,"
        " served_run INT, served_lines BIGINT, served_revenue DECIMAL(28,2)",
    )


def repair_and_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine failing lines, retry, and summarize published and quarantined lines per business date."""
    warehouse = Warehouse.scratch(spark)
    run = build.WarehouseRun(Models.over(spark, folder), warehouse, run_id=1)
    run.refresh(
        "stg_order_lines", "stg_order_headers", "stg_menu_items", "snapshot_customers"
    )
    gates.publish_lines_if_clean(run.models, warehouse, run.run_id)
    quarantined = gates.quarantine_and_retry(run.models, warehouse, run.run_id)
    published = warehouse["fct_order_lines"].read()
    return status.summarize_quarantine_by_day(
        published, quarantined, run.models.stg_order_headers
    )
