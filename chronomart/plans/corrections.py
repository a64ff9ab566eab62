"""Upsert and delete raw rows by id, for sources that deliver rows but have no change log."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronomart.models.catalog import Models
from chronomart.operators.joins import IdFilter, join_lookup
from chronomart.plans.build import (
    SNAPSHOTS,
    WarehouseRun,
    require_unique_ids,
    read_stored_sources,
)
from chronomart.plans.ingestion import load_csv, load_month_partition
from chronomart.plans.restatements import get_fact_input_versions, restate_facts
from chronomart.session import (
    map_concurrently,
    create_empty_df,
    run_concurrently,
    union_all,
)
from chronomart.sources import schemas
from chronomart.storage.merge import stage_merge
from chronomart.storage.scratch import materialize
from chronomart.storage.table import TableVersion
from chronomart.storage.warehouse import Warehouse

OUTCOMES = ("inserted", "corrected", "deleted", "refused")


@dataclass(frozen=True)
class Delivery:
    """Full `records` to upsert and `deletes` (id and `_loaded_at` only), keyed by raw table name."""

    records: Mapping[str, DataFrame] = field(default_factory=dict)
    deletes: Mapping[str, DataFrame] = field(default_factory=dict)


def parse_csv_files(lines_df: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Parse landed CSV files and return the records per raw table and the load status of each file."""
    spark = lines_df.sparkSession
    landing = Warehouse.scratch(lines_df.sparkSession)
    load_reports = map_concurrently(
        spark, lambda name: load_csv(lines_df, landing, name), schemas.RECORDS
    )
    return {name: landing[name].read() for name in schemas.RECORDS}, union_all(
        load_reports
    )


def apply_corrections(
    batch: Delivery, warehouse: Warehouse, run_id: int, run_time: datetime
) -> DataFrame:
    """Apply a correction batch to the raw tables, update the snapshots, and rebuild both fact tables.

    The latest entry per id is applied, and exact duplicates count once. An id is rejected if conflicting
    entries tie for latest or if its stored row is newer; its entries then go to the audit table
    `<table>_refused`. Returns the number of ids per outcome for each table. Rerunning with the same
    run id resumes an interrupted batch and is a no-op for a completed one.

    The facts always match a full rebuild. If only the previous batch has written to them and to their
    inputs, only the orders affected by this batch are rebuilt.
    """
    previous_versions = get_fact_input_versions(warehouse)
    reports = map_concurrently(
        warehouse.spark,
        lambda name: _apply_table_corrections(batch, warehouse, name, run_id),
        schemas.RECORDS,
    )
    sources = read_stored_sources(warehouse, run_time)
    require_unique_ids(sources)
    # A watermark-based incremental load cannot detect which orders are affected by hard deletes.
    run = WarehouseRun(Models(sources, run_time), warehouse, run_id, full_refresh=True)
    run.refresh(*SNAPSHOTS)
    restate_facts(
        run,
        previous_versions,
        {feed: _entries(batch, warehouse, feed) for feed in schemas.ORDER_FEEDS},
    )
    return union_all(reports)


def _apply_table_corrections(
    batch: Delivery, warehouse: Warehouse, name: str, run_id: int
) -> DataFrame:
    table = warehouse[name]
    key = schemas.id_column(name)
    if table.note("delivery") == run_id:
        return warehouse.recorded(f"{name}_deliveries", run_id)
    entries_df = _entries(batch, warehouse, name)
    classified_df = materialize(_classify_entries(entries_df, table.current(), key))
    reasons_df = classified_df.where("refusal IS NOT NULL").select(key, "refusal")
    rejected_df = join_lookup(
        entries_df,
        reasons_df,
        key,
        spread_by=", ".join(entries_df.columns),
        how="inner",
    )
    merge_result, _ = run_concurrently(
        warehouse.spark,
        lambda: stage_merge(
            table,
            classified_df.where("outcome IN ('inserted', 'corrected')")
            .select("entry.*")
            .drop("is_delete"),
            key,
            load_month_partition(),
            delete=classified_df.where("outcome = 'deleted'"),
            verify_keys=False,
        ),
        lambda: warehouse.record(f"{name}_refused", run_id, rejected_df),
    )
    counts_df = classified_df.select(
        F.lit(name).alias("source_table"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ),
        F.lit(merge_result.version.read().count()).cast("bigint").alias("rows_after"),
    )
    report_df = warehouse.record(f"{name}_deliveries", run_id, counts_df)
    merge_result.version.publish(delivery=run_id)
    return report_df


def _entries(batch: Delivery, warehouse: Warehouse, name: str) -> DataFrame:
    """Union a table's upserts and deletes, using the table's schema plus an `is_delete` flag."""
    columns = list(schemas.RECORDS[name])
    empty_df = create_empty_df(
        warehouse.spark, StructType.fromDDL(schemas.get_ddl(name))
    )
    upserts_df = batch.records.get(name, empty_df).selectExpr(
        *columns, "false AS is_delete"
    )
    deletes_df = batch.deletes.get(name, empty_df).selectExpr(
        columns[0], "_loaded_at", "true AS is_delete"
    )
    return upserts_df.unionByName(deletes_df, allowMissingColumns=True)


def _classify_entries(
    entries_df: DataFrame, target: TableVersion | None, key: str
) -> DataFrame:
    """Return one row per id with its latest `entry`, its `outcome` and any rejection reason (`refusal`).

    The max and min of the latest entries differ only when conflicting entries tie. Both support partial
    aggregation before the shuffle, so an id may have any number of entries.
    """
    age_sql = "TIMESTAMP_NTZ '1970-01-01' - entry._loaded_at"
    incoming_df = (
        entries_df.select(key, F.struct("*").alias("entry"))
        .groupBy(key)
        .agg(
            F.expr("max(struct(entry._loaded_at, entry)).entry AS entry"),
            F.expr(
                f"min(struct(entry._loaded_at IS NULL, {age_sql}, entry)).entry AS rival"
            ),
        )
    )
    matched_df = (
        target.read_narrowed(IdFilter(entries_df, key).apply)
        if target
        else entries_df.limit(0)
    )
    existing_df = matched_df.groupBy(key).agg(
        F.max("_loaded_at").alias("stored_at"), F.lit(True).alias("is_stored")
    )
    return incoming_df.join(existing_df, key, "left").selectExpr(
        key,
        "entry",
        f"""CASE WHEN {key} IS NULL THEN 'no id'
                 WHEN entry IS DISTINCT FROM rival THEN 'different entries tie for latest'
                 WHEN coalesce(stored_at > entry._loaded_at, stored_at IS NOT NULL) THEN 'stored row is later'
            END AS refusal""",
        """CASE WHEN refusal IS NOT NULL THEN 'refused'
                WHEN is_stored THEN if(entry.is_delete, 'deleted', 'corrected')
                WHEN NOT entry.is_delete THEN 'inserted'
           END AS outcome""",
    )
