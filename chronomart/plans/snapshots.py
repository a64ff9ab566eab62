"""Incremental maintenance of SCD Type 2 history tables.

History can't be rebuilt once its source has changed, so a run only ever extends it. The table has
two partitions. The latest version of each key is rewritten by every run; superseded versions are
append-only, and no run reads them. Both are published atomically along with the run time, which
makes reruns idempotent.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.clock import in_time_range
from chronomart.models.dimensions import scrub_erased
from chronomart.models.facts import sale_month_partition
from chronomart.operators.extracts import (
    apply_comparison,
    compare_extract,
    create_empty_history,
)
from chronomart.operators.history import (
    SnapshotConfig,
    annotate_versions,
    build_snapshot_versions,
)
from chronomart.operators.joins import join_lookup
from chronomart.session import run_concurrently
from chronomart.sources.feeds import get_final_daily_run
from chronomart.storage.merge import compact_version, stage_merge
from chronomart.storage.scratch import materialize
from chronomart.storage.table import Table, TableVersion
from chronomart.storage.warehouse import Warehouse

LATEST_PARTITION = "latest"


class StaleExtractError(ValueError):
    """Raised when an extract predates the history's last run."""


def advance_from_feed(
    table: Table,
    changes: DataFrame,
    config: SnapshotConfig,
    run_time: datetime | None = None,
    **notes,
) -> TableVersion:
    """Update the history from a CDC feed, applying all pending daily runs up to one at `run_time`.

    Without `run_time`, runs continue to the end of the feed, which must then be complete up to the
    final run. `notes` are published even if no run was pending.
    """
    current = table.current()
    last_run = current.time_note("run_time") if current else None
    run_time = run_time or get_final_daily_run(changes)
    if last_run is not None and (run_time is None or run_time <= last_run):
        return _publish_with_notes(current, notes)
    new_changes = changes.where(in_time_range("_loaded_at", last_run, run_time))
    versions = build_snapshot_versions(
        new_changes, config, run_time, current and current.read([LATEST_PARTITION])
    )
    return _stage_history(table, current, versions, run_time).publish(**notes)


def advance_from_extract(
    warehouse: Warehouse,
    name: str,
    extract: DataFrame,
    config: SnapshotConfig,
    run_time: datetime,
    **notes,
) -> TableVersion:
    """Update the history from a full extract in a single run.

    Rows that would corrupt the history leave their key unchanged and are written, with the reason,
    to the audit table `<name>_refused`. An extract that predates the last feed or extract run is
    rejected entirely with StaleExtractError.
    """
    table, key = warehouse[name], config.key
    current = table.current()
    if current and run_time == current.time_note("extract_time"):
        return _publish_with_notes(current, notes)
    if current and run_time < (last_run := current.time_note("run_time") or run_time):
        raise StaleExtractError(
            f"{name} has seen its source at {last_run}, which is after {run_time}"
        )
    latest = (
        current.read([LATEST_PARTITION])
        if current
        else create_empty_history(extract, config)
    )
    comparison = materialize(compare_extract(latest, extract, config, run_time))
    rejected_keys = comparison.where("refusal IS NOT NULL").select(key, "refusal")
    distinct_rows = extract.groupBy(*extract.columns).agg(F.count("*").alias("copies"))
    rejected_rows = join_lookup(
        distinct_rows,
        rejected_keys,
        key,
        spread_by=", ".join(extract.columns),
        how="inner",
    )
    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: _stage_history(
            table, current, apply_comparison(comparison, config, run_time), run_time
        ),
        lambda: warehouse.record(f"{name}_refused", table.next_number(), rejected_rows),
    )
    return staged.publish(extract_time=run_time, **notes)


def _publish_with_notes(current: TableVersion, notes: dict) -> TableVersion:
    """Publish a metadata-only version with `notes`, or return `current` if it already has them."""
    if notes.items() <= current.notes.items():
        return current
    return replace(current, number=current.number + 1).publish(**notes)


def _stage_history(
    table: Table,
    current: TableVersion | None,
    versions: DataFrame,
    run_time: datetime | None,
) -> TableVersion:
    if current is None:
        return _stage_partitions(table, versions, run_time=run_time)
    last_run = current.time_note("run_time")
    notes = {
        **current.notes,
        "run_time": max(last_run, run_time) if last_run else run_time,
    }
    return _stage_partitions(
        table, versions, keep=current.folders_outside([LATEST_PARTITION]), **notes
    )


def _stage_partitions(table: Table, versions: DataFrame, **options) -> TableVersion:
    partition = F.when(F.col("is_latest_version"), LATEST_PARTITION).otherwise(
        "superseded"
    )
    return table.stage(versions, part=partition, **options).hiding("is_latest_version")


def scrub_erased_customers(warehouse: Warehouse) -> None:
    """Scrub the PII of erased customers from every stored mart.

    The snapshot is scrubbed too, or the next build would restore the data. Each table is replaced
    atomically. Files from its previous versions remain until retention removes the table's
    `unused_folders`. Audit tables of rejected or screened-out records are not scrubbed.
    """
    customers = None
    for name in ("dim_customer_history", "dim_customer"):
        if current := warehouse[name].current():
            customers = (
                warehouse[name]
                .replace(scrub_erased(current.read()), **current.notes)
                .read()
            )
    snapshot = warehouse["snapshot_customers"]
    if current := snapshot.current():
        customers = scrub_erased(annotate_versions(current.read(), "customer_id"))
        versions = customers.select(*current.schema.names, "is_latest_version")
        _stage_partitions(snapshot, versions, **current.notes).publish()
    if customers is not None and warehouse["fct_order_lines"].current():
        _scrub_lines(
            warehouse["fct_order_lines"], customers.where("is_deleted_in_source")
        )


def _scrub_lines(table: Table, erased_customers: DataFrame) -> None:
    """Null the postal code on erased customers' lines, then compact the table so no active file contains it."""
    column = "customer_postal_code_at_order"
    ids = materialize(erased_customers.select("customer_id").distinct())
    lines = table.read().dropna(subset=column)
    affected_lines = join_lookup(
        lines, ids, "customer_id", spread_by="order_line_id", how="left_semi"
    )
    scrubbed_lines = affected_lines.withColumn(column, F.lit(None).cast("string"))
    merge = stage_merge(
        table,
        scrubbed_lines,
        "order_line_id",
        sale_month_partition(),
        verify_keys=False,
    )
    compact_version(merge.version, sale_month_partition()).publish()
