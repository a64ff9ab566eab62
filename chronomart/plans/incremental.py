"""Incremental fact loads by ingestion time, so late orders and corrections are applied exactly once.

The watermark tracks load time rather than sale time: an order from last month that arrives today
counts as new. A lookback window is subtracted from it to catch loads that became visible out of
order, and merging on the key makes reprocessing a row idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart import defaults
from chronomart.functions.clock import in_time_range
from chronomart.models.catalog import Models
from chronomart.models.facts import sale_month_partition
from chronomart.operators.joins import IdFilter, join_lookup
from chronomart.sources.feeds import Sources, FullExtractSources
from chronomart.storage.merge import get_column_max, stage_merge
from chronomart.storage.table import Table, TableVersion
from chronomart.storage.warehouse import Warehouse

LOOKBACK = timedelta(days=3)
WATERMARK_COLUMN = "effective_loaded_at"


@dataclass(frozen=True)
class IncrementalFact:
    """A fact partitioned by sale month and merged on `id_column`, the natural key behind its hashed key.

    `rows` builds the source rows for the merge from a run's models. Stored rows that are no longer
    in that source are retained unless `removes` is set.
    """

    name: str
    id_column: str
    rows: Callable[[Models], DataFrame]
    removes: bool = False

    def only(self, *columns: str) -> IncrementalFact:
        """Return a copy that loads the same rows with only `columns` and those the merge requires."""
        selected_columns = (self.id_column, "order_date", WATERMARK_COLUMN, *columns)
        return replace(
            self, rows=lambda models: self.rows(models).select(*selected_columns)
        )


def _build_orders_with_location(models: Models) -> DataFrame:
    locations = models.dim_location.selectExpr(
        "location_id", "city AS location_city", "reporting_region"
    )
    orders = models.fct_orders
    enriched = join_lookup(
        orders,
        locations,
        "location_id",
        spread_by="order_id",
        profile=models.order_profile,
    )
    return enriched.select(*orders.columns, "location_city", "reporting_region")


ORDERS = IncrementalFact("fct_orders", "order_id", lambda models: models.fct_orders)
ORDERS_WITH_LOCATION = replace(ORDERS, rows=_build_orders_with_location)
LINES = IncrementalFact(
    "fct_order_lines", "order_line_id", lambda models: models.fct_order_lines
)


def stage_incremental_load(
    models: Models,
    table: Table,
    fact: IncrementalFact,
    run_id: int,
    lookback: timedelta = LOOKBACK,
) -> TableVersion:
    """Stage one run's merge, setting `merged_in_run` to the run id on the upserted rows.

    An empty table is loaded in full. Otherwise only orders with a recently loaded header or line
    are rebuilt, so the remaining feed rows are scanned but never shuffled.
    """
    current = table.current()
    watermark = current and get_watermark(current)
    if watermark is None:
        batch, ids_to_delete = fact.rows(models), None
    else:
        since = watermark - lookback
        batch = fact.rows(models.for_orders_loaded_after(since)).where(
            in_time_range(WATERMARK_COLUMN, since, None)
        )
        ids_to_delete = (
            _find_ids_to_delete(models, current, fact) if fact.removes else None
        )
    return stage_merge(
        table,
        batch.withColumn("merged_in_run", F.lit(run_id)),
        fact.id_column,
        sale_month_partition(),
        delete=ids_to_delete,
        run_id=run_id,
        held_watermark=None,
        removed_through=_get_header_cutoff(models.sources) if fact.removes else None,
    ).version


def get_watermark(version: TableVersion) -> datetime | None:
    """Return a stored fact's load-time watermark. A backfill pins it at its previous value."""
    return version.time_note("held_watermark") or get_column_max(
        version, WATERMARK_COLUMN
    )


def _get_header_cutoff(sources: Sources) -> datetime | None:
    """Return the time up to which header changes are visible to a run, or None for full extracts."""
    if isinstance(sources, FullExtractSources):
        return None
    return (
        sources.run_time
        or sources["raw_order_header"].agg(F.max("_committed_at")).first()[0]
    )


def _find_ids_to_delete(
    models: Models, current: TableVersion, fact: IncrementalFact
) -> DataFrame:
    """Return all stored ids that no longer qualify for the fact. May also include ids that aren't stored.

    An order stops qualifying only when its header changes, so after a run that applied deletes,
    only the headers committed since need checking. Otherwise all stored ids are compared.
    """
    candidates = current.read()
    last_cutoff = current.time_note("removed_through")
    if (
        last_cutoff
        and fact.id_column == "order_id"
        and not isinstance(models.sources, FullExtractSources)
    ):
        headers = models.sources["raw_order_header"]
        candidates = headers.where(in_time_range("_committed_at", last_cutoff, None))
        candidate_headers = IdFilter(candidates, "order_id").apply(headers)
        models = models.reading(
            models.sources.using(raw_order_header=candidate_headers)
        )
    return candidates.join(
        fact.rows(models).select(fact.id_column), fact.id_column, "left_anti"
    )


def stage_full_refresh(
    models: Models, table: Table, fact: IncrementalFact, run_id: int
) -> TableVersion:
    """Stage a rebuild of the fact from all data visible to the run, ignoring the stored rows and watermark."""
    return table.stage(fact.rows(models), part=sale_month_partition(), run_id=run_id)


def load(
    models: Models,
    warehouse: Warehouse,
    fact: IncrementalFact,
    run_id: int,
    *,
    lookback: timedelta = LOOKBACK,
    full_refresh: bool = False,
) -> TableVersion:
    """Stage and publish one load of a fact. No other table is modified, even by a full refresh."""
    table = warehouse[fact.name]
    if full_refresh:
        return stage_full_refresh(models, table, fact, run_id).publish()
    return stage_incremental_load(models, table, fact, run_id, lookback).publish()


def load_in_runs(
    models: Models,
    warehouse: Warehouse,
    fact: IncrementalFact,
    run_times: Sequence[datetime | None] = defaults.LOAD_RUNS,
    lookback: timedelta = LOOKBACK,
) -> Table:
    """Load a fact once for each run time, numbering the runs from 1."""
    for run_id, run_time in enumerate(run_times, start=1):
        load(
            models.reading(models.sources.at(run_time)),
            warehouse,
            fact,
            run_id,
            lookback=lookback,
        )
    return warehouse[fact.name]
