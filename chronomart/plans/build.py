"""Warehouse run orchestration: snapshots first, then dimensions and facts, then the aggregate."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart import defaults
from chronomart.models.catalog import Models
from chronomart.models.facts import sale_month_partition
from chronomart.models.snapshots import WAREHOUSE_SNAPSHOTS
from chronomart.plans import incremental
from chronomart.plans.ingestion import load_month_partition
from chronomart.plans.snapshots import advance_from_extract, advance_from_feed
from chronomart.quality.checks import failing_rows, run_checks_eagerly
from chronomart.quality.suites import SUITES
from chronomart.session import map_concurrently, union_all
from chronomart.sources import schemas
from chronomart.sources.feeds import Sources, FullExtractSources
from chronomart.storage.merge import validate_unique_key, compact_table
from chronomart.storage.table import TableVersion
from chronomart.storage.warehouse import Warehouse

SNAPSHOTS = tuple(WAREHOUSE_SNAPSHOTS)
DIMENSIONS = (
    "dim_customer",
    "dim_customer_history",
    "dim_truck",
    "dim_truck_history",
    "dim_location",
    "dim_menu_item",
    "dim_date",
)
FACTS = {fact.name: fact for fact in (incremental.LINES, incremental.ORDERS)}
# Late-arriving rows can affect any day, so the aggregate is always rebuilt from the stored facts.
AGGREGATE_TABLE = "agg_daily_truck_performance"

LAYERS = {
    "RAW": tuple(schemas.FEEDS),
    "SEED": tuple(schemas.LOOKUPS),
    "SNAPSHOT": SNAPSHOTS,
    "MART": (*DIMENSIONS, *FACTS, AGGREGATE_TABLE),
}
INPUT_TABLES = (*LAYERS["RAW"], *LAYERS["SEED"])


@dataclass
class WarehouseRun:
    """A resumable warehouse run, identified by its run id.

    Every table is published with the run id, so progress is tracked in the table metadata.
    Rerunning with the same id skips the published tables and builds the rest.
    """

    models: Models
    warehouse: Warehouse
    run_id: int
    full_refresh: bool = False
    lookback: timedelta = incremental.LOOKBACK

    def stage(self, name: str) -> TableVersion:
        """Write a table's next version from the tables refreshed so far, without publishing it."""
        table = self.warehouse[name]
        if name not in FACTS:
            return table.stage(self.models[name], run_id=self.run_id)
        if self.full_refresh:
            return incremental.stage_full_refresh(
                self.models, table, FACTS[name], self.run_id
            )
        return incremental.stage_incremental_load(
            self.models, table, FACTS[name], self.run_id, self.lookback
        )

    def finished(self, name: str) -> TableVersion | None:
        """Return the table's current version if this run published it, otherwise None."""
        current = self.warehouse[name].current()
        return (
            current if current and current.notes.get("run_id") == self.run_id else None
        )

    def refresh(self, *names: str) -> None:
        """Refresh independent tables concurrently. Downstream steps read the stored versions."""
        self.build_on(
            names, map_concurrently(self.warehouse.spark, self._refresh, names)
        )

    def build_on(self, names: Sequence[str], versions: Sequence[TableVersion]) -> None:
        """Override the named models with these table versions for downstream steps."""
        self.models = self.models.using(
            **{n: v.read() for n, v in zip(names, versions, strict=True)}
        )

    def _refresh(self, name: str) -> TableVersion:
        if name not in SNAPSHOTS:
            return self.finished(name) or self.stage(name).publish()
        feed, snapshot = WAREHOUSE_SNAPSHOTS[name]
        sources = self.models.sources
        metadata = {"run_id": self.run_id}
        if not isinstance(sources, FullExtractSources):
            return advance_from_feed(
                self.warehouse[name],
                sources[feed],
                snapshot,
                sources.run_time,
                **metadata,
            )
        if sources.run_time is None:
            raise ValueError(
                "whole tables need a run time, which dates the deletions found in them"
            )
        extract_df = sources.current(feed)
        return advance_from_extract(
            self.warehouse, name, extract_df, snapshot, sources.run_time, **metadata
        )


def require_unique_ids(sources: Sources) -> None:
    """Raise InvalidBatchError if a full extract contains duplicate ids, which would double-count sales."""
    if isinstance(sources, FullExtractSources):
        keys = {name: [schemas.id_column(name)] for name in schemas.RECORDS}
        map_concurrently(
            sources.spark,
            lambda name: validate_unique_key(sources.current(name), keys[name]),
            keys,
        )


def run_warehouse(
    sources: Sources,
    warehouse: Warehouse,
    run_id: int,
    *,
    as_of: datetime | None = None,
    full_refresh: bool = False,
    lookback: timedelta = incremental.LOOKBACK,
) -> None:
    """Run the recurring load at the run time of `sources`. A full refresh preserves snapshot history."""
    require_unique_ids(sources)
    models = Models(sources, as_of or sources.run_time or defaults.AS_OF)
    run = WarehouseRun(models, warehouse, run_id, full_refresh, lookback)
    run.refresh(*SNAPSHOTS)
    run.refresh(*FACTS, *DIMENSIONS)
    run.refresh(AGGREGATE_TABLE)


def build_warehouse(
    sources: Sources,
    warehouse: Warehouse,
    run_id: int = 1,
    *,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Build every layer in full, then run all data quality checks and return their stored results.

    Failed checks do not block publishing; use `gated_build` or `audited_run` for that.
    """
    require_unique_ids(sources)
    run = WarehouseRun(Models(sources, as_of), warehouse, run_id, full_refresh=True)
    inputs_to_store = () if isinstance(sources, FullExtractSources) else INPUT_TABLES
    run.refresh(*inputs_to_store, *SNAPSHOTS)
    run.models = run.models.computing_once("customer_versions")
    run.refresh(*FACTS, *DIMENSIONS)
    run.refresh(AGGREGATE_TABLE)
    return check_warehouse(run.models, warehouse, run_id)


def check_warehouse(
    models: Models,
    warehouse: Warehouse,
    run_id: int,
    suites: Sequence[str] = tuple(SUITES),
) -> DataFrame:
    """Run check suites concurrently and write their results to the audit table `check_results`.

    Checks that specify their own audit table also write their failing rows to it.
    """

    def run_suite(name: str) -> DataFrame:
        for check in SUITES[name]:
            if check.audit_table:
                warehouse.record(check.audit_table, run_id, failing_rows(check, models))
        return run_checks_eagerly(SUITES[name], models).withColumn("suite", F.lit(name))

    results = map_concurrently(warehouse.spark, run_suite, suites)
    return warehouse.record("check_results", run_id, union_all(results))


def read_stored_sources(warehouse: Warehouse, run_time: datetime) -> FullExtractSources:
    """Return the warehouse's current raw and lookup tables as the sources for a run."""
    versions = {name: warehouse[name].current() for name in INPUT_TABLES}
    tables = {name: version.read() for name, version in versions.items() if version}
    return FullExtractSources(warehouse.spark, run_time=run_time, overrides=tables)


def read_stored_models(
    sources: Sources,
    warehouse: Warehouse,
    as_of: datetime = defaults.AS_OF,
    names: Sequence[str] = (*SNAPSHOTS, *LAYERS["MART"]),
) -> Models:
    """Return a model catalog that reads each named table from the warehouse if it has been published."""
    versions = {name: warehouse[name].current() for name in names}
    return Models(
        sources,
        as_of,
        {name: version.read() for name, version in versions.items() if version},
    )


def compact_warehouse(warehouse: Warehouse) -> None:
    """Compact recently merged fact and raw rows into their monthly partitions for faster reads."""
    partitioning = dict.fromkeys(FACTS, sale_month_partition()) | dict.fromkeys(
        LAYERS["RAW"], load_month_partition()
    )
    map_concurrently(
        warehouse.spark,
        lambda name: compact_table(warehouse[name], partitioning[name]),
        partitioning,
    )
