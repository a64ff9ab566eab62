"""Jobs that gate publishing on data quality checks, preferring stale data to incorrect data."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from chronomart import defaults
from chronomart.models import staging
from chronomart.models.catalog import Models
from chronomart.operators.joins import IdFilter
from chronomart.plans import incremental
from chronomart.plans.build import AGGREGATE_TABLE, SNAPSHOTS, WarehouseRun
from chronomart.quality import suites
from chronomart.quality.checks import run_checks
from chronomart.quality.findings import invalid_lines
from chronomart.session import map_concurrently, create_literal_df
from chronomart.sources.feeds import Sources
from chronomart.storage.warehouse import Warehouse

GATE_CHECKS = (*suites.STAGING_CHECKS, *suites.DIMENSION_CHECKS, *suites.FACT_CHECKS)

_FACT_INPUTS = (
    "stg_order_headers",
    "stg_order_lines",
    "stg_locations",
    "stg_menu_items",
)

# Gated build steps in execution order. Each maps a table to the dependencies that must be published first.
GATE_STEPS: tuple[dict[str, tuple[str, ...]], ...] = (
    {
        "stg_order_lines": (),
        "stg_order_headers": (),
        "stg_customers": (),
        "stg_trucks": (),
        "stg_locations": (),
        "stg_menu_items": (),
        "dim_customer": (),
        "dim_customer_history": (),
        "dim_date": (),
    },
    {
        "fct_order_lines": _FACT_INPUTS,
        "fct_orders": _FACT_INPUTS,
        "dim_location": ("stg_locations",),
        "dim_truck": ("stg_locations",),
        "dim_truck_history": ("stg_locations",),
        "dim_menu_item": ("stg_menu_items",),
    },
    {AGGREGATE_TABLE: ("fct_orders", "fct_order_lines", "dim_truck", "dim_date")},
)


class Outcome(NamedTuple):
    """A table's status in a gated build, with the number of checks that reported errors or warnings."""

    status: str
    error_checks: int | None = None
    warn_checks: int | None = None

    @classmethod
    def of(cls, errors: int, warnings: int) -> "Outcome":
        """Create the outcome of a built and checked table from its error and warning counts."""
        return cls(
            "failed" if errors else "warned" if warnings else "passed", errors, warnings
        )

    @property
    def published(self) -> bool:
        """Whether this build's version of the table is published."""
        return self.status in ("passed", "warned")


def gated_build(
    sources: Sources,
    warehouse: Warehouse,
    run_id: int,
    *,
    as_of: datetime = defaults.AS_OF,
    full_refresh: bool = False,
    lookback: timedelta = incremental.LOOKBACK,
) -> DataFrame:
    """Build each table using write-audit-publish, and return the stored outcome per table.

    A table with a check error keeps its previous version, and its downstream tables are skipped.
    Rerunning with the same run id retries only the failed and skipped tables. Facts are merged
    incrementally unless this is a full refresh, and checks run against the merged table.
    """
    run = WarehouseRun(
        Models(sources, as_of), warehouse, run_id, full_refresh, lookback
    )
    run.refresh(*SNAPSHOTS)
    outcomes: dict[str, Outcome] = {}
    for step in GATE_STEPS:
        ready_tables = []
        for name, dependencies in step.items():
            if (version := run.finished(name)) and version.notes.get(
                "checked_in_run"
            ) == run_id:
                outcomes[name] = Outcome.of(0, version.notes["warn_checks"])
                run.build_on([name], [version])
            elif all(outcomes[dependency].published for dependency in dependencies):
                ready_tables.append(name)
            else:
                outcomes[name] = Outcome("skipped")
        if ready_tables:
            outcomes |= _build_and_check(run, ready_tables)
    report_df = create_literal_df(
        sources.spark,
        [(name, *outcome, outcome.published) for name, outcome in outcomes.items()],
        "table_name STRING, status STRING, error_checks INT, warn_checks INT, published BOOLEAN",
    )
    return warehouse.record("gated_build", run_id, report_df)


def _build_and_check(run: WarehouseRun, names: list[str]) -> dict[str, Outcome]:
    staged_versions = map_concurrently(run.warehouse.spark, run.stage, names)
    run.build_on(names, staged_versions)
    checks = [check for check in GATE_CHECKS if check.table in names]
    results = run_checks(checks, run.models).collect()
    outcomes = {}
    for name, version in zip(names, staged_versions):
        statuses = [result.status for result in results if result.table_name == name]
        outcomes[name] = outcome = Outcome.of(
            statuses.count("error"), statuses.count("warn")
        )
        if outcome.published:
            version.publish(checked_in_run=run.run_id, warn_checks=outcome.warn_checks)
    return outcomes


def publish_lines_if_clean(models: Models, warehouse: Warehouse, run_id: int) -> int:
    """Rebuild and publish the order line fact table if all lines are valid.

    Writes any invalid lines to the audit table `invalid_lines` and returns their count.
    """
    invalid_count = warehouse.record(
        "invalid_lines", run_id, _find_invalid_current_lines(models)
    ).count()
    if not invalid_count:
        incremental.load(
            models, warehouse, incremental.LINES, run_id, full_refresh=True
        )
    return invalid_count


def _find_invalid_current_lines(models: Models) -> DataFrame:
    """Find invalid current lines. Changes are validated on scan, so only ids with a failure are deduplicated."""
    menu_df = models.stg_menu_items
    profile = models.line_profile
    if not models.stored.keys() & {"raw_order_line", "stg_order_lines"}:
        changes = models.sources["raw_order_line"]
        candidate_ids = IdFilter(
            invalid_lines(staging.order_lines(changes), menu_df, profile),
            "order_line_id",
        )
        models = models.reading(
            models.sources.using(raw_order_line=candidate_ids.apply(changes))
        )
    return invalid_lines(models.stg_order_lines, menu_df, profile)


def quarantine_and_retry(
    models: Models, warehouse: Warehouse, run_id: int
) -> DataFrame:
    """Quarantine the lines that blocked a run, then validate the rest and publish the order line fact table.

    Returns the run's rows from the audit table `quarantined_lines`. A run that was not blocked has
    no such rows and is not rebuilt.
    """
    invalid_df = warehouse.recorded("invalid_lines", run_id)
    if invalid_df is None:
        raise LookupError(f"run {run_id} has not validated its lines yet")
    if (existing_df := warehouse.recorded("quarantined_lines", run_id)) is not None:
        invalid_df = existing_df.unionByName(
            invalid_df.join(existing_df, "order_line_id", "left_anti")
        )
    quarantined_df = warehouse.record("quarantined_lines", run_id, invalid_df)
    if warehouse["fct_order_lines"].note("run_id") != run_id:
        remaining_df = IdFilter(quarantined_df, "order_line_id").exclude(
            models.stg_order_lines
        )
        publish_lines_if_clean(
            models.using(stg_order_lines=remaining_df), warehouse, run_id
        )
    return quarantined_df
