"""Fact restatement: rebuild changed orders so both facts match a full refresh from the stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.models.facts import sale_month_partition
from chronomart.operators.joins import IdFilter
from chronomart.plans.build import FACTS, WarehouseRun
from chronomart.plans.incremental import LINES, ORDERS
from chronomart.plans.snapshots import LATEST_PARTITION
from chronomart.session import map_concurrently, union_all
from chronomart.sources import schemas
from chronomart.storage.merge import stage_merge
from chronomart.storage.scratch import materialize
from chronomart.storage.table import TableVersion
from chronomart.storage.warehouse import Warehouse

FACT_INPUTS = (
    *schemas.ORDER_FEEDS,
    "raw_menu_item",
    "order_channel_map",
    "snapshot_customers",
)
# The raw table with the same grain as each fact.
GRAIN_SOURCES = {ORDERS.name: "raw_order_header", LINES.name: "raw_order_line"}
# Above this fraction of orders, a full refresh costs little more and leaves no superseded rows to scan.
MAX_REBUILD_FRACTION = 0.5

InputVersions = Mapping[str, TableVersion]


def get_fact_input_versions(warehouse: Warehouse) -> InputVersions:
    """Return the published versions of the facts' input tables."""
    return {
        name: version for name in FACT_INPUTS if (version := warehouse[name].current())
    }


def restate_facts(
    run: WarehouseRun, before: InputVersions, candidate_ids: Mapping[str, DataFrame]
) -> None:
    """Publish both facts as the full refresh `run` would, after raw rows and snapshots have changed.

    `candidate_ids` must include every header and line id that changed since `before`. Each fact records its
    input versions as lineage, and is fully rebuilt unless it was built from `before` and not modified since.
    """
    warehouse = run.warehouse
    after = get_fact_input_versions(run.warehouse)
    pending_facts = [name for name in FACTS if not run.finished(name)]
    order_ids = None
    if pending_facts and all(
        _is_built_from(warehouse[name].current(), before) for name in pending_facts
    ):
        order_ids = _find_changed_orders(before, after, candidate_ids)
        if (
            order_ids.count()
            > MAX_REBUILD_FRACTION * after["raw_order_header"].read().count()
        ):
            order_ids = None

    def publish_fact(name: str) -> None:
        version = (
            run.stage(name)
            if order_ids is None
            else _stage_partial_rebuild(run, name, order_ids, before)
        )
        version.publish(built_from=_build_lineage(version, after))

    map_concurrently(warehouse.spark, publish_fact, pending_facts)


def _build_lineage(fact: TableVersion, inputs: InputVersions) -> dict[str, int]:
    """Return the input version numbers, plus the fact's own because other jobs' merges carry metadata forward."""
    return {name: version.number for name, version in {**inputs, "fact": fact}.items()}


def _is_built_from(fact: TableVersion | None, inputs: InputVersions) -> bool:
    return fact is not None and fact.notes.get("built_from") == _build_lineage(
        fact, inputs
    )


def _find_changed_orders(
    before: InputVersions, after: InputVersions, candidate_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ids of orders whose header, items or customer history changed, or that gained or lost a line."""
    sides = (before, after)
    line_filter = IdFilter(candidate_ids["raw_order_line"], "order_line_id")
    changed_items = _symmetric_difference(
        *(side["raw_menu_item"].read().drop("_loaded_at") for side in sides)
    )
    # A run changes a customer's history only by closing the latest version or opening a new one.
    latest = (side["snapshot_customers"].read([LATEST_PARTITION]) for side in sides)
    changed_customers = _symmetric_difference(
        *(df.select("customer_id", "valid_from", "valid_to") for df in latest)
    )
    affected_dfs = (
        candidate_ids["raw_order_header"],
        *(side["raw_order_line"].read_narrowed(line_filter.apply) for side in sides),
        after["raw_order_line"].read_narrowed(
            IdFilter(changed_items, "menu_item_id").apply
        ),
        after["raw_order_header"].read_narrowed(
            IdFilter(changed_customers, "customer_id").apply
        ),
    )
    return materialize(
        union_all(df.select("order_id") for df in affected_dfs).dropna().distinct()
    )


def _symmetric_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows present in exactly one input. Assumes neither input contains duplicates."""
    return (
        old.unionByName(new)
        .groupBy(*old.columns)
        .agg(F.count("*").alias("_sides"))
        .where("_sides = 1")
    )


def _stage_partial_rebuild(
    run: WarehouseRun, name: str, order_ids: DataFrame, before: InputVersions
) -> TableVersion:
    """Stage a merge that replaces all fact rows of the given orders with rebuilt rows."""
    fact = FACTS[name]
    filter_orders = IdFilter(order_ids, "order_id").apply
    models = run.models.using(
        **{feed: filter_orders(run.models[feed]) for feed in schemas.ORDER_FEEDS}
    )
    return stage_merge(
        run.warehouse[name],
        fact.rows(models),
        fact.id_column,
        sale_month_partition(),
        delete=before[GRAIN_SOURCES[name]].read_narrowed(filter_orders),
        run_id=run.run_id,
    ).version
