"""Streaming jobs that join the order header and line feeds, regardless of arrival order."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.money import to_money, sum_or_zero
from chronomart.models import orders, staging
from chronomart.models.facts import sale_month_partition
from chronomart.operators.joins import IdFilter, repartition_unless_skewed
from chronomart.session import map_concurrently, union_all
from chronomart.sources import schemas
from chronomart.storage.merge import StagedMerge, stage_merge
from chronomart.storage.scratch import materialize
from chronomart.storage.warehouse import Warehouse
from chronomart.streaming.changelog import stage_latest_changes

# No total depends on these columns, so they are pruned before shuffling and storing state.
UNUSED_COLUMNS = {
    "raw_order_header": (
        "location_id",
        "order_channel",
        "order_currency",
        "_committed_at",
    ),
    "raw_order_line": ("menu_item_id", "line_number", "_committed_at"),
}


def _get_active_rows(changes_df: DataFrame, feed: str) -> DataFrame:
    """Filter out tombstones and restore pruned columns as nulls to match the staging input schema."""
    return changes_df.where("_op <> 'D'").withColumns(
        dict.fromkeys(UNUSED_COLUMNS[feed], F.lit(None))
    )


def compute_order_totals(
    header_changes_df: DataFrame, line_changes_df: DataFrame
) -> DataFrame:
    """Compute the order fact measures that depend only on the latest change per header and line.

    An order's lines are spread across tasks, so they are pre-aggregated before the shuffle only if `order_id` is skewed.
    """
    active_lines_df = repartition_unless_skewed(
        _get_active_rows(line_changes_df, "raw_order_line"), "order_id"
    )
    line_totals_df = (
        staging.order_lines(active_lines_df)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.expr("sum(CAST(quantity AS BIGINT))").alias("units"),
            F.sum("line_gross_revenue").alias("revenue"),
            F.max("loaded_at").alias("lines_loaded_at"),
        )
    )
    return (
        orders.filter_sold_orders(
            staging.clean_order_headers(
                _get_active_rows(header_changes_df, "raw_order_header")
            )
        )
        .join(line_totals_df.hint("merge"), "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "truck_id",
            "order_ts",
            "order_date",
            "order_status",
            F.zeroifnull("lines").alias("line_count"),
            F.zeroifnull("units").alias("total_units"),
            to_money("zeroifnull(revenue)").alias("gross_revenue"),
            "discount_amount",
            to_money("zeroifnull(revenue) - discount_amount").alias("net_revenue"),
            F.greatest("loaded_at", "lines_loaded_at").alias("effective_loaded_at"),
        )
    )


@dataclass
class OrderTotals:
    """Maintains one row per sold order. Cancelled and deleted orders are removed.

    State holds the latest change per header and line, so it grows with the number of keys rather than
    events. It is published last, so a batch that fails before its totals are published finds the same
    orders to rebuild when retried.
    """

    warehouse: Warehouse
    name: str = "order_totals"
    feeds = schemas.ORDER_FEEDS

    def apply(
        self,
        batch: Mapping[str, DataFrame],
        batch_id: int,
        before_publish: Callable[[StagedMerge], None] | None = None,
    ) -> None:
        """Process a micro-batch. `before_publish` receives the staged merge before anything is published."""

        def stage_state(feed: str) -> StagedMerge:
            state_table = self.warehouse[f"state/{self.name}/{feed}"]
            return stage_latest_changes(
                state_table,
                batch[feed].drop(*UNUSED_COLUMNS[feed]),
                schemas.id_column(feed),
            )

        header_merge, line_merge = map_concurrently(
            self.warehouse.spark, stage_state, self.feeds
        )
        if not self.warehouse[self.name].has_batch(batch_id):
            totals_merge = self._stage_totals(header_merge, line_merge)
            if before_publish:
                before_publish(totals_merge)
            totals_merge.version.publish(batch_id=batch_id)
        header_merge.version.publish()
        line_merge.version.publish()

    def _stage_totals(
        self, header_merge: StagedMerge, line_merge: StagedMerge
    ) -> StagedMerge:
        """Stage recomputed totals for orders with a changed header or an added, updated or removed line."""
        table = self.warehouse[self.name]
        affected_ids_df = None
        if table.current() is None:
            totals_df = compute_order_totals(
                header_merge.version.read(), line_merge.version.read()
            )
        else:
            order_id_dfs = (
                df.select("order_id")
                for df in (header_merge.added, line_merge.added, line_merge.removed)
            )
            affected_ids_df = materialize(union_all(order_id_dfs).dropna())
            row_filter = IdFilter(affected_ids_df, "order_id").apply
            totals_df = compute_order_totals(
                header_merge.version.read_narrowed(row_filter),
                line_merge.version.read_narrowed(row_filter),
            )
        return stage_merge(
            table,
            totals_df,
            "order_id",
            sale_month_partition(),
            delete=affected_ids_df,
            verify_keys=False,
        )

    def read(self) -> DataFrame:
        return self.warehouse[self.name].read()


@dataclass
class DailyCityRevenue:
    """Maintains sales by day and customer city at the time of sale, including updates to closed days.

    Each batch retracts its orders' previous contributions and adds their new ones, so
    `customer_versions` must not change for the lifetime of the job.
    """

    warehouse: Warehouse
    customer_versions: DataFrame
    name = "daily_city_revenue"
    feeds = schemas.ORDER_FEEDS

    def apply(self, batch: Mapping[str, DataFrame], batch_id: int) -> None:
        summary_table = self.warehouse[self.name]

        # Publish the summary first: the values to retract are lost once the orders are published.
        def publish_summary(merge: StagedMerge) -> None:
            if not summary_table.has_batch(batch_id):
                summary_table.replace(self._updated_summary(merge), batch_id=batch_id)

        OrderTotals(self.warehouse, f"{self.name}_orders").apply(
            batch, batch_id, publish_summary
        )

    def read(self) -> DataFrame:
        return self.warehouse[self.name].read()

    def _updated_summary(self, merge: StagedMerge) -> DataFrame:
        signed_df = merge.added.withColumn("sign", F.lit(1)).unionByName(
            merge.removed.withColumn("sign", F.lit(-1))
        )
        sales_df = orders.with_customer_at_order(
            signed_df.where("line_count > 0"),
            self.customer_versions,
            profile=merge.added,
        )
        contributions_df = sales_df.selectExpr(
            "order_date",
            "customer_city_at_order",
            "sign AS order_count",
            "sign * line_count AS line_count",
            "if(sign > 0, gross_revenue, -gross_revenue) AS revenue",
        )
        if current := self.warehouse[self.name].current():
            contributions_df = contributions_df.unionByName(current.read())
        return (
            contributions_df.groupBy("order_date", "customer_city_at_order")
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("line_count").alias("line_count"),
                sum_or_zero("revenue").alias("revenue"),
            )
            .where("line_count > 0")
        )
