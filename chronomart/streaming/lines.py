"""Streaming jobs for the order line feed."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.clock import hour_start
from chronomart.models import staging
from chronomart.operators.joins import IdFilter
from chronomart.plans.incremental import LOOKBACK
from chronomart.storage.warehouse import Warehouse
from chronomart.streaming.changelog import append_batch, stage_latest_changes

# Maps each load monitor metric to the SQL predicate for the changes it counts.
METRIC_CONDITIONS = {
    "changes": "true",
    "inserts": "_op = 'I'",
    "updates": "_op = 'U'",
    "deletes": "_op = 'D'",
    "negative_changes": "quantity < 0 OR unit_price_usd < 0",
    "stalled_changes": f"_committed_at > _loaded_at + INTERVAL {LOOKBACK.days} DAYS",
}


@dataclass
class CurrentLines:
    """Maintains the current order lines by upserting the latest change for each line."""

    warehouse: Warehouse
    name = "current_order_lines"
    feeds = ("raw_order_line",)

    def apply(self, batch: Mapping[str, DataFrame], batch_id: int) -> None:
        merge = stage_latest_changes(
            self.warehouse[self.name], batch["raw_order_line"], "order_line_id"
        )
        merge.version.publish(batch_id=batch_id)

    def read(self) -> DataFrame:
        return staging.order_lines(self.warehouse[self.name].read().where("_op <> 'D'"))


@dataclass
class LoadMonitor:
    """Maintains hourly counts of deliveries, invalid values and loads delayed beyond the lookback window.

    A changelog records every change seen, so duplicate deliveries are detected however late they arrive.
    """

    warehouse: Warehouse
    name = "line_load_monitor"
    feeds = ("raw_order_line",)

    def apply(self, batch: Mapping[str, DataFrame], batch_id: int) -> None:
        table = self.warehouse[self.name]
        if table.has_batch(batch_id):
            return
        logged_df = self._enter_in_ledger(batch["raw_order_line"], batch_id)
        counts_df = logged_df.selectExpr(
            "window_start",
            "deliveries",
            *(f"if(is_new AND {name}, 1L, 0L) AS {name}" for name in METRIC_CONDITIONS),
        )
        if current := table.current():
            counts_df = counts_df.unionByName(current.read())
        sum_exprs = (
            F.sum(name).alias(name) for name in ("deliveries", *METRIC_CONDITIONS)
        )
        table.replace(
            counts_df.groupBy("window_start").agg(*sum_exprs), batch_id=batch_id
        )

    def read(self) -> DataFrame:
        return self.warehouse[self.name].read()

    def _enter_in_ledger(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        changelog = self.warehouse[f"logs/{self.name}"]
        dedup_keys = ["order_line_id", "_seq"]
        flags = (
            F.expr(f"({condition}) IS TRUE AS {name}")
            for name, condition in METRIC_CONDITIONS.items()
        )
        changes_df = batch_df.groupBy(
            *dedup_keys, hour_start("_committed_at").alias("window_start"), *flags
        ).agg(
            F.count("*").alias("deliveries"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        if (current := changelog.current()) is None:
            return append_batch(
                changelog, changes_df.withColumn("is_new", F.lit(True)), batch_id
            )
        seen_df = IdFilter(batch_df, "order_line_id").apply(
            current.read().where(f"is_new AND batch_id < {batch_id}")
        )
        joined_df = changes_df.join(
            seen_df.selectExpr(*dedup_keys, "false AS is_new"), dedup_keys, "left"
        )
        return append_batch(changelog, joined_df.fillna({"is_new": True}), batch_id)
