"""Streaming customer history, including the intraday changes that a daily snapshot misses."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chronomart.functions.keys import month_key
from chronomart.operators.history import build_continuous_versions
from chronomart.operators.joins import IdFilter
from chronomart.storage.merge import stage_merge
from chronomart.storage.scratch import materialize
from chronomart.storage.warehouse import Warehouse
from chronomart.streaming.changelog import append_new_changes

TRACKED_COLUMNS = ("city", "postal_code", "loyalty_tier", "email", "marketing_opt_in")


@dataclass
class CustomerHistory:
    """Maintains an SCD Type 2 table with one row per customer version.

    A late change can split a version or make the next one redundant, so every distinct change is logged
    and history is rebuilt for customers with new changes. Only versions that differ are merged. The table
    is partitioned by `valid_to` month, so old partitions are rarely rewritten.
    """

    warehouse: Warehouse
    name = "customer_history"
    feeds = ("raw_customer",)

    def apply(self, batch: Mapping[str, DataFrame], batch_id: int) -> None:
        table = self.warehouse[self.name]
        changelog = self.warehouse[f"logs/{self.name}/raw_customer"]
        id_filter = IdFilter(
            append_new_changes(
                changelog, batch["raw_customer"], "customer_id", batch_id
            ),
            "customer_id",
        )
        upserts_df = build_continuous_versions(
            id_filter.apply(changelog.read()), "customer_id", TRACKED_COLUMNS
        )
        deletes_df = None
        if current := table.current():
            stored_df = materialize(current.read_narrowed(id_filter.apply))
            rebuilt_df = materialize(upserts_df)
            upserts_df = rebuilt_df.subtract(stored_df)
            deletes_df = stored_df.subtract(rebuilt_df)
        merge_keys = ["customer_id", "valid_from"]
        merge = stage_merge(
            table,
            upserts_df,
            merge_keys,
            month_key("valid_to"),
            delete=deletes_df,
            verify_keys=False,
        )
        merge.version.publish(batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.warehouse[self.name].read()
