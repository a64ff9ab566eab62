"""Point-in-time access to the inputs of a pipeline run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.clock import next_daily_run, in_time_range
from chronomart.operators.changes import current_rows, current_rows_by_bitmap
from chronomart.operators.joins import IdFilter
from chronomart.session import set_session_defaults
from chronomart.sources import schemas

# Spark sizes partitions by compressed bytes. IDs, timestamps and amounts expand more than tenfold when
# sorted or grouped, so tasks would spill at the default partition sizes.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


@dataclass(frozen=True)
class Sources:
    """Reader for inputs stored as `<folder>/<name>.parquet`, each a file or a directory.

    With a `run_time`, feeds are filtered to rows that had arrived by then. Pass inputs stored
    elsewhere, such as catalog tables, as `overrides`. Each input's file listing is cached, so all
    steps of a run read the same files; create a new instance to pick up newer ones.
    """

    spark: SparkSession
    folder: str | None = None
    run_time: datetime | None = None
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )
    _narrowed: dict[tuple, dict[str, DataFrame]] = field(
        default_factory=dict, repr=False, compare=False
    )
    _narrowing: Lock = field(default_factory=Lock, repr=False, compare=False)

    def __post_init__(self) -> None:
        set_session_defaults(self.spark, PARTITION_SIZE_SETTINGS)

    def _open(self, name: str) -> DataFrame:
        if name in self.overrides or self.folder is None:
            return self.overrides[name]
        if name not in self._opened:
            reader = self.spark.read.schema(schemas.get_ddl(name))
            self._opened.setdefault(
                name, reader.parquet(f"{self.folder}/{name}.parquet")
            )
        return self._opened[name]

    def __getitem__(self, name: str) -> DataFrame:
        df = self._open(name)
        if name in schemas.FEEDS and self.run_time is not None:
            return df.where(
                in_time_range(schemas.arrival_column(name), None, self.run_time)
            )
        return df

    def at(self, run_time: datetime | None) -> Sources:
        """Return a copy that reads the same inputs as of `run_time`."""
        return replace(self, run_time=run_time)

    def using(self, **inputs: DataFrame) -> Sources:
        """Return a copy with the given inputs overridden."""
        return replace(self, overrides={**self.overrides, **inputs})

    def current(self, feed: str) -> DataFrame:
        """Return the current state of a feed's source. Overrides may be expensive, so are scanned once."""
        if feed in schemas.ORDER_FEEDS and feed not in self.overrides:
            return current_rows_by_bitmap(self[feed], schemas.id_column(feed))
        return current_rows(self[feed], schemas.id_column(feed))

    def for_orders(self, order_ids_df: DataFrame) -> Sources:
        """Filter the order feeds to the rows needed to rebuild the given orders, before any shuffle.

        Other orders may pass the filter, and every order whose header passes is complete. A line keeps
        all its changes if any references a requested order, as a later change may reassign or delete it.
        """
        order_filter = IdFilter(order_ids_df, "order_id")
        lines_df = self["raw_order_line"]
        return self.using(
            raw_order_header=order_filter.apply(self["raw_order_header"]),
            raw_order_line=IdFilter(
                order_filter.apply(lines_df), "order_line_id"
            ).apply(lines_df),
        )

    def for_orders_loaded_after(self, watermark: datetime) -> Sources:
        """Apply `for_orders` to the orders with a header or line loaded after `watermark`.

        Fact tables in a run usually need the same orders, so the result is cached for stored feeds.
        """
        if self.overrides.keys() & {*schemas.ORDER_FEEDS}:
            return self._search_orders_loaded_after(watermark)
        cache_key = (watermark, self.run_time)
        with self._narrowing:
            if cache_key not in self._narrowed:
                filtered_sources = self._search_orders_loaded_after(watermark)
                self._narrowed[cache_key] = {
                    feed: filtered_sources.overrides[feed]
                    for feed in schemas.ORDER_FEEDS
                }
        return self.using(**self._narrowed[cache_key])

    def _search_orders_loaded_after(self, watermark: datetime) -> Sources:
        after_watermark = in_time_range("_loaded_at", watermark, None)
        headers_df, lines_df = (
            self[feed].where(after_watermark).select("order_id")
            for feed in schemas.ORDER_FEEDS
        )
        return self.for_orders(headers_df.union(lines_df))


class FullExtractSources(Sources):
    """Sources that are overwritten in place and expose only their current state, with no change feed.

    Every row is treated as an insert, so duplicate IDs reach the quality checks without being
    deduplicated. `run_time` is the extraction time. History is derived by diffing against the stored
    snapshots, so intermediate changes between runs are not captured.
    """

    def __getitem__(self, name: str) -> DataFrame:
        df = self._open(name)
        if name not in schemas.FEEDS:
            return df
        row_hash = F.xxhash64(*schemas.RECORDS[name])
        return df.withColumns(
            {"_op": F.lit("I"), "_seq": row_hash, "_committed_at": F.col("_loaded_at")}
        )

    def current(self, feed: str) -> DataFrame:
        return self[feed].select(*schemas.RECORDS[feed])


def get_final_daily_run(changes: DataFrame) -> datetime | None:
    """Return the earliest daily run time that covers all of a feed's changes, or None if it is empty."""
    last_load_df = changes.agg(F.max("_loaded_at").alias("_loaded_at"))
    return last_load_df.select(next_daily_run("_loaded_at")).first()[0]
