"""Catalog of warehouse models and their dependencies, accessible by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chronomart import defaults
from chronomart.functions.clock import in_time_range
from chronomart.functions.keys import date_key
from chronomart.models import dimensions, facts, orders, snapshots, staging
from chronomart.operators.history import build_snapshot_versions
from chronomart.operators.joins import IdFilter, hot_keys
from chronomart.operators.sizing import can_broadcast
from chronomart.session import map_concurrently, union_all
from chronomart.sources import schemas
from chronomart.sources.feeds import Sources
from chronomart.storage.scratch import materialize


class Models:
    """Warehouse models as lazy DataFrames, accessed as `models.fct_orders` or `models["fct_orders"]`.

    A model is computed from the sources unless it is among the `stored` tables, in which case
    everything downstream reads that table. Indexing by a feed name returns its current source rows.
    """

    def __init__(
        self,
        sources: Sources,
        as_of: datetime = defaults.AS_OF,
        stored: Mapping[str, DataFrame] | None = None,
    ):
        self.sources = sources
        self.as_of = as_of
        self.stored = dict(stored or {})
        # An instance attribute takes precedence over the cached property of the same name.
        vars(self).update(self.stored)

    @classmethod
    def over(
        cls, spark: SparkSession, input_dir: str, as_of: datetime = defaults.AS_OF
    ) -> Models:
        """Create a catalog over all input rows in a directory."""
        return cls(Sources(spark, input_dir), as_of)

    def using(self, **tables: DataFrame) -> Models:
        """Return a catalog in which the given tables override the models of the same name."""
        return Models(self.sources, self.as_of, self.stored | tables)

    def computing_once(self, *names: str) -> Models:
        """Return a catalog with the named models materialized to scratch storage for repeated reads.

        Spark prunes columns separately for each consumer, so it can't reuse a shuffle between them.
        """
        names = [name for name in names if name not in self.stored]
        tables = map_concurrently(
            self.sources.spark, lambda name: materialize(self[name]), names
        )
        return self.using(**dict(zip(names, tables)))

    def reading(self, sources: Sources) -> Models:
        """Return a catalog that reads from `sources` and keeps the same stored tables."""
        return Models(sources, self.as_of, self.stored)

    def for_orders_loaded_after(self, watermark: datetime) -> Models:
        """Return a catalog filtered to a superset of the orders with a header or line loaded after `watermark`."""
        stg_names = ("stg_order_headers", "stg_order_lines")
        if not (
            self.stored.keys() >= {*stg_names}
            or self.stored.keys() >= {*schemas.ORDER_FEEDS}
        ):
            return self.reading(self.sources.for_orders_loaded_after(watermark))
        ids = (
            self[name]
            .where(in_time_range("loaded_at", watermark, None))
            .select("order_id")
            for name in stg_names
        )
        order_filter = IdFilter(union_all(ids), "order_id")
        return self.using(
            **{name: order_filter.apply(self[name]) for name in stg_names}
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.stored or name not in schemas.INPUTS:
            return getattr(self, name)
        return (
            self.sources.current(name) if name in schemas.FEEDS else self.sources[name]
        )

    @cached_property
    def order_profile(self) -> DataFrame:
        """The raw header feed, for cheap skew detection on customer, truck, location and date keys."""
        return self.sources["raw_order_header"].withColumn(
            "date_key", date_key("order_ts")
        )

    @cached_property
    def line_profile(self) -> DataFrame:
        """The raw line feed, for cheap skew detection on orders and items. Omits deletes, which are never joined."""
        return self.sources["raw_order_line"].where("_op <> 'D'")

    # Staging

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.clean_customers(self["raw_customer"])

    @cached_property
    def stg_trucks(self) -> DataFrame:
        return staging.clean_trucks(self["raw_truck"])

    @cached_property
    def stg_locations(self) -> DataFrame:
        return staging.clean_locations(self["raw_location"])

    @cached_property
    def stg_menu_items(self) -> DataFrame:
        return staging.clean_menu_items(self["raw_menu_item"])

    @cached_property
    def stg_order_headers(self) -> DataFrame:
        return staging.clean_order_headers(self["raw_order_header"])

    @cached_property
    def stg_order_lines(self) -> DataFrame:
        return staging.order_lines(self["raw_order_line"])

    # History

    def _replayed(self, name: str) -> DataFrame:
        feed, snapshot = snapshots.WAREHOUSE_SNAPSHOTS[name]
        versions = build_snapshot_versions(
            self.sources[feed], snapshot, self.sources.run_time
        )
        return versions.drop("is_latest_version")

    @cached_property
    def snapshot_customers(self) -> DataFrame:
        return self._replayed("snapshot_customers")

    @cached_property
    def snapshot_trucks(self) -> DataFrame:
        return self._replayed("snapshot_trucks")

    @cached_property
    def customer_versions(self) -> DataFrame:
        return dimensions.customer_versions(self.snapshot_customers)

    @cached_property
    def latest_customer_versions(self) -> DataFrame:
        """The latest version of each customer, for consumers that don't need tier benefits or region."""
        return self.customer_versions.where("is_latest_version")

    @cached_property
    def truck_versions(self) -> DataFrame:
        return dimensions.truck_versions(self.snapshot_trucks)

    # Orders and lines

    @cached_property
    def sold_orders(self) -> DataFrame:
        return orders.with_channel(
            orders.filter_sold_orders(self.stg_order_headers), self["order_channel_map"]
        )

    @cached_property
    def orders_cleaned(self) -> DataFrame:
        return orders.clean_orders(
            self.stg_order_headers,
            self["order_channel_map"],
            self.dim_location,
            self.order_profile,
        )

    @cached_property
    def order_lines_enriched(self) -> DataFrame:
        return orders.enrich_lines(
            self.stg_order_lines, self.stg_menu_items, self.line_profile
        )

    @cached_property
    def order_rollup(self) -> DataFrame:
        """Line totals per order, pre-aggregated before the shuffle only if `order_id` is skewed.

        An order's lines are spread across tasks, so shuffling them is cheaper than shuffling wider partial sums.
        """
        lines = self.order_lines_enriched
        if self._enriches_late() and not hot_keys(self.line_profile, "order_id"):
            lines = orders.enrich_lines(
                self.stg_order_lines.repartition("order_id"), self.stg_menu_items
            )
        return orders.aggregate_lines_by_order(lines)

    @cached_property
    def attributed_orders(self) -> DataFrame:
        """Sold orders that have lines, with their totals and customer attributes as of the order time."""
        headers = orders.with_customer_at_order(
            self.sold_orders, self.customer_versions, self.order_profile
        )
        return headers.join(self.order_rollup.hint("merge"), "order_id")

    def _attributed(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        headers = orders.with_customer_at_order(
            headers, self.customer_versions, self.order_profile
        )
        return self._with_orders(lines, headers)

    def _with_orders(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        return orders.join_lines_to_orders(lines, headers, self.line_profile)

    def _enriches_late(self) -> bool:
        """Return whether menu items can be joined to lines after a shuffle without causing another one."""
        return "order_lines_enriched" not in self.stored and can_broadcast(
            self.stg_menu_items
        )

    def _sales(
        self, join_func: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Join enriched lines to sold orders, deferring broadcast joins until after the shuffles."""
        if "sold_orders" in self.stored or not can_broadcast(self["order_channel_map"]):
            return join_func(self.order_lines_enriched, self.sold_orders)
        headers = orders.filter_sold_orders(self.stg_order_headers)
        if self._enriches_late():
            sales = orders.with_item(
                join_func(self.stg_order_lines, headers), self.stg_menu_items
            )
        else:
            sales = join_func(self.order_lines_enriched, headers)
        return orders.with_channel(sales, self["order_channel_map"])

    @cached_property
    def order_lines_attributed(self) -> DataFrame:
        return self._attributed(self.stg_order_lines, self.stg_order_headers).select(
            "order_line_id",
            "order_id",
            "customer_id",
            "order_ts",
            "line_gross_revenue",
            "customer_valid_from_at_order",
            *orders.AT_ORDER_COLUMNS,
            *orders.LOAD_TIME_COLUMNS,
        )

    # Dimensions

    @cached_property
    def dim_customer(self) -> DataFrame:
        tiers = self["loyalty_tier_benefit"]
        countries = self["country_region"]
        return dimensions.customer(self.customer_versions, tiers, countries)

    @cached_property
    def dim_customer_history(self) -> DataFrame:
        tiers = self["loyalty_tier_benefit"]
        return dimensions.build_customer_history(
            self.customer_versions, tiers, self.as_of
        )

    @cached_property
    def dim_truck(self) -> DataFrame:
        return dimensions.build_truck_dimension(self.truck_versions, self.stg_locations)

    @cached_property
    def dim_truck_history(self) -> DataFrame:
        return dimensions.build_truck_history(
            self.truck_versions, self.stg_locations, self.as_of
        )

    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.location(self.stg_locations, self["country_region"])

    @cached_property
    def dim_menu_item(self) -> DataFrame:
        return dimensions.build_menu_item_dimension(self.stg_menu_items)

    @cached_property
    def dim_date(self) -> DataFrame:
        start_date = defaults.FIRST_TRADING_DAY
        end_date = defaults.LAST_CALENDAR_DAY
        days = dimensions.date_spine(self.sources.spark, start_date, end_date)
        return dimensions.build_date_dimension(days, self.as_of.date())

    # Facts

    @cached_property
    def fct_orders(self) -> DataFrame:
        return facts.build_order_fact(self.sold_orders, self.order_rollup)

    @cached_property
    def fct_order_lines(self) -> DataFrame:
        return facts.build_line_fact(self._sales(self._attributed))

    @cached_property
    def sold_lines(self) -> DataFrame:
        """The line fact for consumers that don't need point-in-time columns, avoiding the customer history join."""
        if "fct_order_lines" in self.stored:
            return self.fct_order_lines
        return facts.build_line_fact(
            self._sales(self._with_orders), point_in_time=False
        )

    @cached_property
    def agg_daily_truck_performance(self) -> DataFrame:
        if self.stored.keys() & {"fct_orders", "fct_order_lines"}:
            profile = (
                self.fct_orders if "fct_orders" in self.stored else self.sold_lines
            )
            totals = facts.truck_days_from_facts(
                self.fct_orders, self.sold_lines, profile
            )
        else:
            totals = facts.truck_days_from_rollup(self.sold_orders, self.order_rollup)
        return facts.build_daily_truck_performance(
            totals, self.dim_truck, self.dim_date
        )
