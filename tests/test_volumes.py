"""Test how much data the warehouse jobs read, shuffle and write."""

import pytest
from pyspark.sql import functions as F

from chronomart.functions.keys import surrogate_key
from chronomart.models import facts, snapshots
from chronomart.models.catalog import Models
from chronomart.operators import history, joins
from chronomart.operators.changes import find_duplicate_inserts
from chronomart.operators.sizing import estimate_input_bytes
from chronomart.plans import build, gates, screening, status
from chronomart.sources import feeds
from chronomart.storage.merge import stage_merge
from chronomart.storage.scratch import materialize
from chronomart.streaming.orders import (
    DailyCityRevenue,
    OrderTotals,
    compute_order_totals,
)
from tests.support import Business, collect_multiset, march, get_physical_plan


@pytest.fixture
def business():
    """Twenty sales, with the last one loaded a week after the others."""
    business = Business()
    for order_id in range(1, 21):
        business.sale(order_id, march(1, 12), march(9 if order_id == 20 else 2))
    return business


def test_later_screening_passes_recheck_only_affected_orders(
    spark, business, warehouse, tmp_path, monkeypatch
):
    business.customer(2, march(0), city="Ashby", loyalty_tier="TIN")
    business.write("raw_menu_item", 2, march(0), item_name="Tart", sale_price_usd=-1)
    business.header(3, march(3), customer_id=2)
    business.line(
        21, march(2), order_id=5, menu_item_id=2, quantity=1, unit_price_usd=5
    )
    business.line(21, march(3), order_id=4)
    order_counts = []
    find_violations = screening._offences

    def spy_find_violations(models):
        order_counts.append(models.stg_order_headers.count())
        return find_violations(models)

    monkeypatch.setattr(screening, "_offences", spy_find_violations)
    valid_sources = screening.screen_sources(
        business.sources(spark, tmp_path), warehouse, run_id=1
    )
    assert order_counts == [20, 2]
    for feed in ("raw_order_header", "raw_order_line"):
        assert collect_multiset(valid_sources[feed], "order_id") == {
            (n,): 1 for n in range(1, 21) if n not in (3, 4)
        }


def test_partitioned_write_skips_sort_and_compresses_keys(spark, warehouse):
    keys_df = spark.range(0, 20_000, numPartitions=1).select(
        surrogate_key("id").alias("key")
    )
    stored_df = warehouse["keys"].stage(keys_df, part=F.expr("ascii(key) % 2")).read()
    assert collect_multiset(stored_df) == collect_multiset(keys_df)
    assert estimate_input_bytes(stored_df) < 20_000 * 20
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 2


def test_reading_large_merged_table_avoids_sort_merge_join(
    spark, warehouse, as_if_large
):
    for run_id, ids_df in enumerate([spark.range(200), spark.range(150, 250)]):
        batch_df = ids_df.withColumn("run", F.lit(run_id))
        merge_result = stage_merge(warehouse["facts"], batch_df, "id", F.col("run"))
        stored_df = merge_result.version.publish().read()
    assert "SortMergeJoin" not in get_physical_plan(stored_df) + get_physical_plan(
        merge_result.removed
    )
    assert collect_multiset(stored_df) == {(n, int(n >= 150)): 1 for n in range(250)}


def test_validation_shuffles_only_lines_that_were_ever_invalid(
    spark, business, warehouse, tmp_path, monkeypatch
):
    for line_id in (1, 2, 3):
        business.line(line_id, march(3), quantity=-1)
    business.line(2, march(4), quantity=2)
    business.delete("raw_order_line", 3, march(4))
    shuffled_counts = {}
    current_rows = feeds.current_rows

    def spy_current_rows(changes, key):
        shuffled_counts[key] = changes.count()
        return current_rows(changes, key)

    monkeypatch.setattr(feeds, "current_rows", spy_current_rows)
    assert (
        gates.publish_lines_if_clean(
            Models(business.sources(spark, tmp_path)), warehouse, run_id=1
        )
        == 1
    )
    assert collect_multiset(
        warehouse.recorded("invalid_lines", 1), "order_line_id"
    ) == {(1,): 1}
    assert shuffled_counts["order_line_id"] == 8


@pytest.mark.parametrize("version_id", ["imported", None])
def test_order_lines_preserve_snapshot_version_id(
    spark, business, tmp_path, version_id
):
    models = Models(business.sources(spark, tmp_path))
    history_df = models.snapshot_customers.withColumn(
        "version_id", F.lit(version_id).cast("string")
    )
    lines_df = models.using(snapshot_customers=history_df).fct_order_lines
    assert collect_multiset(lines_df, "customer_version_id_at_order") == {
        (version_id,): 20
    }


def test_find_duplicate_inserts_shuffles_only_duplicated_keys(
    spark, business, tmp_path, as_if_large
):
    business.line(7, march(3), _op="I")
    duplicates_df = find_duplicate_inserts(
        business.sources(spark, tmp_path)["raw_order_line"], "order_line_id"
    )
    assert (
        "LeftSemi"
        in get_physical_plan(duplicates_df).rpartition("Exchange hashpartitioning")[2]
    )
    assert collect_multiset(duplicates_df) == {(7,): 1}


def test_revenue_batch_samples_only_its_own_orders_for_customer_skew(
    spark, business, warehouse, tmp_path, as_if_large, monkeypatch
):
    models = Models(business.sources(spark, tmp_path))
    sampled_dfs = {}
    monkeypatch.setattr(
        joins, "hot_keys", lambda df, key: sampled_dfs.update({key: df}) or {}
    )
    job = DailyCityRevenue(warehouse, models.customer_versions)
    for batch_id, predicate in enumerate(["order_id < 20", "order_id = 20"]):
        job.apply(
            {feed: models.sources[feed].where(predicate) for feed in job.feeds},
            batch_id,
        )
    assert "Join" not in get_physical_plan(sampled_dfs["customer_id"])
    assert collect_multiset(job.read(), "order_count", "revenue") == {(20, 100): 1}


def test_retry_excludes_quarantined_lines_without_shuffle(
    spark, business, warehouse, tmp_path, as_if_large, monkeypatch
):
    business.line(1, march(3), quantity=-1)
    models = Models(business.sources(spark, tmp_path)).computing_once("stg_order_lines")
    retried_models = []
    gates.publish_lines_if_clean(models, warehouse, run_id=1)
    monkeypatch.setattr(
        gates,
        "publish_lines_if_clean",
        lambda models, *_: retried_models.append(models),
    )
    gates.quarantine_and_retry(models, warehouse, run_id=1)
    assert "hashpartitioning" not in get_physical_plan(
        retried_models[0].stg_order_lines
    )
    assert collect_multiset(retried_models[0].stg_order_lines, "order_line_id") == {
        (n,): 1 for n in range(2, 21)
    }


def test_sources_default_to_small_partitions_unless_configured(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    feeds.Sources(session)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


@pytest.mark.parametrize("trucks, shuffles_customers", [(100, False), (1, True)])
def test_shuffles_by_customer_only_when_trucks_are_skewed(
    spark, as_if_large, trucks, shuffles_customers
):
    measure_cols = "discount_amount net_revenue quantity line_gross_revenue line_cogs line_gross_margin".split()
    sales_df = spark.range(800).selectExpr(
        "1 AS date_key",
        f"id % {trucks} AS truck_id",
        "nullif(id DIV 200, 0) AS customer_id",
        *(f"1 AS {name}" for name in measure_cols),
    )
    truck_days_df = facts.truck_days_from_facts(sales_df, sales_df)
    exchanges = [
        line
        for line in get_physical_plan(truck_days_df).splitlines()
        if "Exchange" in line
    ]
    assert any("customer_id" in line for line in exchanges) == shuffles_customers
    assert collect_multiset(truck_days_df, "distinct_customers") == {(3,): trucks}


def test_health_metrics_count_distinct_lines_without_shuffling_by_id(
    spark, business, warehouse, tmp_path
):
    build.run_warehouse(business.sources(spark, tmp_path), warehouse, run_id=1)
    metrics_df = status.compute_health_metrics(warehouse)
    assert "hashpartitioning(order_line_id" not in get_physical_plan(metrics_df)
    assert collect_multiset(
        metrics_df, "line_count", "distinct_line_ids", "lines_revenue"
    ) == {(20, 20, 100): 1}


@pytest.mark.parametrize(
    "snapshot", [snapshots.CUSTOMERS, snapshots.CUSTOMERS_WITH_TOMBSTONES]
)
def test_snapshot_shuffles_once_on_initial_load_then_only_changed_keys(
    spark, business, tmp_path, as_if_large, monkeypatch, snapshot
):
    for customer_id in (None, *range(2, 200)):
        business.customer(customer_id, march(1), city="Corby")
    for customer_id in (3, 4):
        business.delete("raw_customer", customer_id, march(2))
    for customer_id in (None, 2, 3):
        business.customer(customer_id, march(5), city="Brill")
    changes_df = business.sources(spark, tmp_path)["raw_customer"]
    initial_df = history.build_snapshot_versions(
        changes_df.where("_loaded_at < '2026-03-04'"), snapshot
    )
    assert get_physical_plan(initial_df).count("Exchange") == 1
    initial_df = materialize(initial_df)
    shuffled_counts = []
    get_stored_observations = history._stored_sightings

    def spy_stored_observations(latest, snapshot):
        shuffled_counts.append(latest.count())
        return get_stored_observations(latest, snapshot)

    monkeypatch.setattr(history, "_stored_sightings", spy_stored_observations)
    new_changes_df = changes_df.where("_loaded_at > '2026-03-04'")
    incremental_df = history.build_snapshot_versions(
        new_changes_df, snapshot, latest=initial_df.where("is_latest_version")
    )
    assert shuffled_counts == [3]
    full_df = history.build_snapshot_versions(changes_df, snapshot)
    assert collect_multiset(
        initial_df.where("NOT is_latest_version")
    ) + collect_multiset(incremental_df) == collect_multiset(full_df)


def test_recent_orders_lookup_is_cached_within_run(spark, business, tmp_path):
    sources = business.sources(spark, tmp_path)

    def get_recent_lines(run_sources, day=5):
        return run_sources.for_orders_loaded_after(march(day)).overrides[
            "raw_order_line"
        ]

    lines_df = get_recent_lines(sources.at(march(10)))
    assert lines_df is get_recent_lines(sources.at(march(10))) and collect_multiset(
        lines_df, "order_id"
    ) == {(20,): 1}
    assert get_recent_lines(sources.at(march(10)), day=1).count() == 20
    assert get_recent_lines(sources.at(march(8))).isEmpty()
    assert get_recent_lines(
        sources.at(march(10)).using(raw_order_line=lines_df.limit(0))
    ).isEmpty()


def test_order_totals_store_and_shuffle_only_required_data(
    spark, business, warehouse, tmp_path
):
    job = OrderTotals(warehouse)
    sources = business.sources(spark, tmp_path)
    job.apply({feed: sources[feed] for feed in job.feeds}, 0)
    headers_df, lines_df = (
        warehouse[f"state/{job.name}/{feed}"].read() for feed in job.feeds
    )
    assert {*headers_df.columns, *lines_df.columns}.isdisjoint(
        ["menu_item_id", "order_channel", "_committed_at"]
    )
    assert (
        "partial_sum"
        not in get_physical_plan(compute_order_totals(headers_df, lines_df)).rpartition(
            "Exchange"
        )[2]
    )
    assert collect_multiset(job.read(), "line_count", "gross_revenue") == {(1, 5): 20}


def test_order_totals_resume_from_state_with_unpruned_columns(
    spark, business, warehouse, tmp_path
):
    business.line(1, march(9), quantity=3)
    job = OrderTotals(warehouse)
    sources = business.sources(spark, tmp_path)
    for feed in job.feeds:
        warehouse[f"state/{job.name}/{feed}"].replace(sources.at(march(5))[feed])
    job.apply(
        {feed: sources[feed].where("_loaded_at > '2026-03-05'") for feed in job.feeds},
        1,
    )
    assert collect_multiset(job.read(), "gross_revenue") == {(5,): 19, (15,): 1}
