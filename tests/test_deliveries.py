"""Tests for the cost of loading raw rows and propagating corrections to the fact tables."""

import random

import pytest

from chronomart.models.catalog import Models
from chronomart.operators import changes
from chronomart.operators.bitmaps import count_rows_and_ids
from chronomart.operators.sizing import SMALL_BYTES_SETTING, estimate_input_bytes
from chronomart.plans import build
from chronomart.plans.corrections import Delivery, apply_corrections
from chronomart.session import create_literal_df
from chronomart.sources import schemas
from tests.support import (
    Business,
    collect_multiset,
    march,
    count_rows_written,
    stop_before_publishing,
)


@pytest.fixture
def business(spark, warehouse, tmp_path):
    """Create 30 sales and build their fact tables with an initial delivery."""
    business = Business()
    business.write("raw_menu_item", 2, march(0), item_name="Tart", cost_of_goods_usd=1)
    for customer_id in (2, 3):
        business.customer(customer_id, march(0), city="Corby")
    for order_id in range(1, 31):
        business.sale(
            order_id,
            march(1, 12),
            march(2),
            customer_id=order_id if order_id < 5 else 1,
        )
    business.line(5, march(2), menu_item_id=2)
    business.line(6, march(2), menu_item_id=3)
    build.WarehouseRun(
        Models(business.sources(spark, tmp_path)), warehouse, run_id=0
    ).refresh(*build.INPUT_TABLES)
    apply_corrections(Delivery(), warehouse, 1, march(2, 7))
    return business


def make_incremental_delivery(spark, business, base_dir) -> Delivery:
    sources = business.sources(spark, base_dir / "later")
    new_changes = {
        feed: sources[feed].where("_loaded_at > '2026-03-03'") for feed in schemas.FEEDS
    }
    return Delivery(
        *(
            {f: df.where(op) for f, df in new_changes.items()}
            for op in ("_op <> 'D'", "_op = 'D'")
        )
    )


def assert_facts_match_full_build(warehouse):
    models = build.read_stored_models(
        build.read_stored_sources(warehouse, march(9)), warehouse, names=build.SNAPSHOTS
    )
    for name in build.FACTS:
        assert collect_multiset(warehouse[name].read()) == collect_multiset(
            models[name]
        )


def test_incremental_delivery_writes_only_affected_orders(
    spark, business, warehouse, tmp_path
):
    business.customer(2, march(3), city="Brill")
    business.delete("raw_customer", 3, march(3))
    business.customer(4, march(3), city="Brill")
    business.write("raw_menu_item", 1, march(3))
    business.write("raw_menu_item", 2, march(3), cost_of_goods_usd=2)
    business.write("raw_menu_item", 3, march(3), item_name="Bun")
    business.header(7, march(3), order_status="CANCELLED")
    business.delete("raw_order_header", 8, march(3))
    business.delete("raw_order_line", 9, march(3))
    business.line(10, march(3), order_id=11)
    business.line(12, march(3), order_id=None)
    business.sale(31, march(-40), march(3))
    apply_corrections(
        make_incremental_delivery(spark, business, tmp_path), warehouse, 2, march(3, 7)
    )
    assert_facts_match_full_build(warehouse)
    for name in build.FACTS:
        assert warehouse[name].current().folders == warehouse[name].version(1).folders
    upserted_df = warehouse["fct_orders"].current().recent_rows()
    assert collect_multiset(upserted_df, "order_id") == {
        (n,): 1 for n in (2, 3, 4, 5, 6, 9, 10, 11, 12, 31)
    }

    rows_written = count_rows_written(warehouse.root)
    apply_corrections(
        make_incremental_delivery(spark, business, tmp_path), warehouse, 2, march(3, 7)
    )
    assert count_rows_written(warehouse.root) == rows_written


def test_facts_catch_up_after_interrupted_delivery(
    spark, business, warehouse, tmp_path
):
    business.line(9, march(3), quantity=4)
    with stop_before_publishing("fct_orders"):
        apply_corrections(
            make_incremental_delivery(spark, business, tmp_path),
            warehouse,
            2,
            march(3, 7),
        )
    apply_corrections(Delivery(), warehouse, 3, march(4, 7))
    assert_facts_match_full_build(warehouse)


@pytest.mark.parametrize("spacing, most_sorted", [(1, 0.3), (2**40, 1)])
def test_deduplication_skips_sort_for_single_insert_ids(
    spark, tmp_path, monkeypatch, spacing, most_sorted
):
    business = Business()
    rng = random.Random(3)
    session = spark.newSession()
    session.conf.set(SMALL_BYTES_SETTING, "1000")
    ids = [n * spacing for n in range(-500, 500)]
    for line_id in (*ids, None, -(2**63), 2**63 - 1):
        business.line(line_id, march(2), quantity=1)
    for line_id in (*rng.sample(ids, 40), None):
        business.line(
            line_id,
            march(rng.choice([1, 3])),
            quantity=2,
            _op=rng.choice([*"IUD", None]),
        )
    business.rows["raw_order_line"] += business.rows["raw_order_line"][:1] * 2
    sources = business.sources(session, tmp_path)
    feed_df = sources["raw_order_line"]
    ranked_counts = []
    latest_changes = changes.latest_changes
    expected = collect_multiset(changes.current_rows(feed_df, "order_line_id"))

    def spy_latest_changes(df, key):
        ranked_counts.append(df.count())
        return latest_changes(df, key)

    monkeypatch.setattr(changes, "latest_changes", spy_latest_changes)
    current_df = sources.current("raw_order_line")
    assert collect_multiset(current_df) == expected
    assert sum(ranked_counts) <= most_sorted * feed_df.count()
    assert estimate_input_bytes(current_df, once=True) == estimate_input_bytes(feed_df)


def test_bitmap_distinct_count_is_exact(spark):
    ids = [None, -(2**63), -65, -1, 0, 63, 63, 64, 2**63 - 1]
    assert collect_multiset(
        count_rows_and_ids(create_literal_df(spark, zip(ids), "id BIGINT"), "id")
    ) == {(9, 7): 1}
