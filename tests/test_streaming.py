"""Test streaming jobs against out-of-order changes, duplicate deliveries and batch retries."""

import random

import pyarrow.parquet as pq
import pytest

from chronomart.models.catalog import Models
from chronomart.storage.scratch import materialize
from chronomart.streaming import changelog
from chronomart.streaming.customers import CustomerHistory
from chronomart.streaming.inbox import start
from chronomart.streaming.lines import CurrentLines, LoadMonitor
from chronomart.streaming.orders import DailyCityRevenue, OrderTotals
from tests.support import Business, collect_multiset, march, count_rows_written


@pytest.fixture
def business():
    business, rng = Business(), random.Random(6)
    business.churn_customers(seed=6, changes=150)
    for _ in range(150):
        order_id = rng.randrange(60)
        loaded_at = march(rng.randrange(-20, 12))
        business.header(
            order_id,
            loaded_at,
            customer_id=rng.choice([1, 2, None]),
            order_ts=rng.choice([None, march(-9), march(3), march(9)]),
            order_status=rng.choice(
                ["COMPLETED", "completed", "HELD", " Cancelled", None]
            ),
        )
        if rng.random() < 0.1:
            business.delete("raw_order_header", order_id, loaded_at)
    for _ in range(300):
        line_id = rng.randrange(120)
        loaded_at = march(rng.randrange(-20, 12))
        business.line(
            line_id,
            loaded_at,
            order_id=rng.choice([None, 1, *rng.sample(range(65), 4)]),
            quantity=rng.choice([None, -1, 1, 2]),
            unit_price_usd=3,
            _committed_at=max(loaded_at, march(rng.randrange(-20, 12), 2.5)),
        )
        if rng.random() < 0.15:
            business.delete("raw_order_line", line_id, loaded_at)
    for feed in ("raw_customer", "raw_order_header", "raw_order_line"):
        business.rows[feed] += rng.choices(business.rows[feed], k=40)
        rng.shuffle(business.rows[feed])
    return business


def test_append_batch_compacts_old_batches_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(changelog, "BATCHES_PER_FOLDER", 2)
    log_table = warehouse["log"]
    for batch_id in (0, 1, 2, 2, 3, 4):
        stored_df = changelog.append_batch(
            log_table, spark.range(batch_id, batch_id + 1), batch_id
        )
        assert collect_multiset(stored_df) == {(batch_id,): 1}
    assert collect_multiset(log_table.read()) == collect_multiset(spark.range(5))
    assert len(log_table.current().folders) == 3


def city_revenue(warehouse, sources):
    return DailyCityRevenue(warehouse, materialize(Models(sources).customer_versions))


# Query name -> (job factory, a table that the job publishes after other tables in the same batch).
JOBS = {
    "stream_order_line_upserts": (
        lambda warehouse, _: CurrentLines(warehouse),
        CurrentLines.name,
    ),
    "stream_load_monitor": (
        lambda warehouse, _: LoadMonitor(warehouse),
        LoadMonitor.name,
    ),
    "stream_customer_history": (
        lambda warehouse, _: CustomerHistory(warehouse),
        CustomerHistory.name,
    ),
    "stream_fct_orders": (
        lambda warehouse, _: OrderTotals(warehouse),
        "state/order_totals/raw_order_line",
    ),
    "stream_daily_city_revenue": (city_revenue, "daily_city_revenue_orders"),
}


@pytest.mark.parametrize("make_job", [CurrentLines, CustomerHistory, OrderTotals])
def test_redelivered_batch_writes_no_rows(
    spark, warehouse, tmp_path, business, make_job
):
    job = make_job(warehouse)
    sources = business.sources(spark, tmp_path)
    batch = {feed: sources[feed] for feed in job.feeds}
    job.apply(batch, 0)
    expected_rows = collect_multiset(job.read())
    rows_written = count_rows_written(warehouse.root)
    job.apply(batch, 1)
    assert (collect_multiset(job.read()), count_rows_written(warehouse.root)) == (
        expected_rows,
        rows_written,
    )


def test_order_state_has_one_row_per_id_and_updates_incrementally(
    spark, warehouse, tmp_path, business
):
    business.sale(500, march(1, 12), march(2))
    business.line(500, march(20), quantity=4)
    job = OrderTotals(warehouse)
    sources = business.sources(spark, tmp_path)
    job.apply({feed: sources.at(march(19))[feed] for feed in job.feeds}, 0)
    line_ids = {row["order_line_id"] for row in business.rows["raw_order_line"]}
    assert count_rows_written(
        warehouse.path("state/order_totals/raw_order_line")
    ) == len(line_ids)

    rows_before = count_rows_written(warehouse.root)
    job.apply({feed: sources[feed] for feed in job.feeds}, 1)
    assert collect_multiset(job.read().where("order_id = 500"), "gross_revenue") == {
        (20,): 1
    }
    assert count_rows_written(warehouse.root) - rows_before == 4
