"""Tests for jobs that block or remove bad data: audits, screening, backfills and deliveries."""

from datetime import date

import pytest

from chronomart import cli
from chronomart.models.catalog import Models
from chronomart.plans import build, gates, status
from chronomart.plans.corrections import OUTCOMES, Delivery, apply_corrections
from chronomart.plans.screening import screen_sources, screen_and_build
from chronomart.session import create_literal_df
from chronomart.sources import schemas
from chronomart.storage.merge import InvalidBatchError
from chronomart.storage.warehouse import Warehouse
from tests.support import (
    Business,
    collect_multiset,
    collect_as_dict,
    march,
    stop_before_publishing,
)


def get_revenue_totals(warehouse) -> set:
    return {
        status.get_table_totals(warehouse, name).first().revenue
        for name in status.REVENUE_COLUMNS
    }


def test_screening_cascades_to_dependent_rows_until_quality_gate_passes(
    spark, warehouse, tmp_path
):
    business = Business()
    business.write("raw_location", 2, march(0), country="XA")
    business.write(
        "raw_truck",
        2,
        march(0),
        primary_location_id=2,
        truck_status="ACTIVE",
        updated_at=march(0),
    )
    business.sale(1, march(1, 12), march(2))
    business.sale(2, march(1, 12), march(2), truck_id=2)
    business.sale(3, march(1, 12), march(2))
    business.line(
        4, march(2), order_id=3, menu_item_id=99, quantity=1, unit_price_usd=5
    )
    sources = business.sources(spark, tmp_path)

    assert screen_and_build(sources, warehouse).published and get_revenue_totals(
        warehouse
    ) == {5}
    quarantined_df = warehouse.recorded("screened_ids", 1)
    assert collect_as_dict(quarantined_df, "(feed, id)", "(offended, reasons[0])") == {
        ("raw_location", 2): (True, "not_null on dim_location.location_name"),
        ("raw_truck", 2): (False, "relationships on stg_trucks.primary_location_id"),
        ("raw_order_header", 2): (False, "relationships on fct_orders.truck_key"),
        ("raw_order_line", 2): (False, "followed raw_order_header 2"),
        ("raw_order_line", 4): (True, "not_null on order_lines_enriched.item_name"),
        ("raw_order_line", 3): (False, "followed raw_order_line 4"),
        ("raw_order_header", 3): (False, "followed raw_order_line 4"),
    }
    assert collect_multiset(
        warehouse.recorded("raw_truck_screened_out", 1), "primary_location_id"
    ) == {(2,): 1}
    clean_sources = sources.using(
        **{feed: warehouse[f"screened/{feed}"].read() for feed in schemas.FEEDS}
    )
    other_warehouse = Warehouse(spark, warehouse.root, "other")
    assert (
        gates.gated_build(
            screen_sources(clean_sources, other_warehouse, 1), other_warehouse, 1
        )
        .where("NOT published")
        .isEmpty()
    )
    assert other_warehouse.recorded("screened_ids", 1).isEmpty()
    with pytest.raises(ValueError, match="already holds the history"):
        screen_and_build(sources, warehouse, run_id=2)


@pytest.fixture
def loaded(spark, warehouse, tmp_path) -> Warehouse:
    """Load the raw tables with one order whose lines 1 to 5 each have a quantity of 1."""
    business = Business()
    business.sale(1, march(1, 12), march(2))
    for line_id in range(2, 6):
        business.line(line_id, march(2), order_id=1, quantity=1, unit_price_usd=5)
    build.WarehouseRun(
        Models(business.sources(spark, tmp_path)), warehouse, run_id=0
    ).refresh(*build.INPUT_TABLES)
    return warehouse


def test_delivery_resolves_outcome_per_id_and_is_resumable(spark, loaded, as_if_large):
    def make_line_feed(*rows):
        df = create_literal_df(
            spark,
            rows,
            "order_line_id BIGINT, quantity DECIMAL(10,0), _loaded_at TIMESTAMP_NTZ",
        )
        default_exprs = (
            "1L AS order_id",
            "1L AS menu_item_id",
            "1 AS line_number",
            "5::DECIMAL(10,2) AS unit_price_usd",
        )
        return {"raw_order_line": df.selectExpr("*", *default_exprs)}

    corrected_rows = [(1, 9, None), (1, 3, march(2)), (1, 3, march(2))]
    rejected_rows = [(2, 9, march(3)), (3, 9, march(1)), (4, 9, None)]
    batch = Delivery(
        make_line_feed(*corrected_rows, *rejected_rows, (6, 2, None)),
        make_line_feed(*((n, None, march(3)) for n in (2, 5, 7))),
    )
    with stop_before_publishing("fct_orders"):
        apply_corrections(batch, loaded, 1, march(3, 7))
    report_df = apply_corrections(batch, loaded, 1, march(3, 7)).where(
        "source_table = 'raw_order_line'"
    )

    assert collect_multiset(report_df, *OUTCOMES, "rows_after") == {(1, 1, 1, 3, 5): 1}
    assert collect_as_dict(
        loaded["fct_order_lines"].read(), "order_line_id", "quantity"
    ) == {1: 3, 2: 1, 3: 1, 4: 1, 6: 2}
    assert collect_multiset(
        loaded.recorded("raw_order_line_refused", 1), "refusal"
    ) == {
        ("different entries tie for latest",): 2,
        ("stored row is later",): 2,
    }


def test_cli_applies_corrections_and_deletes_but_never_publishes_duplicates(
    loaded, tmp_path
):
    def write_landing_csv(dir_name: str, record: str) -> str:
        (tmp_path / dir_name / "order_line").mkdir(parents=True)
        (tmp_path / dir_name / "order_line" / "lines.csv").write_text(
            f"header\n{record}\n"
        )
        return str(tmp_path / dir_name)

    def run_cli(day: int, *args: str) -> int:
        return cli.main(
            ["--warehouse", loaded.root, "--run-time", march(day, 7).isoformat(), *args]
        )

    lines_to_delete = [f"order_line:{line_id}" for line_id in range(2, 6)]
    assert (
        run_cli(
            3,
            "deliver",
            "1",
            write_landing_csv("corrected", "1,1,1,1,5,5.00,2026-03-03 06:00:00"),
            "--delete",
            *lines_to_delete,
        )
        == 0
    )
    assert get_revenue_totals(loaded) == {25}

    assert (
        run_cli(
            4,
            "load-csv",
            write_landing_csv("appended", "1,1,1,1,7,5.00,2026-03-04 06:00:00"),
        )
        == 0
    )
    assert collect_multiset(loaded["raw_order_line"].read(), "quantity") == {
        (5,): 1,
        (7,): 1,
    }
    with pytest.raises(InvalidBatchError, match="order_line_id"):
        run_cli(4, "run", "2")
    assert get_revenue_totals(loaded) == {25}
