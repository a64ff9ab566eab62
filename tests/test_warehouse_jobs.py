from dataclasses import replace

import pytest

from chronomart import cli, defaults
from chronomart.models.catalog import Models
from chronomart.plans import build, gates, status
from chronomart.plans.incremental import ORDERS, load, load_in_runs
from chronomart.quality.checks import run_checks, unique
from tests.support import (
    Business,
    collect_multiset,
    collect_as_dict,
    march,
    count_rows_written,
    stop_before_publishing,
)

RUN_CUTOFFS = (march(10, 7), None)


@pytest.fixture
def eventful(spark, tmp_path):
    """Sources with incremental load edge cases: updates, cancellations, late arrivals and late commits."""
    business = Business()
    for order_id in (1, 2, 3, 4):
        business.sale(order_id, march(1, 12), march(2))
    business.sale(5, march(9, 12), march(10))
    business.line(2, march(11), quantity=3)
    business.header(3, march(11), order_status="cancelled ")
    business.header(4, march(11), order_ts=march(-40, 12))
    business.sale(6, march(-10, 12), march(11))
    business.sale(7, march(6, 12), march(7), _committed_at=march(11))
    business.sale(8, march(6, 12), march(7, 6.001), _committed_at=march(11))
    business.customer(1, march(11), city="Brill")
    return business.sources(spark, tmp_path)


def test_merge_upserts_late_and_updated_orders_only_within_lookback(
    eventful, warehouse, at_both_sizes
):
    orders_df = load_in_runs(Models(eventful), warehouse, ORDERS, RUN_CUTOFFS).read()
    assert collect_as_dict(
        orders_df, "order_id", "(merged_in_run, gross_revenue, month(order_date))"
    ) == {
        1: (1, 5, 3),
        2: (2, 15, 3),
        3: (1, 5, 3),
        4: (2, 5, 1),
        5: (2, 5, 3),
        6: (2, 5, 2),
        8: (2, 5, 3),
    }


def test_incremental_load_write_amplification_is_at_most_3x(
    spark, warehouse, data_root
):
    models = Models.over(spark, str(data_root / "sf0.01"))
    for run_id, run_time in enumerate(defaults.LOAD_RUNS, start=1):
        rows_before = count_rows_written(warehouse.root)
        stored_df = load(
            models.reading(models.sources.at(run_time)),
            warehouse,
            ORDERS.only(),
            run_id,
        ).read()
        assert (
            count_rows_written(warehouse.root) - rows_before
            <= 3 * stored_df.where(f"merged_in_run = {run_id}").count()
        )


def test_old_sales_use_monthly_partitions_and_invalid_dates_use_default(
    spark, warehouse, tmp_path
):
    business = Business()
    for order_id, sold_at in enumerate(
        [march(-800), march(-400), march(-20_000), march(400), None]
    ):
        business.sale(order_id, sold_at, march(2))
    assert load(
        Models(business.sources(spark, tmp_path)), warehouse, ORDERS, 1
    ).parts == {"202312", "202501", "0"}


def test_deletes_require_only_changed_headers(eventful, warehouse):
    fact = replace(ORDERS, removes=True)
    load(Models(eventful.at(RUN_CUTOFFS[0])), warehouse, fact, run_id=1)
    changed_df = eventful["raw_order_header"].where(
        "_committed_at > '2026-03-10 07:00'"
    )
    stored_df = load(
        Models(eventful.using(raw_order_header=changed_df)), warehouse, fact, run_id=2
    ).read()
    assert set(collect_as_dict(stored_df, "order_id", "merged_in_run")) == {
        1,
        2,
        4,
        5,
        6,
        8,
    }


def test_restart_rebuilds_only_unpublished_tables(eventful, warehouse):
    build.run_warehouse(eventful.at(RUN_CUTOFFS[0]), warehouse, run_id=1)
    with stop_before_publishing("fct_order_lines"):
        build.run_warehouse(eventful, warehouse, run_id=2)
    stale_df = status.summarize_published_runs(warehouse).where("visible_run = 1")
    assert collect_as_dict(stale_df, "table_name", "revenue") == {
        "fct_order_lines": 25,
        build.AGGREGATE_TABLE: 25,
    }

    build.run_warehouse(eventful, warehouse, run_id=2)
    assert {
        warehouse[name].current().number
        for name in (*build.SNAPSHOTS, *build.LAYERS["MART"])
    } == {2}
    lines_df = warehouse["fct_order_lines"].read()
    assert collect_multiset(
        lines_df,
        "customer_city_at_order",
        "merged_in_run",
        "customer_has_changed_since",
    ) == {
        ("Ashby", 1, False): 2,
        ("Ashby", 2, True): 5,
    }
    assert (
        status.get_table_totals(warehouse, build.AGGREGATE_TABLE).first().revenue == 45
    )


def test_failed_table_keeps_last_good_version_until_retry_passes(
    spark, warehouse, tmp_path, as_if_large
):
    business = Business()
    business.sale(1, march(1, 12), march(2))
    business.write(
        "raw_menu_item",
        2,
        march(1),
        item_name="Sample",
        cost_of_goods_usd=2,
        sale_price_usd=1,
    )
    business.line(1, march(3), quantity=-3)
    business.line(1, march(4), quantity=3)
    sources = business.sources(spark, tmp_path)
    downstream_tables = (*build.FACTS, build.AGGREGATE_TABLE)

    def build_and_collect_issues(day, run_id):
        report_df = gates.gated_build(sources.at(march(day, 7)), warehouse, run_id)
        return collect_as_dict(
            report_df.where("status <> 'passed'"), "table_name", "status"
        )

    warned = {"dim_menu_item": "warned"}
    skipped = dict.fromkeys(downstream_tables, "skipped")
    assert build_and_collect_issues(2, run_id=1) == warned
    assert (
        build_and_collect_issues(3, run_id=2)
        == warned | {"stg_order_lines": "failed"} | skipped
    )
    assert collect_multiset(warehouse["stg_order_lines"].read(), "quantity") == {
        (1,): 1
    }
    assert {warehouse[name].note("run_id") for name in downstream_tables} == {1}

    assert build_and_collect_issues(4, run_id=2) == warned
    assert collect_multiset(
        warehouse[build.AGGREGATE_TABLE].read(), "gross_revenue"
    ) == {(15,): 1}
    assert warehouse["dim_customer"].current().number == 2


def test_quarantine_unblocks_line_fact_and_is_idempotent(spark, warehouse, tmp_path):
    business = Business()
    business.sale(1, march(1, 12), march(2))
    business.line(2, march(2), order_id=1, menu_item_id=99, quantity=-1)
    business.line(3, march(2), order_id=1)
    models = Models(business.sources(spark, tmp_path))
    assert gates.publish_lines_if_clean(models, warehouse, run_id=1) == 1
    assert warehouse["fct_order_lines"].current() is None
    for _ in range(2):
        quarantined_df = gates.quarantine_and_retry(models, warehouse, run_id=1)
        reasons = collect_as_dict(quarantined_df, "order_line_id", "reasons")
        assert reasons == {2: ["negative quantity", "unknown menu item"]}
    assert collect_multiset(warehouse["fct_order_lines"].read(), "order_line_id") == {
        (1,): 1,
        (3,): 1,
    }
    assert warehouse["fct_order_lines"].current().number == 1


def test_cli_builds_and_queries_target(spark, warehouse, tmp_path, capsys):
    business = Business()
    business.sale(1, march(1, 12), march(2))
    business.sources(spark, tmp_path)
    common_args = [
        "--inputs",
        str(tmp_path),
        "--warehouse",
        warehouse.root,
        "--target",
        "prod",
    ]
    common_args += ["--run-time", "2026-03-02T07:00"]

    assert cli.main([*common_args, "build", "1"]) == 0
    results_df = replace(warehouse, target="prod").recorded("check_results", 1)
    assert collect_multiset(results_df, "status") == {("pass",): 170}
    assert cli.main([*common_args, "ask", "revenue by van"]) == 0
    assert "|Ladle     |5.00" in capsys.readouterr().out
    assert cli.main([*common_args, "freshness"]) == 1


def test_cli_writes_large_result_without_truncation(spark, warehouse, tmp_path):
    business = Business()
    for key in range(2, 252):
        business.customer(key, march(1), first_name="Guest", last_name=str(key))
        business.sale(key, march(1, 12), march(2), customer_id=key)
    business.sources(spark, tmp_path)
    options = [
        "--inputs",
        str(tmp_path),
        "--warehouse",
        warehouse.root,
        "--run-time",
        "2026-03-02T07:00",
    ]
    assert (
        cli.main(
            [
                *options,
                "--output",
                f"{tmp_path}/out",
                "--format",
                "csv",
                "ask",
                "revenue by customer",
            ]
        )
        == 0
    )
    assert collect_multiset(
        spark.read.csv(f"{tmp_path}/out", header=True), "total_revenue"
    ) == {("5.00",): 250}
