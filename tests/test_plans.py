"""Tests for the physical plan properties that determine whether a query scales to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from chronomart.models.catalog import Models
from chronomart.operators import joins
from chronomart.quality import suites
from chronomart.quality.checks import run_checks
from chronomart.reports import lateness
from chronomart.semantic.queries import metrics_every_dimension, metrics_point_in_time


@pytest.fixture
def models(spark, data_root):
    return Models.over(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.fixture
def shuffled_with(capsys):
    def get_columns_shuffled_with(df: DataFrame, column: str) -> set[str]:
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        shuffle_columns = (re.findall(r"(\w+)#", names) for names in exchange_inputs)
        return {name for names in shuffle_columns if column in names for name in names}

    return get_columns_shuffled_with


def test_large_feed_is_partially_deduplicated_before_single_shuffle(
    models, plan_of, as_if_large
):
    _, before_shuffle = plan_of(models.stg_order_lines).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_report_scans_only_required_inputs_and_columns(models, plan_of):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        plan_of(lateness.build_lag_histogram(models.fct_orders)),
    )
    assert scans == [
        "order_id,order_ts,order_status,_loaded_at,_op,_seq",
        "order_line_id,order_id,quantity,unit_price_usd,_loaded_at,_op,_seq",
    ]


def test_headers_are_shuffled_once_for_deduplication_and_join(models, plan_of):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((order\w+)", plan_of(models.fct_order_lines)
    )
    assert sorted(shuffle_keys) == ["order_id", "order_id", "order_line_id"]


def test_large_inputs_broadcast_only_hot_keys(models, plan_of, as_if_large):
    plan = plan_of(models.fct_order_lines)
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition|Python", plan)
    assert all("_hot" in join for join in re.findall(r"BroadcastHashJoin .*", plan))
    assert "hashpartitioning(customer_id, _salt" in plan


def test_check_suite_scans_each_table_once(models, plan_of):
    tables = {
        metric.table for check in suites.STAGING_CHECKS for metric in check.tallies
    }
    assert plan_of(run_checks(suites.STAGING_CHECKS, models)).count("FileScan") == len(
        tables
    )


def test_large_metric_request_shuffles_orders_by_id_and_samples_only_feeds(
    spark, models, plan_of, as_if_large, monkeypatch
):
    sampled_dfs, hot_keys = [], joins.hot_keys
    monkeypatch.setattr(
        joins, "hot_keys", lambda df, key: sampled_dfs.append(df) or hot_keys(df, key)
    )
    plan = plan_of(metrics_point_in_time(spark, models.sources.folder))
    assert not re.search(r"hashpartitioning\([^)]*_key", plan)
    assert len(re.findall(r"FileScan parquet \[order_line_id", plan)) == 1
    assert sampled_dfs and not any("Join" in plan_of(df) for df in sampled_dfs)


def test_order_line_shuffle_excludes_name_and_amount_columns(models, shuffled_with):
    columns = shuffled_with(models.fct_order_lines, "order_id")
    assert "quantity" in columns
    assert columns.isdisjoint(
        ["item_name", "order_channel_name", "line_gross_revenue", "line_cogs"]
    )


def test_item_breakdowns_do_not_shuffle_each_order_once_per_dimension(
    spark, models, plan_of
):
    plan = plan_of(metrics_every_dimension(spark, models.sources.folder))
    assert (
        len(re.findall(r"hashpartitioning\(dimension_name, dimension_value, \D", plan))
        == 1
    )


def test_order_fact_shuffles_lines_without_partial_aggregation(models, shuffled_with):
    columns = shuffled_with(models.fct_orders, "order_id")
    assert "quantity" in columns and columns.isdisjoint(["sum", "line_gross_revenue"])
