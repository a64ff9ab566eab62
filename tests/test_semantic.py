from dataclasses import replace
from datetime import date

import pytest

from chronomart.semantic.model import Metric, UnresolvedNameError
from chronomart.semantic.questions import QueryRequest, answer_question, parse_question
from chronomart.semantic.registry import ModelRegistry
from chronomart.semantic.sales import SALES, SALES_AT_TIME_OF_SALE
from chronomart.semantic.view import MetricView, Threshold
from chronomart.session import create_literal_df
from tests.support import collect_multiset, collect_as_dict

TODAY = date(2026, 4, 2)
LAST_WEEK = [date(2026, 3, day) for day in range(23, 30)]


@pytest.fixture
def view(spark):
    """Sales metric view with only the truck and customer dimension tables.

    Order 1 has lines under two customers, which can happen in an incrementally merged fact table.
    """
    lines_df = create_literal_df(
        spark,
        [
            (1, 1, "a", "t", 10),
            (2, 1, "b", "t", 20),
            (3, 2, "a", "t", 30),
            (4, 3, "?", "?", 5),
        ],
        "order_line_key INT, order_id INT, customer_key STRING, truck_key STRING, line_gross_revenue INT",
    ).selectExpr(
        "*",
        "1 AS line_cogs",
        "line_gross_revenue - 1 AS line_gross_margin",
        "1 AS quantity",
    )
    marts = {
        "fct_order_lines": lines_df,
        "dim_truck": create_literal_df(
            spark, [("t", "Ladle")], "truck_key STRING, truck_name STRING"
        ),
        "dim_customer": create_literal_df(
            spark,
            [("a", "Ona Tull", "GOLD"), ("b", "Bex Orr", "BRONZE")],
            "customer_key STRING, full_name STRING, loyalty_tier STRING",
        ),
    }
    return MetricView(SALES, marts)


def test_name_resolution_is_case_insensitive_and_scoped_by_kind():
    assert SALES.table("Transactions").name == "order_lines"
    assert SALES.metric("TRANSACTIONS").name == "order_count"
    with pytest.raises(UnresolvedNameError, match="no dimension"):
        SALES.dimension("transactions")
    ambiguous_model = replace(
        SALES, metrics=(*SALES.metrics, Metric("takings", "0", synonyms=("Turnover",)))
    )
    with pytest.raises(UnresolvedNameError, match="could be any of"):
        ambiguous_model.metric("turnover")


def test_query_joins_only_required_tables_and_keeps_unmatched_lines(
    view, at_both_sizes
):
    rows = view.query(["sales", "aov"], ["van"], order_by=["-sales"]).collect()
    assert rows == [("Ladle", 60, 30.0), (None, 5, 5.0)]
    assert view.query(["sales"], where={"tier": ["BRONZE", None]}).collect() == [(25,)]


def test_order_by_accepts_synonyms_of_selected_columns(view):
    for name in ("customer", "Customer Name", "customer_name"):
        rows = view.query(["sales"], ["customer"], order_by=[f"-{name}"]).collect()
        assert rows == [("Ona Tull", 40), ("Bex Orr", 20), (None, 5)]
    with pytest.raises(UnresolvedNameError, match="no requested metric or dimension"):
        view.query(["sales"], ["van"], order_by=["profit"])


def test_limit_applies_per_group_after_having_filter(view, at_both_sizes):
    request = dict(
        metrics=["sales"],
        by=["van", "tier"],
        order_by=["sales"],
        per=["truck"],
        numbered=True,
    )
    assert view.query(**request).collect() == [
        ("Ladle", "BRONZE", 20, 1, 1),
        ("Ladle", "GOLD", 40, 2, 2),
        (None, None, 5, 1, 3),
    ]
    assert view.query(**request, limit=1).collect() == [
        ("Ladle", "BRONZE", 20, 1, 1),
        (None, None, 5, 1, 2),
    ]
    filtered_df = view.query(**request, limit=1, having=[Threshold("orders", ">", 1)])
    assert filtered_df.collect() == [("Ladle", "GOLD", 40, 1, 1)]


def test_validate_reports_missing_mart_columns(view):
    with pytest.raises(
        UnresolvedNameError, match="fct_order_lines lacks .*order_channel_name"
    ):
        view.validate()


def test_breakdowns_count_distinct_orders_per_group(view):
    breakdowns_df = view.breakdowns(["orders"], ["van", "tier"])
    assert collect_as_dict(
        breakdowns_df, "(dimension_name, dimension_value)", "order_count"
    ) == {
        ("truck_name", "Ladle"): 2,
        ("truck_name", None): 1,
        ("loyalty_tier", "GOLD"): 2,
        ("loyalty_tier", "BRONZE"): 1,
        ("loyalty_tier", None): 1,
    }


@pytest.mark.parametrize(
    "question, expected",
    [
        (
            "Give me the AOV per weekday",
            QueryRequest(["avg_order_value"], ["day_of_week_name"]),
        ),
        (
            "How much did gold tier customers spend?",
            QueryRequest(
                ["total_revenue"], ["customer_name"], {"loyalty_tier": ["GOLD"]}
            ),
        ),
        (
            "Number of orders by food type last week",
            QueryRequest(["order_count"], ["item_category"], {"order_date": LAST_WEEK}),
        ),
        (
            "Top 3 vans by gross profit",
            QueryRequest(
                ["total_margin"],
                ["truck_name"],
                order_by=["-total_margin", "truck_name"],
                limit=3,
            ),
        ),
        (
            "Best trucks by revenue",
            QueryRequest(
                ["total_revenue"], ["truck_name"], {}, ["-total_revenue", "truck_name"]
            ),
        ),
        (
            "Which trucks had at least 1,000 orders?",
            QueryRequest(
                ["order_count"],
                ["truck_name"],
                having=[Threshold("order_count", ">=", 1000)],
            ),
        ),
        (
            "Show revenue for the top 5 trucks by profit",
            QueryRequest(
                ["total_revenue", "total_margin"],
                ["truck_name"],
                {},
                ["-total_margin", "truck_name"],
                5,
            ),
        ),
        (
            "Which sales channel has the most orders?",
            QueryRequest(
                ["order_count"],
                ["order_channel"],
                {},
                ["-order_count", "order_channel"],
                1,
            ),
        ),
        (
            "Top 3 items by revenue in each city",
            QueryRequest(
                ["total_revenue"],
                ["item_name", "trading_city"],
                order_by=["-total_revenue", "item_name"],
                limit=3,
                per=["trading_city"],
            ),
        ),
        (
            "Sales on Saturday this month",
            QueryRequest(
                ["total_revenue"],
                where={
                    "day_of_week_name": ["Sat"],
                    "order_date": [date(2026, 4, 1), TODAY],
                },
            ),
        ),
        (
            "Orders in June",
            QueryRequest(
                ["order_count"],
                where={"order_date": [date(2025, 6, day) for day in range(1, 31)]},
            ),
        ),
    ],
)
def test_parse_question_builds_query_request(view, question, expected):
    assert parse_question(view, question, TODAY) == expected


def test_answer_question_returns_expected_rows(view):
    assert answer_question(
        view, "Which tier has the best turnover?", TODAY
    ).collect() == [("GOLD", 40)]
    reduced_view = replace(
        view,
        model=replace(SALES, dimensions=tuple(map(SALES.dimension, ["tier", "van"]))),
    )
    assert answer_question(
        reduced_view, "Sales of Ladle to bronze or gold", TODAY
    ).collect() == [(60,)]


@pytest.mark.parametrize(
    "question, reason",
    [
        ("Is it raining?", "names no metric"),
        ("Sales except gold tier", "'except gold' is unknown"),
        ("Sales and profit of the best van", "could rank by any of"),
        ("Top 3 vans and tiers by sales", "exactly one dimension"),
        ("Sales of at least 3 vans", "no metric"),
        ("Sales yesterday and last week", "more than one period"),
    ],
)
def test_rejects_unsupported_or_ambiguous_questions(view, question, reason):
    with pytest.raises(UnresolvedNameError, match=reason):
        answer_question(view, question, TODAY)


def test_models_can_be_published_replaced_described_and_dropped(warehouse):
    registry = ModelRegistry(warehouse)
    for model in (replace(SALES, metrics=()), SALES_AT_TIME_OF_SALE, SALES):
        registry.publish(model)
    assert registry.load("sales") == SALES
    counts_by_kind = collect_as_dict(
        registry.describe("sales").groupBy("kind").count(), "kind", "count"
    )
    assert counts_by_kind == {
        "table": 6,
        "relationship": 5,
        "fact": 4,
        "dimension": 17,
        "metric": 7,
    }
    registry.drop("sales")
    assert collect_multiset(registry.show(), "model_name") == {
        ("sales_at_time_of_sale",): 1
    }
    with pytest.raises(UnresolvedNameError):
        registry.load("sales")
