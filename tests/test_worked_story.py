"""End-to-end tests on a small scenario with hand-calculated expected results.

A pie costs 1.00 to make and sells for 5.00. On March 3, these rise to 2.00 and 6.00.

    order  sold     loaded  customer  truck  lines
    1      Mar 1    Mar 2   Ona       1      1 pie, corrected to 3 on Mar 4       15.00
    2      Mar 1    Mar 2   Bex       2      1 pie, less a discount of 1.00        5.00
    3      Mar 1    Mar 4   Ona       1      1 pie                                 5.00
    4      Mar 3    Mar 4   Ona       1      2 pies and 1 pie, at the new price   18.00
    5      Mar 3    Mar 4   Ona       1      cancelled

On the morning of March 3, Ona moves from Ashby to Brill and is upgraded to the gold tier, Bex (Corby) is
deleted in the source, truck 1 changes franchisee from Orr to Pim, and truck 2 enters maintenance.
"""

from collections import Counter
from datetime import date

import pytest

from chronomart.functions.clock import END_OF_TIME
from chronomart.models import queries as models
from chronomart.models.catalog import Models
from chronomart.semantic.questions import answer_question
from chronomart.semantic.sales import SALES
from chronomart.semantic.view import MetricView
from chronomart.session import map_concurrently
from tests.support import Business, collect_multiset, march

FIRST, THIRD = date(2026, 3, 1), date(2026, 3, 3)


def build_scenario() -> Business:
    business = Business()
    business.write(
        "raw_truck", 1, march(-30), franchisee_name="Orr", primary_location_id=1
    )
    business.write(
        "raw_truck",
        2,
        march(-30),
        truck_name="Tongs",
        truck_status="ACTIVE",
        updated_at=march(-30),
    )
    business.write("raw_menu_item", 1, march(-30), item_category="Main")
    business.customer(
        2,
        march(0),
        first_name="Bex",
        last_name="Orr",
        city="Corby",
        loyalty_tier="GOLD",
    )
    business.sale(1, march(1, 12), march(2))
    business.sale(
        2, march(1, 12), march(2), customer_id=2, truck_id=2, discount_amount=1
    )

    business.customer(
        1, march(3), city="Brill", loyalty_tier="GOLD", marketing_opt_in=True
    )
    business.delete("raw_customer", 2, march(3))
    business.write("raw_truck", 1, march(3), franchisee_name="Pim", updated_at=march(3))
    business.write(
        "raw_truck", 2, march(3), truck_status="MAINTENANCE", updated_at=march(3)
    )
    business.write("raw_menu_item", 1, march(3), cost_of_goods_usd=2, sale_price_usd=6)

    business.line(1, march(4), quantity=3)
    business.sale(3, march(1, 12), march(4))
    business.sale(4, march(3, 12), march(4))
    business.line(4, march(4), quantity=2, unit_price_usd=6)
    business.line(
        6,
        march(4),
        order_id=4,
        menu_item_id=1,
        line_number=2,
        quantity=1,
        unit_price_usd=6,
    )
    business.sale(5, march(3, 12), march(4), order_status="CANCELLED")
    return business


def build_bad_load_scenario() -> Business:
    """Extend the base scenario with invalid data loaded on March 20."""
    business = build_scenario()
    business.line(
        7,
        march(20),
        order_id=1,
        menu_item_id=99,
        line_number=1,
        quantity=-1,
        unit_price_usd=5,
    )
    business.line(
        8, march(20), order_id=77, menu_item_id=1, quantity=1, unit_price_usd=5
    )
    business.sale(9, march(19, 12), march(20), customer_id=2, order_status="held")
    business.header(10, march(20), order_ts=march(19, 12), order_status="COMPLETED")
    business.customer(1, march(20), phone="555")
    business.customer(3, march(20), phone="555")
    business.rows["customer_extract"] = [
        dict(customer_id=1, city=city) for city in ("Ashby", "Ashby", "Brill")
    ]
    business.rows["legacy_customer_history"] = [
        dict(
            customer_id=1,
            valid_from=march(day),
            valid_to=END_OF_TIME,
            is_current=True,
            is_deleted_in_source=False,
        )
        for day in (1, 2)
    ]
    return business


# Relative dates are resolved against Monday, March 9.
QUESTIONS = {
    "What did each van make in turnover last week?": [("Ladle", 18)],
    "Which food type has the highest margin?": [("Main", 27 / 43)],
    "Give me the average basket per weekday": [("Sun", 25 / 3), ("Tue", 18)],
    "List our gold tier customers and their spend": [("Ona Tull", 38), ("Bex Orr", 5)],
    "Which trucks had at least 2 orders?": [("Ladle", 3)],
    "Which sales channel has the most orders?": [("Phone app", 4)],
    "Worst truck by profit on each day": [
        ("Tongs", FIRST, 3, 1),
        ("Ladle", THIRD, 12, 1),
    ],
    "Sales on Sundays in March": [(25,)],
}


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    return build_scenario().sources(spark, tmp_path_factory.mktemp("story"))


def assert_expected_results(spark, input_dir: str, expected: dict) -> None:
    results = map_concurrently(
        spark,
        lambda query: collect_multiset(
            query(spark, input_dir), *expected[query][0].split(", ")
        ),
        expected,
    )
    for (query, (_, expected_rows)), actual in zip(
        expected.items(), results, strict=True
    ):
        assert actual == Counter(expected_rows), query.__name__


def test_sales_calendar_has_expected_date_attributes(spark, sources):
    row = (
        models.sales_calendar(spark, sources.folder)
        .where("date_key = 20260301")
        .first()
    )
    period_bounds = (FIRST, date(2026, 3, 31), date(2026, 1, 1))
    assert row == (
        20260301,
        FIRST,
        2026,
        1,
        3,
        "Mar",
        1,
        0,
        "Sun",
        9,
        "2026-03",
        *period_bounds,
        True,
        False,
    )


@pytest.mark.parametrize("question", QUESTIONS)
def test_answers_match_hand_calculated_results(sources, question):
    assert collect_multiset(
        answer_question(MetricView(SALES, Models(sources)), question, date(2026, 3, 9))
    ) == Counter(QUESTIONS[question])
