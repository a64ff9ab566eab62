from collections import Counter

import pytest

from chronomart.operators.changes import find_duplicate_inserts
from chronomart.quality import checks
from chronomart.quality.freshness import check_freshness
from chronomart.session import create_literal_df
from tests.support import (
    Business,
    collect_multiset,
    collect_as_dict,
    march,
    get_physical_plan,
)


@pytest.fixture
def tables(spark):
    rows = [
        (1, "it's", True),
        (1, "it's", True),
        (None, "b", None),
        (None, "b", True),
        (-2, None, False),
    ]
    return {
        "t": create_literal_df(spark, rows, "id INT, code STRING, is_current BOOLEAN"),
        "parent": create_literal_df(spark, [(-2,), (-2,), (None,)], "id INT"),
        "empty": create_literal_df(spark, [], "id INT"),
    }


def test_each_check_type_counts_failing_rows(tables):
    expected = {
        checks.not_null("t", "id"): (2, "error"),
        checks.unique("t", "id"): (2, "error"),
        checks.unique("empty", "id"): (0, "pass"),
        checks.unique_combination("t", "id", "code"): (4, "error"),
        checks.not_negative("t", "id").as_warning(): (1, "warn"),
        checks.accepted_values("t", "code", ["it's"]): (2, "error"),
        checks.relationship("t", "id", "parent"): (2, "error"),
        checks.exactly_one_current("t", "id"): (2, "error"),
        checks.rule("t", "positive", "id > 0"): (3, "error"),
        checks.rule("t", "scoped", "id > 0").where("code LIKE 'i%'"): (0, "pass"),
    }
    result_df = checks.run_checks(list(expected), tables)
    assert collect_multiset(result_df) == Counter(
        (c.table, c.column, c.name, *result) for c, result in expected.items()
    )


def test_failing_rows_returns_rows_that_violate_check(tables, at_both_sizes):
    def collect_failing_ids(check):
        return collect_multiset(checks.failing_rows(check, tables), "id")

    assert collect_failing_ids(checks.not_negative("t", "id")) == {(-2,): 1}
    assert collect_failing_ids(checks.relationship("t", "id", "parent")) == {(1,): 2}
    assert collect_failing_ids(
        checks.exactly_one_current("t", "id").where("is_current IS NULL")
    ) == {(None,): 1}


def test_find_failing_ids_matches_failing_rows_for_multiple_checks(
    tables, at_both_sizes
):
    suite = [
        checks.not_null("t", "id"),
        checks.unique("t", "id"),
        checks.relationship("t", "id", "parent"),
        checks.exactly_one_current("t", "id").where("is_current IS NOT TRUE"),
    ]
    expected = Counter(
        (c.name, row.code)
        for c in suite
        for row in checks.failing_rows(c, tables).collect()
    )
    assert (
        collect_multiset(
            checks.find_failing_ids(suite, tables, {"t": "code"}), "check_name", "id"
        )
        == expected
    )


def test_duplicate_inserts_are_reported_only_while_id_is_live(spark):
    ops_by_id = {1: "IUI", 2: "IDI", 3: "IID", 4: "IDII", 5: "I", 6: "UU"}
    rows = [
        (key, march(1), seq, op)
        for key, ops in ops_by_id.items()
        for seq, op in enumerate(ops)
    ]
    changes_df = create_literal_df(
        spark, rows * 2, "id INT, _loaded_at TIMESTAMP_NTZ, _seq INT, _op STRING"
    )
    assert collect_multiset(find_duplicate_inserts(changes_df, "id")) == {
        (1,): 1,
        (4,): 1,
    }


def test_freshness_ignores_deleted_rows_and_fails_empty_sources(spark, tmp_path):
    business = Business()
    business.customer(1, march(10, -36))
    business.header(1, march(10, -36))
    business.write("raw_truck", 1, march(10, -72))
    business.write("raw_truck", 2, march(10, -2))
    business.delete("raw_truck", 2, march(10, -1))
    business.delete("raw_location", 1, march(10, -1))
    business.write("raw_menu_item", 1, march(10, 0.5))
    report_df = check_freshness(business.sources(spark, tmp_path), as_of=march(10, 0))
    assert collect_as_dict(report_df, "source_table", "(age_hours, status)") == {
        "raw_customer": (36, "pass"),
        "raw_order_header": (36, "warn"),
        "raw_truck": (72, "warn"),
        "raw_menu_item": (-0.5, "pass"),
        "raw_location": (None, "error"),
        "raw_order_line": (None, "error"),
    }


def test_hashed_keys_are_shuffled_as_binary_and_preserve_string_equality(spark):
    key = "00ff" * 8
    df = create_literal_df(
        spark, zip([key, key, key.upper(), f"{key}\n", key[1:]]), "key STRING"
    )
    duplicates_df = checks.find_failing_values([checks.unique("t", "key")], {"t": df})
    assert (
        "unhex"
        in get_physical_plan(duplicates_df).partition("Exchange hashpartitioning")[2]
    )
    assert collect_multiset(duplicates_df, "failing_value", "occurrences") == {
        (key, 2): 1
    }


def test_eager_and_lazy_checks_return_same_counts(tables):
    all_checks = [
        checks.not_null("t", "id"),
        checks.unique("empty", "id"),
        checks.unique("t", "id"),
        checks.unique("parent", "id"),
        checks.unique("t", "code"),
        checks.unique("t", "code").where("is_current IS NOT TRUE"),
        checks.unique_combination("t", "id", "code"),
        checks.relationship("t", "id", "parent"),
    ]
    for suite in (all_checks, all_checks[1:2]):
        assert collect_multiset(
            checks.run_checks_eagerly(suite, tables)
        ) == collect_multiset(checks.run_checks(suite, tables))


def test_values_are_shuffled_only_for_keys_with_duplicates(spark, monkeypatch):
    df = spark.range(-100, 100).selectExpr(
        "id", "md5(string(id)) AS key", "least(id, 97) AS tripled"
    )
    aggregated_exprs = set()
    original_failing_sums = checks._failing_sums

    def spy_failing_sums(suite, tables):
        aggregated_exprs.update(check.tallies[0].value for check in suite)
        return original_failing_sums(suite, tables)

    monkeypatch.setattr(checks, "_failing_sums", spy_failing_sums)
    result_df = checks.run_checks_eagerly(
        [checks.unique("t", name) for name in df.columns], {"t": df}
    )
    assert collect_as_dict(result_df, "column_name", "failing_rows") == {
        "id": 0,
        "key": 0,
        "tripled": 3,
    }
    assert aggregated_exprs.intersection(df.columns) == {"tripled"}
