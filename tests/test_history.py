from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from chronomart.functions.clock import END_OF_TIME
from chronomart.models import snapshots
from chronomart.models.catalog import Models
from chronomart.operators.extracts import with_run_action
from chronomart.operators.history import (
    RUN_TIME,
    DeletePolicy,
    build_continuous_versions,
)
from chronomart.plans.build import LAYERS, SNAPSHOTS, run_warehouse
from chronomart.plans.snapshots import (
    LATEST_PARTITION,
    StaleExtractError,
    advance_from_extract,
    advance_from_feed,
    scrub_erased_customers,
)
from chronomart.streaming.customers import TRACKED_COLUMNS
from tests.support import (
    Business,
    assert_matches_sql,
    collect_multiset,
    collect_as_dict,
    march,
)

STRATEGIES = {
    "compare": snapshots.CUSTOMERS,
    "tombstones": snapshots.CUSTOMERS_WITH_TOMBSTONES,
    "all columns": snapshots.CUSTOMERS_ON_ALL_COLUMNS,
    "change time": replace(snapshots.CUSTOMERS, compare=()),
}
COMPARED_COLUMNS = ("customer_id", "city", "phone", "valid_from", "valid_to")


def simulate_daily_snapshots(changes, snapshot):
    """Compute the expected SCD Type 2 history by snapshotting the source once a day."""
    history, changes = {}, sorted(
        changes, key=lambda change: (change["_loaded_at"], change["_seq"])
    )
    for run_time in (march(day, 7) for day in range(-31, 14)):
        latest_by_key = {
            change["customer_id"]: change
            for change in changes
            if change["_loaded_at"] <= run_time
        }
        for key, row in latest_by_key.items():
            versions = history.setdefault(key, [])
            is_open = bool(versions) and versions[-1]["valid_to"] == END_OF_TIME
            active = (
                versions[-1] if is_open and not versions[-1]["is_deleted"] else None
            )
            valid_from = (
                run_time if snapshot.starts_at == RUN_TIME else row["_loaded_at"]
            )
            if row["_op"] == "D":
                if active and snapshot.on_delete is DeletePolicy.TOMBSTONE:
                    versions.append(active | dict(valid_from=run_time, is_deleted=True))
                if active and snapshot.on_delete is not DeletePolicy.IGNORE:
                    active["valid_to"] = run_time
            elif not active or any(
                active.get(c) != row.get(c) for c in snapshot.compare or ["_loaded_at"]
            ):
                if versions and not active and not snapshot.compare:
                    valid_from = run_time
                if is_open:
                    versions[-1]["valid_to"] = valid_from
                versions.append(
                    row
                    | dict(
                        valid_from=valid_from, valid_to=END_OF_TIME, is_deleted=False
                    )
                )
    return Counter(
        tuple(map(version.get, COMPARED_COLUMNS))
        for versions in history.values()
        for version in versions
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_incremental_catch_up_matches_daily_snapshots(
    spark, warehouse, tmp_path, strategy
):
    business = Business()
    snapshot = STRATEGIES[strategy]
    business.churn_customers(seed=3)
    changes_df = business.sources(spark, tmp_path)["raw_customer"]
    for run_time in (march(4, 7), march(8, 7), None):
        history = advance_from_feed(
            warehouse["history"], changes_df, snapshot, run_time
        )
    assert collect_multiset(
        history.read(), *COMPARED_COLUMNS
    ) == simulate_daily_snapshots(business.rows["raw_customer"], snapshot)


def test_run_extends_stored_history_using_only_new_changes(spark, warehouse, tmp_path):
    business, table = Business(), warehouse["history"]
    business.customer(1, march(1), city="Brill")
    business.customer(1, march(2), city="Corby")
    changes_df = business.sources(spark, tmp_path)["raw_customer"]
    first = advance_from_feed(table, changes_df, snapshots.CUSTOMERS, march(1, 7))
    second = advance_from_feed(
        table, changes_df.where("city = 'Corby'"), snapshots.CUSTOMERS, march(2, 7)
    )

    expected_valid_to = {"Ashby": march(1), "Brill": march(2), "Corby": END_OF_TIME}
    assert collect_as_dict(second.read(), "city", "valid_to") == expected_valid_to
    assert set(first.folders_outside([LATEST_PARTITION])) < set(second.folders)
    assert (
        advance_from_feed(table, changes_df, snapshots.CUSTOMERS, march(2, 7)).number
        == second.number
    )


def test_truck_is_versioned_only_when_updated_at_advances(spark, tmp_path):
    business = Business()
    for day, name, updated_at in [
        (1, "same", march(-30)),
        (2, "none", None),
        (3, "back", march(-40)),
    ]:
        business.write(
            "raw_truck", 1, march(day), truck_name=name, updated_at=updated_at
        )
    business.write(
        "raw_truck", 1, march(4), truck_name="later", updated_at=march(3, 20)
    )
    business.delete("raw_truck", 1, march(5))
    history_df = Models(business.sources(spark, tmp_path)).snapshot_trucks
    assert collect_as_dict(history_df, "truck_name", "valid_to") == {
        "Ladle": march(3, 20),
        "later": END_OF_TIME,
    }


def test_continuous_versions_match_sql_for_hot_key(spark, tmp_path, at_both_sizes):
    business = Business()
    business.churn_customers(seed=4)
    versions_df = build_continuous_versions(
        business.sources(spark, tmp_path)["raw_customer"],
        "customer_id",
        TRACKED_COLUMNS,
    )
    assert_matches_sql(versions_df.toArrow(), "stream_customer_history", tmp_path)


def test_extract_merge_rejects_only_rows_that_would_corrupt_history(
    spark, warehouse, tmp_path
):
    business = Business()
    for key in range(2, 9):
        business.customer(key, march(1), city="Ashby")
    business.delete("raw_customer", 7, march(2))
    business.delete("raw_customer", 8, march(2))
    incoming_rows = [
        *((key, march(3)) for key in (2, 4, 4, 8)),
        (5, None),
        (6, march(1)),
        (7, march(2)),
    ]
    business.rows["customer_extract"] = [
        dict(customer_id=1, city="Ashby", loyalty_tier="BRONZE", phone="untracked"),
        *(
            dict(customer_id=key, city="Brill", _loaded_at=loaded_at)
            for key, loaded_at in incoming_rows
        ),
    ]
    sources = business.sources(spark, tmp_path)
    before = advance_from_feed(
        warehouse["h"], sources["raw_customer"], snapshots.CUSTOMERS
    )
    run_args = (
        warehouse,
        "h",
        sources["customer_extract"],
        snapshots.CUSTOMERS,
        march(3, 7),
    )
    after = advance_from_extract(*run_args)

    actions_df = with_run_action(before.read(), after.read(), "customer_id").where(
        "run_action <> 'kept'"
    )
    assert sorted(
        collect_multiset(actions_df, "customer_id", "run_action", "valid_to").elements()
    ) == [
        (2, "opened", END_OF_TIME),
        (2, "superseded", march(3)),
        (3, "invalidated", march(3, 7)),
        (8, "opened", END_OF_TIME),
    ]
    assert collect_as_dict(
        warehouse.audit("h_refused").read(), "customer_id", "refusal"
    ) == {
        4: "repeated key",
        5: "no start time",
        6: "not after the latest version",
        7: "inside a closed version",
    }
    assert advance_from_extract(*run_args).number == after.number


def test_extracts_alone_maintain_history_with_tombstones(spark, warehouse, tmp_path):
    business = Business()
    snapshot = snapshots.CUSTOMERS_WITH_TOMBSTONES
    business.delete("raw_customer", 1, march(2))
    business.customer(1, march(3), city="Ashby")
    sources = business.sources(spark, tmp_path)
    for run_time in (march(1, 7), march(2, 7), march(3, 7)):
        extract_df = sources.at(run_time).current("raw_customer")
        history = advance_from_extract(warehouse, "h", extract_df, snapshot, run_time)
    assert collect_multiset(
        history.read(), *COMPARED_COLUMNS
    ) == simulate_daily_snapshots(business.rows["raw_customer"], snapshot)


def test_scrub_removes_pii_from_snapshot_except_for_reinserted_customers(
    spark, warehouse, tmp_path
):
    business = Business()
    table = warehouse["snapshot_customers"]
    business.customer(2, march(1), first_name="Bex")
    business.delete("raw_customer", 1, march(2))
    business.delete("raw_customer", 2, march(2))
    business.customer(2, march(3), first_name="Bex")
    changes_df = business.sources(spark, tmp_path)["raw_customer"]
    advance_from_feed(table, changes_df, snapshots.CUSTOMERS)
    scrub_erased_customers(warehouse)
    advance_from_feed(table, changes_df, snapshots.CUSTOMERS, march(9, 7))
    versions = collect_multiset(table.read(), "customer_id", "first_name", "city")
    assert versions == {(1, None, "Ashby"): 1, (2, "Bex", None): 2}


def test_scrub_removes_erased_postal_code_from_all_published_files(
    spark, warehouse, tmp_path
):
    business = Business()
    business.customer(1, march(0), postal_code="KEPT-1")
    business.customer(2, march(0), postal_code="GONE-2")
    business.sale(1, march(1, 12), march(2))
    business.sale(2, march(1, 12), march(2), customer_id=2)
    business.delete("raw_customer", 2, march(3))
    run_warehouse(business.sources(spark, tmp_path), warehouse, run_id=1)
    scrub_erased_customers(warehouse)

    lines_df = warehouse["fct_order_lines"].read()
    assert collect_as_dict(
        lines_df, "customer_postal_code_at_order", "line_gross_revenue"
    ) == {"KEPT-1": 5, None: 5}
    for name in (*SNAPSHOTS, *LAYERS["MART"]):
        assert not any(
            "GONE-2" in str(pq.read_table(path).to_pylist())
            for path in warehouse[name].read().inputFiles()
        )


def test_extract_never_closes_version_before_valid_from(spark, warehouse, tmp_path):
    business, table = Business(), warehouse["h"]
    business.customer(1, march(5), city="Brill")
    business.rows["customer_extract"] = [dict(customer_id=2, _loaded_at=march(9))]
    sources = business.sources(spark, tmp_path)
    extract_df = sources["customer_extract"]
    before = advance_from_feed(table, sources["raw_customer"], snapshots.CUSTOMERS)
    with pytest.raises(StaleExtractError):
        advance_from_extract(
            warehouse, "h", extract_df, snapshots.CUSTOMERS, march(3, 7)
        )
    assert table.current().number == before.number

    advance_from_extract(warehouse, "h", extract_df, snapshots.CUSTOMERS, march(6, 7))
    advance_from_extract(
        warehouse, "h", extract_df.limit(0), snapshots.CUSTOMERS, march(7, 7)
    )
    assert table.read().where("valid_to <= valid_from").isEmpty()
