import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chronomart.session import create_literal_df
from chronomart.storage.merge import (
    InvalidBatchError,
    get_column_max,
    compact_table,
    stage_merge,
)
from chronomart.storage.scratch import new_scratch_path
from chronomart.storage.table import NotPublishedError
from chronomart.storage.warehouse import Warehouse
from tests.support import collect_multiset, collect_as_dict


def merge(table, rows, schema="id INT, month INT", **options):
    return stage_merge(
        table,
        create_literal_df(table.spark, rows, schema),
        "id",
        F.col("month"),
        **options
    )


def test_staged_version_is_visible_only_after_publish(spark, warehouse):
    table = warehouse["numbers"]
    first_version = table.stage(spark.range(1))
    with pytest.raises(NotPublishedError):
        table.read()
    first_version.publish()
    second_version = table.stage(spark.range(2))
    conflicting_version = table.stage(spark.range(3))
    assert table.read().count() == 1
    second_version.publish()
    with pytest.raises(FileExistsError):
        conflicting_version.publish()
    assert (table.version(1).read().count(), table.read().count()) == (1, 2)
    assert len(table.unused_folders()) == 2
    assert Warehouse(spark, warehouse.root, "prod")["numbers"].current() is None


def test_merge_moves_rows_across_partitions_without_rewriting_unaffected_ones(
    spark, warehouse
):
    table = warehouse["facts"]
    before = merge(table, [(1, 1), (2, 2), (3, 2), (4, 3)]).version.publish()
    result = merge(
        table,
        [(2, 4), (5, 1)],
        delete=create_literal_df(spark, [(4,), (4,), (9,)], "id INT"),
    )
    after = result.version.publish()
    assert collect_as_dict(after.read(), "id", "month") == {1: 1, 2: 4, 3: 2, 5: 1}
    assert collect_as_dict(result.removed, "id", "month") == {2: 2, 4: 3}
    assert after.folders == before.folders

    compact_table(table, F.col("month"))
    compacted = table.current()
    assert compacted.recent is None and collect_multiset(
        compacted.read()
    ) == collect_multiset(after.read())
    assert collect_multiset(compacted.read(["1"]), "id") == {(1,): 1, (5,): 1}
    assert set(before.folders) & set(compacted.folders) == set(before.folders_in(["1"]))


def test_repeated_merges_match_reference_dict_and_auto_compact_when_large(
    spark, warehouse, as_if_large
):
    rng, table, expected, base_layouts = random.Random(2), warehouse["facts"], {}, set()
    for step in range(7):
        rows = {
            key: rng.randrange(2) for key in rng.sample(range(40), 8 if step else 30)
        }
        deleted_keys = rng.sample(range(40), 5)
        expected = {
            key: month for key, month in expected.items() if key not in deleted_keys
        } | rows
        version = merge(
            table,
            rows.items(),
            delete=create_literal_df(spark, zip(deleted_keys), "id INT"),
        ).version.publish()
        assert collect_as_dict(table.read(), "id", "month") == expected
        assert get_column_max(version, "id") == max(expected)
        base_layouts.add(tuple(version.folders))
    assert 1 < len(base_layouts) < 4
    active_folders = {
        path.removeprefix("file://").rpartition("/")[0]
        for path in table.read().inputFiles()
    }
    assert active_folders.isdisjoint(table.unused_folders())


def test_merge_leaves_no_duplicates_when_partitioning_changes(spark, warehouse):
    table = warehouse["facts"]
    table.stage(
        create_literal_df(spark, [(1, 2), (2, 1)], "id INT, month INT"),
        part=F.col("id"),
    ).publish()
    assert collect_multiset(merge(table, [(1, 3)]).version.publish().read()) == {
        (1, 3): 1,
        (2, 1): 1,
    }
    compact_table(table, F.col("month"))
    assert (
        collect_multiset(table.read())
        == collect_multiset(table.current().read(["1", "3"]))
        == {(1, 3): 1, (2, 1): 1}
    )


def test_merge_evolves_schema_of_unpartitioned_table(spark, warehouse):
    table = warehouse["facts"]
    table.replace(create_literal_df(spark, [(1, 1), (2, 2)], "id INT, month INT"))
    merge(table, [(2, 2, "new")], "id INT, month INT, note STRING").version.publish()
    merge(table, []).version.publish()
    assert collect_as_dict(table.read(), "id", "note") == {1: None, 2: "new"}


@pytest.mark.parametrize(
    "rows, schema",
    [
        ([(2, 1), (2, 2)], "id INT, month INT"),
        ([(None, 1)], "id INT, month INT"),
        ([("2", 1)], "id STRING, month INT"),
    ],
)
def test_merge_rejects_invalid_batch(warehouse, rows, schema):
    table = warehouse["facts"]
    merge(table, [(1, 1)]).version.publish()
    with pytest.raises(InvalidBatchError):
        merge(table, rows, schema)
    assert collect_multiset(table.read()) == {(1, 1): 1}


def test_rerun_replaces_only_its_own_audit_rows(spark, warehouse):
    for run_id, row_count in [(1, 1), (2, 5), (2, 2)]:
        warehouse.record("findings", run_id, spark.range(row_count))
    assert collect_multiset(warehouse.audit("findings").read(), "run_id") == {
        (1,): 1,
        (2,): 2,
    }
    assert warehouse.recorded("findings", 3) is None


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert new_scratch_path(configured_spark).startswith("hdfs:///shared/chronomart-")
