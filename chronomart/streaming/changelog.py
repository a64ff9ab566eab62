"""Changelogs and state tables that let streaming jobs handle late and out-of-order changes."""

from dataclasses import replace

from pyspark.sql import DataFrame

from chronomart.operators.changes import latest_changes
from chronomart.operators.joins import IdFilter
from chronomart.plans.ingestion import load_month_partition
from chronomart.storage.merge import StagedMerge, stage_merge
from chronomart.storage.scratch import materialize
from chronomart.storage.table import Table

# Compact this many batches into one folder to limit the number of folders that readers open.
BATCHES_PER_FOLDER = 200


def append_batch(changelog: Table, rows: DataFrame, batch_id: int) -> DataFrame:
    """Append a batch to a changelog and return the stored rows. A retry overwrites the earlier attempt."""
    current = changelog.current()
    prior_batches = (
        [partition for partition in current.parts if partition != str(batch_id)]
        if current
        else []
    )
    if len(prior_batches) >= BATCHES_PER_FOLDER:
        changelog.stage(
            current.read(prior_batches), keep=current.folders_outside(prior_batches)
        ).publish()
    return changelog.replace_part(str(batch_id), rows)


def append_new_changes(
    changelog: Table, changes: DataFrame, key: str, batch_id: int
) -> DataFrame:
    """Deduplicate changes within and across batches, append the new ones, and return the stored rows."""
    new_df = changes.dropDuplicates([key, "_seq"])
    if current := changelog.current():
        new_df = materialize(new_df, changelog.spark)
        logged_df = replace(
            current, folders=current.folders_outside([str(batch_id)])
        ).read()
        new_df = new_df.join(
            IdFilter(new_df, key).apply(logged_df), [key, "_seq"], "left_anti"
        )
    return append_batch(changelog, new_df.select(*changes.columns), batch_id)


def stage_latest_changes(table: Table, changes: DataFrame, key: str) -> StagedMerge:
    """Stage an idempotent upsert of a batch into a table holding the latest change per key.

    Only changes newer than the stored one are merged. Deletes are kept as tombstones, so an older
    change that arrives late cannot restore a deleted row.
    """
    latest_df = latest_changes(changes, key)
    if current := table.current():
        latest_df = materialize(latest_df, table.spark)
        stored_df = current.read_narrowed(IdFilter(latest_df, key).apply)
        joined_df = latest_df.join(
            stored_df.selectExpr(key, "(_loaded_at, _seq) AS _stored"), key, "left"
        )
        latest_df = joined_df.where(
            "_stored IS NULL OR (_loaded_at, _seq) > _stored"
        ).drop("_stored")
    return stage_merge(table, latest_df, key, load_month_partition(), verify_keys=False)
