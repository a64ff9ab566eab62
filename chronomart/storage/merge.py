"""Merge-on-read upserts and deletes whose cost scales with the change size rather than the table size.

A merged table consists of partitioned base rows and a delta. A merge never modifies the base rows. It
rewrites the delta rows and the tombstones, which list the base keys that were replaced or deleted.
Compaction applies the delta to the base, rewriting only the partitions that contain tombstoned rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from chronomart.operators.bitmaps import count_rows_and_ids
from chronomart.operators.joins import IdFilter, build_exclusion_filter
from chronomart.operators.sizing import can_broadcast, estimate_input_bytes, is_small
from chronomart.session import map_concurrently, run_concurrently, union_all
from chronomart.storage.scratch import materialize, new_scratch_path
from chronomart.storage.table import MergeDelta, Table, TableVersion


class InvalidBatchError(ValueError):
    """Raised when merging a batch would corrupt the table."""


@dataclass(frozen=True)
class StagedMerge:
    """An unpublished table version produced by a merge, with the rows it `added` and `removed`."""

    version: TableVersion
    added: DataFrame
    _before: TableVersion | None = None
    _outgoing: DataFrame | None = None

    @cached_property
    def removed(self) -> DataFrame:
        if self._before is None:
            return self.added.limit(0)
        return self._before.read_narrowed(_build_key_filter(self._outgoing))


def stage_merge(
    table: Table,
    batch_df: DataFrame,
    key: str | Sequence[str],
    part: Column,
    *,
    delete: DataFrame | None = None,
    verify_keys: bool = True,
    **notes,
) -> StagedMerge:
    """Stage a version that removes the keys in `delete` and then upserts `batch_df` on `key`.

    The key is an integer ID, optionally followed by more columns. The batch is evaluated once. New
    columns are added to the table schema and are null in existing rows. A batch with null or duplicate
    keys is rejected; callers that have just grouped by the key can skip this check with
    `verify_keys=False`. An empty batch rewrites nothing.

    The table is first compacted, partitioned by `part`, once the cumulative cost of copying delta rows
    reaches the cost of compaction. This keeps merges and reads cheap without explicit compaction.
    """
    key, current = [key] if isinstance(key, str) else list(key), table.current()
    if current is None:
        initial_version = table.stage(batch_df, part=part, **notes)
        if verify_keys:
            validate_unique_key(initial_version.read(), key)
        return StagedMerge(initial_version, initial_version.read())

    schema = _merge_schemas(current.schema, batch_df.schema)
    staged_batch, delete_key_dfs = run_concurrently(
        table.spark,
        lambda: table.stage(batch_df),
        lambda: [] if delete is None else [materialize(delete.select(*key).distinct())],
    )
    added_df = staged_batch.read()
    changed_keys_df = union_all([added_df.select(*key), *delete_key_dfs])
    merged = replace(
        current,
        number=staged_batch.number,
        schema=schema,
        notes={**current.notes, **notes},
    )
    if changed_keys_df.isEmpty():
        return StagedMerge(merged, added_df)
    if merged.recent and (list(merged.recent.key) != key or _should_compact(merged)):
        merged = compact_version(merged, part)
    delta, _ = run_concurrently(
        table.spark,
        lambda: _build_next_delta(merged, staged_batch, changed_keys_df),
        lambda: verify_keys and validate_unique_key(added_df, key),
    )
    return StagedMerge(
        replace(merged, recent=delta), added_df, current, changed_keys_df
    )


def compact_version(version: TableVersion, part: Column) -> TableVersion:
    """Compact the delta into the base. A table not yet partitioned by `part` is rewritten in full."""
    table, spark = version.table, version.table.spark
    if version.recent is None:
        return version
    if not version.is_divided_by(part):
        return replace(
            table.stage(version.read(), part=part),
            number=version.number,
            notes=version.notes,
        )

    def rewrite_partition(name: str) -> str:
        return table.write_part(
            name,
            build_exclusion_filter(staged_tombstones.read([name]).drop("home"))(
                version.read([name])
            ),
        )

    # Each partition is filtered by its own tombstones, which for old partitions are few enough to broadcast.
    obsolete_df = _build_key_filter(version.replaced_keys())(version.settled_rows())
    tombstones_df = obsolete_df.select(*version.recent.key, part.alias("home"))
    staged_tombstones = Table(spark, new_scratch_path(spark)).stage(
        tombstones_df, part=F.col("home")
    )
    rewritten_dirs, new_dirs = run_concurrently(
        spark,
        lambda: map_concurrently(spark, rewrite_partition, staged_tombstones.parts),
        lambda: table.stage(version.recent_rows(), part=part).folders,
    )
    unchanged_dirs = version.folders_outside(staged_tombstones.parts)
    return replace(
        version, folders=(*unchanged_dirs, *rewritten_dirs, *new_dirs), recent=None
    )


def compact_table(table: Table, part: Column) -> None:
    """Compact a table's delta into its partitions and publish it. Readers see the same rows throughout."""
    if (current := table.current()) and current.recent:
        replace(compact_version(current, part), number=current.number + 1).publish()


def get_column_max(version: TableVersion, column: str):
    """Return a column's maximum, skipping the tombstone join if the maximum is in the delta."""
    if version.recent:
        base_df = version.settled_rows().selectExpr(
            f"{column} AS value", "NULL AS recent"
        )
        values_df = base_df.union(version.recent_rows().select(column, column))
        overall_max, delta_max = values_df.agg(F.max("value"), F.max("recent")).first()
        if overall_max == delta_max:
            return overall_max
    return version.read().agg(F.max(column)).first()[0]


def validate_unique_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise InvalidBatchError if any key is duplicated or contains a null."""
    if len(key) == 1 and isinstance(df.schema[key[0]].dataType, IntegralType):
        counts = count_rows_and_ids(df, key[0]).first()
        if counts.rows == counts.ids:
            return
    has_null = " OR ".join(f"{name} IS NULL" for name in key)
    invalid_keys_df = df.groupBy(*key).count().where(f"count > 1 OR {has_null}")
    invalid_count, example = invalid_keys_df.selectExpr(
        "count(*)", f"min({key[0]})"
    ).first()
    if invalid_count:
        raise InvalidBatchError(
            f"{invalid_count} repeated or null values of {', '.join(key)}, such as {example!r}"
        )


def _should_compact(version: TableVersion) -> bool:
    """Return whether the delta is no longer small and its cumulative copied bytes reach the base size."""
    threshold_reached = version.recent.copied_bytes >= estimate_input_bytes(
        version.settled_rows()
    )
    return threshold_reached and not is_small(version.recent_rows())


def _build_next_delta(
    version: TableVersion, staged_batch: TableVersion, changed_keys_df: DataFrame
) -> MergeDelta:
    """Build a delta from the batch, the retained delta rows and tombstones for all obsolete base keys."""
    table = version.table
    key = tuple(changed_keys_df.columns)
    previous_delta = version.recent
    tombstones_df = _build_key_filter(changed_keys_df)(
        version.settled_rows().select(*key)
    )
    if previous_delta is None:
        return MergeDelta(
            key,
            staged_batch.folders,
            table.stage(tombstones_df).folders,
            copied_bytes=0,
        )
    retained_delta, staged_tombstones = run_concurrently(
        table.spark,
        lambda: table.stage(
            build_exclusion_filter(changed_keys_df)(version.recent_rows())
        ),
        lambda: table.stage(tombstones_df.union(version.replaced_keys()).distinct()),
    )
    copied_bytes = previous_delta.copied_bytes + estimate_input_bytes(
        retained_delta.read()
    )
    return MergeDelta(
        key,
        (*retained_delta.folders, *staged_batch.folders),
        staged_tombstones.folders,
        copied_bytes,
    )


def _build_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter on the keys. If too large to broadcast, prefilter by ID to shuffle less."""
    if can_broadcast(keys_df):
        return lambda df: df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    id_filter = IdFilter(keys_df, keys_df.columns[0])
    if len(keys_df.columns) == 1:
        return id_filter.apply
    return lambda df: id_filter.apply(df).join(keys_df, keys_df.columns, "left_semi")


def _merge_schemas(table_schema: StructType, batch_schema: StructType) -> StructType:
    for field in batch_schema:
        if field.name in table_schema.names:
            table_type = table_schema[field.name].dataType.simpleString()
            batch_type = field.dataType.simpleString()
            if table_type != batch_type:
                raise InvalidBatchError(
                    f"{field.name} is stored as {table_type}, not {batch_type}"
                )
    return StructType(
        [
            *table_schema,
            *(field for field in batch_schema if field.name not in table_schema.names),
        ]
    )
