"""Many-to-one joins that handle data skew, where one key holds a large share of the rows."""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.operators.bitmaps import bit_mask_expr, block_index_expr
from chronomart.operators.sizing import can_broadcast, estimate_input_bytes, is_small
from chronomart.session import create_literal_df
from chronomart.storage.scratch import materialize

SALT_COLUMN = "_salt"

# Target sample size and minimum sampling fraction for hot key detection.
PROFILE_BYTES = 1024 * 1024
MIN_PROFILE_FRACTION = 0.001
# Profiling takes about as long as this many small tasks, so it is not worthwhile for smaller inputs.
PROFILE_COST_TASKS = 4
# A key is hot above half an average shuffle partition. Each salt bucket targets an eighth of a partition.
HOT_KEY_LOAD_THRESHOLD = 0.5
SALT_BUCKET_LOAD = 0.125

# Maximum number of bitmaps to broadcast for an id set. Each bitmap covers 64 consecutive ids.
MAX_BROADCAST_IDS = 4_000_000


def hot_keys(rows: DataFrame, key: str) -> dict:
    """Map each key that would overload a task, including null, to the number of salt buckets it needs.

    There are at most two hot keys per shuffle partition. The estimate only affects partitioning,
    never the result of a join.
    """
    if is_small(rows, tasks=PROFILE_COST_TASKS):
        return {}
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(
        1.0,
        max(MIN_PROFILE_FRACTION, PROFILE_BYTES / max(1, estimate_input_bytes(rows))),
    )
    top_counts = (
        rows.sample(fraction, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("size"), F.grouping(key).alias("is_total"))
        .orderBy(F.desc("size"), F.desc("is_total"))
        .take(1 + math.ceil(num_partitions / HOT_KEY_LOAD_THRESHOLD))
    )
    loads = {
        row[key]: row.size / top_counts[0].size * num_partitions
        for row in top_counts[1:]
    }
    return {
        value: math.ceil(load / SALT_BUCKET_LOAD)
        for value, load in loads.items()
        if load > HOT_KEY_LOAD_THRESHOLD
    }


def repartition_unless_skewed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by key once so that later steps can reuse the partitioning, unless a key is hot.

    With a hot key, each step does its own partial aggregation and shuffles on a finer grouping.
    """
    return rows if hot_keys(rows, key) else rows.repartition(key)


def salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    profile: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a shuffle join on `key`, and return them with the join keys.

    The `rows` of a hot key are assigned to salt buckets by a hash of `spread_by`, which is deterministic
    across task retries, and its `table` rows are replicated to every bucket. Without hot keys, both
    sides are returned unchanged and keep their existing partitioning.

    `profile` is a cheaper DataFrame to sample than `rows`, with a similar key distribution, such as
    the upstream feed. It is used only if it has the key column.
    """
    use_profile = profile is not None and key in profile.columns
    bucket_counts = hot_keys(profile if use_profile else rows, key)
    if not bucket_counts:
        return rows, table, [key]
    key_type = rows.schema[key].dataType.simpleString()
    hot_keys_df = create_literal_df(
        rows.sparkSession, bucket_counts.items(), f"_hot {key_type}, _slices INT"
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(F.broadcast(hot_keys_df), F.expr(f"{key} <=> _hot"), "left")
        return joined_df.withColumn(SALT_COLUMN, F.expr(salt_sql)).drop(
            "_hot", "_slices"
        )

    return (
        add_salt(
            rows, f"CAST(pmod(xxhash64({spread_by}), coalesce(_slices, 1)) AS INT)"
        ),
        add_salt(table, "explode(sequence(0, coalesce(_slices, 1) - 1))"),
        [key, SALT_COLUMN],
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str,
    profile: DataFrame | None = None,
    how: str = "left",
    also: Sequence[str] = (),
) -> DataFrame:
    """Join two large DataFrames on `key` and the `also` columns, salting the keys that are hot in `rows`."""
    rows, table, join_keys = salt_hot_keys(rows, table, key, spread_by, profile)
    return rows.join(table, [*join_keys, *also], how).drop(SALT_COLUMN)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str,
    profile: DataFrame | None = None,
    how: str = "left",
    also: Sequence[str] = (),
) -> DataFrame:
    """Join a lookup `table` with one row per key. Broadcast it if small, otherwise use a salted join."""
    if can_broadcast(table):
        return rows.join(F.broadcast(table), [key, *also], how)
    return salted_join(
        rows, table, key, spread_by=spread_by, profile=profile, how=how, also=also
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast `table` if it is small. Use when the other join side has no hot keys, e.g. an aggregate."""
    return F.broadcast(table) if can_broadcast(table) else table


class IdFilter:
    """Filters large tables during the scan to include or exclude an exact set of integer ids.

    The set is broadcast as one 64-bit bitmap per non-empty block of 64 ids. This fits `max_ids` ids however
    sparse they are, and up to 64 times as many dense ids, such as those of a day's new rows. Only a set
    with more than `max_ids` blocks falls back to a shuffle join.
    """

    def __init__(self, ids: DataFrame, column: str, max_ids: int = MAX_BROADCAST_IDS):
        self._column, self._listed = column, None
        block = block_index_expr(column)
        mask = bit_mask_expr(column)
        self._is_marked = F.expr(f"{block} = _block AND ({mask} & _bits) <> 0")
        non_null_df = ids.select(column).dropna()
        self._blocks = non_null_df.groupBy(F.expr(block).alias("_block")).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
        if not can_broadcast(ids):
            self._blocks = materialize(self._blocks)
            if self._extent[0] > max_ids:
                self._listed = materialize(non_null_df.distinct())

    @cached_property
    def _extent(self) -> tuple[int, int | None, int | None]:
        return self._blocks.selectExpr(
            "count(*)", "min(_block) * 64", "max(_block) * 64 + 63"
        ).first()

    def apply(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        if not can_broadcast(rows):
            # When ids increase over time, a range predicate lets the scan skip older row groups.
            rows = rows.where(F.col(self._column).between(*self._extent[1:]))
        return self._join(rows, "left_semi")

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is null or not in the set."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if self._listed is None:
            return rows.join(F.broadcast(self._blocks), self._is_marked, how)
        joined_df = salted_join(
            rows, self._listed, self._column, spread_by=", ".join(rows.columns), how=how
        )
        return joined_df.select(*rows.columns)


def build_exclusion_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that anti-joins against `keys_df`: an integer id plus any other key columns."""
    if len(keys_df.columns) == 1 and not can_broadcast(keys_df):
        return IdFilter(keys_df, keys_df.columns[0]).exclude
    return lambda rows: rows.join(
        broadcast_if_small(keys_df), keys_df.columns, "left_anti"
    )
