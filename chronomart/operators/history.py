"""SCD Type 2 history: build effective-dated versions of a source that is overwritten in place.

A snapshot reads its source once a day. The state of one key at one run is an *observation*, and
versions are derived by comparing consecutive observations. Changes are deduplicated to observations
before any window is applied, so each window partition holds at most one row per run, however often a
key changes. This also allows any number of missed runs to be backfilled in a single pass.
"""

from dataclasses import dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chronomart.functions.clock import (
    END_OF_TIME,
    START_OF_TIME,
    next_daily_run,
    timestamp_literal,
)
from chronomart.functions.keys import surrogate_key
from chronomart.operators.changes import latest_changes
from chronomart.operators.joins import IdFilter, repartition_unless_skewed
from chronomart.operators.sizing import is_small
from chronomart.operators.windows import with_lead, with_lag

RUN_TIME = "_seen_at"


class DeletePolicy(Enum):
    """How a run handles the open version of a key that was deleted from the source."""

    IGNORE = "leave it open"
    INVALIDATE = "end it at the run time"
    TOMBSTONE = "end it, and open a copy marked is_deleted"


@dataclass(frozen=True)
class SnapshotConfig:
    """SCD Type 2 configuration for one source.

    A version holds the `attributes` and starts at the timestamp in the `starts_at` column, which may be
    RUN_TIME. A key has changed when any `compare` column differs. If `compare` is empty, `starts_at`
    is treated as the source's update timestamp, and a key has changed when that timestamp advances.
    """

    key: str
    attributes: tuple[str, ...]
    starts_at: str
    compare: tuple[str, ...] = ()
    on_delete: DeletePolicy = DeletePolicy.IGNORE

    @property
    def columns(self) -> list[str]:
        """The columns of the history table."""
        flag_columns = (
            ["is_deleted"] if self.on_delete is DeletePolicy.TOMBSTONE else []
        )
        return [
            self.key,
            *self.attributes,
            "version_id",
            "valid_from",
            "valid_to",
            *flag_columns,
        ]


def build_snapshot_versions(
    changes: DataFrame,
    snapshot: SnapshotConfig,
    last_run_time: datetime | None = None,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Build daily snapshot versions from a change feed, flagged with `is_latest_version`.

    `last_run_time` is the time of the final run if it is off schedule; no change may be later.
    To extend an existing history, pass the `latest` version of each key and only the changes loaded since.
    Those versions are also returned, closed where a change supersedes them. If `latest` is large and has
    integer keys, the versions of unchanged keys are not shuffled.
    """
    key = snapshot.key
    if latest is None:
        return _build_versions(
            repartition_unless_skewed(changes, key), snapshot, last_run_time, None
        )
    if is_small(latest) or not isinstance(latest.schema[key].dataType, IntegralType):
        return _build_versions(changes, snapshot, last_run_time, latest)
    changed_ids = IdFilter(changes, key)
    affected_df = changed_ids.apply(latest).unionByName(latest.where(F.isnull(key)))
    unchanged_df = changed_ids.exclude(latest.dropna(subset=key))
    unchanged_df = unchanged_df.withColumn(
        "version_id", surrogate_key(key, "valid_from")
    )
    versions_df = _build_versions(changes, snapshot, last_run_time, affected_df)
    return versions_df.unionByName(
        unchanged_df.selectExpr(*snapshot.columns, "true AS is_latest_version")
    )


def _build_versions(
    changes: DataFrame,
    snapshot: SnapshotConfig,
    last_run_time: datetime | None,
    latest: DataFrame | None,
) -> DataFrame:
    observations_df = _get_run_observations(changes, snapshot, last_run_time)
    if latest is not None:
        observations_df = observations_df.unionByName(
            _stored_sightings(latest, snapshot)
        )
    window = Window.partitionBy(snapshot.key).orderBy(RUN_TIME)
    transitions_df = _detect_changes(observations_df, snapshot, window)
    end_column = {
        "valid_to": F.coalesce(
            F.lead("valid_from").over(window), timestamp_literal(END_OF_TIME)
        )
    }
    if snapshot.on_delete is DeletePolicy.TOMBSTONE:
        is_new_delete = F.expr(f"is_deleted AND {RUN_TIME} IS NOT NULL")
        filled_attributes = {
            name: F.when(is_new_delete, F.lag(name).over(window)).otherwise(F.col(name))
            for name in snapshot.attributes
        }
        versions_df = transitions_df.withColumns(end_column | filled_attributes)
    else:
        versions_df = transitions_df.withColumns(end_column).where("NOT is_deleted")
    return versions_df.withColumns(
        {
            "version_id": surrogate_key(snapshot.key, "valid_from"),
            "is_latest_version": F.lead("valid_from").over(window).isNull(),
        }
    ).selectExpr(*snapshot.columns, "is_latest_version")


def _get_run_observations(
    changes: DataFrame, snapshot: SnapshotConfig, last_run_time: datetime | None
) -> DataFrame:
    """Return, for each run, the latest state of every key that changed since the previous run."""
    observed_at = next_daily_run("_loaded_at")
    if last_run_time is not None:
        observed_at = F.least(observed_at, timestamp_literal(last_run_time))
    observations_df = latest_changes(
        changes.withColumn(RUN_TIME, observed_at), snapshot.key, RUN_TIME
    )
    if snapshot.on_delete is DeletePolicy.IGNORE:
        observations_df = observations_df.where("_op <> 'D'")
    return observations_df.selectExpr(
        snapshot.key,
        *snapshot.attributes,
        RUN_TIME,
        f"if(_op = 'D', {RUN_TIME}, {snapshot.starts_at}) AS valid_from",
        "_op = 'D' AS is_deleted",
    ).where("valid_from IS NOT NULL")


def _stored_sightings(latest: DataFrame, snapshot: SnapshotConfig) -> DataFrame:
    """Convert stored versions to observations with a null run time, adding a delete for each closed one."""
    is_deleted_sql = (
        "is_deleted" if snapshot.on_delete is DeletePolicy.TOMBSTONE else "false"
    )
    observations_df = latest.selectExpr(
        snapshot.key,
        *snapshot.attributes,
        f"stack(2, NULL, valid_from, {is_deleted_sql}, valid_to, valid_to, true)"
        f" AS ({RUN_TIME}, valid_from, is_deleted)",
    )
    return observations_df.where(
        ~F.col(RUN_TIME).eqNullSafe(timestamp_literal(END_OF_TIME))
    )


def _detect_changes(
    observations_df: DataFrame, snapshot: SnapshotConfig, window: WindowSpec
) -> DataFrame:
    """Keep the stored versions and the observations in which a key is inserted, updated or deleted."""
    was_deleted = F.lag("is_deleted").over(window)
    if snapshot.compare:
        values = F.struct(*snapshot.compare)
        has_changed = ~values.eqNullSafe(F.lag(values).over(window))
    else:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        if snapshot.on_delete is not DeletePolicy.IGNORE:
            # A reinserted key may have an update timestamp earlier than its recorded deletion.
            is_reinserted = was_deleted & ~F.bool_and("is_deleted").over(
                preceding_window
            )
            valid_from = F.when(is_reinserted, F.col(RUN_TIME)).otherwise(
                F.col("valid_from")
            )
            observations_df = observations_df.withColumn("valid_from", valid_from)
        has_changed = F.col("valid_from") > F.max("valid_from").over(preceding_window)
    is_deleted = F.col("is_deleted")
    is_insert_or_delete = is_deleted != F.coalesce(was_deleted, F.lit(True))
    is_transition = (
        F.isnull(RUN_TIME) | is_insert_or_delete | (~is_deleted & has_changed)
    )
    return observations_df.withColumn("_turns", is_transition).where("_turns")


def build_continuous_versions(
    changes: DataFrame, key: str, tracked_columns: tuple[str, ...]
) -> DataFrame:
    """Build versions of `tracked_columns` at every load time, rather than once a day as a snapshot does.

    A delete closes the open version at its load time. The number of versions per key is unbounded
    here, so the windows are computed in time buckets.
    """
    states_df = latest_changes(changes, key, "_loaded_at").selectExpr(
        key,
        "_loaded_at AS valid_from",
        f"if(_op = 'D', NULL, struct({', '.join(tracked_columns)})) AS state",
    )
    lagged_df = with_lag(states_df, "previous", F.col("state"), key, "valid_from")
    transitions_df = lagged_df.where("state IS DISTINCT FROM previous").drop("previous")
    return (
        with_lead(transitions_df, "valid_to", F.col("valid_from"), key, "valid_from")
        .where("state IS NOT NULL")
        .withColumn("valid_to", F.coalesce("valid_to", timestamp_literal(END_OF_TIME)))
        .select(key, "state.*", "valid_from", "valid_to")
    )


def is_open(valid_to: str = "valid_to") -> Column:
    """Return a predicate that is true for versions that have not been closed."""
    return F.col(valid_to) == timestamp_literal(END_OF_TIME)


def annotate_versions(history_df: DataFrame, key: str) -> DataFrame:
    """Add per-key version numbers, status flags and `effective_from` to a snapshot's versions.

    `effective_from` is the start time for point-in-time joins with facts. It is backdated to START_OF_TIME
    for the first version, assuming that a key's first observed state also held before the snapshot began.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_current = is_open()
    numbered_df = history_df.withColumns(
        {
            "version_number": F.row_number().over(window),
            "is_current": is_current,
            "is_latest_version": F.lead("valid_from").over(window).isNull(),
            "is_deleted_in_source": ~F.max(is_current).over(unbounded_window),
        }
    )
    backdated_start = F.when(
        F.expr("version_number = 1"), timestamp_literal(START_OF_TIME)
    )
    return numbered_df.withColumn(
        "effective_from", F.coalesce(backdated_start, "valid_from")
    )
