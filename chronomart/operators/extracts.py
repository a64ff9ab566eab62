"""Update an SCD Type 2 history from a full source extract, inferring deletes from missing keys."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.clock import END_OF_TIME, timestamp_literal
from chronomart.functions.keys import surrogate_key
from chronomart.operators.history import RUN_TIME, DeletePolicy, SnapshotConfig, is_open


def create_empty_history(extract: DataFrame, config: SnapshotConfig) -> DataFrame:
    """Create an empty history to compare with a source's first extract."""
    metadata_columns = {
        "version_id": F.lit(""),
        "valid_from": timestamp_literal(END_OF_TIME),
        "valid_to": timestamp_literal(END_OF_TIME),
        "is_deleted": F.lit(False),
    }
    return extract.limit(0).withColumns(metadata_columns).select(*config.columns)


def compare_extract(
    latest_versions: DataFrame,
    extract: DataFrame,
    config: SnapshotConfig,
    run_time: datetime,
) -> DataFrame:
    """Compare an extract with the latest version of each key to detect changes.

    Returns one row per key with the existing version (`stored`), the incoming row (`offered`), a
    `needs_version` flag, and a rejection reason (`refusal`) if the row would corrupt the history.
    """
    key = config.key
    attributes = ", ".join(config.attributes)
    incoming = (
        extract.withColumn(RUN_TIME, timestamp_literal(run_time))
        .groupBy(key)
        .agg(
            F.count("*").alias("copies"),
            F.expr(
                f"min(struct({attributes}, {config.starts_at} AS valid_from)) AS offered"
            ),
        )
    )
    if config.on_delete is not DeletePolicy.TOMBSTONE:
        latest_versions = latest_versions.withColumn("is_deleted", F.lit(False))
    stored = latest_versions.select(
        key,
        (is_open() & ~F.col("is_deleted")).alias("is_live"),
        F.expr(f"struct({attributes}, valid_from, valid_to, is_deleted) AS stored"),
    )
    change_conditions = [
        f"offered.{name} IS DISTINCT FROM stored.{name}" for name in config.compare
    ]
    has_changed = (
        " OR ".join(change_conditions)
        or "(offered.valid_from > stored.valid_from) IS TRUE"
    )
    rejection_reason = (
        F.when(F.expr("copies > 1"), "repeated key")
        .when(F.expr("NOT needs_version"), None)
        .when(F.expr("offered.valid_from IS NULL"), "no start time")
        .when(
            F.expr("offered.valid_from <= stored.valid_from"),
            "not after the latest version",
        )
        .when(
            ~is_open("stored.valid_to")
            & F.expr("offered.valid_from < stored.valid_to"),
            "inside a closed version",
        )
    )
    return (
        stored.join(incoming, key, "full")
        .selectExpr(
            "*",
            f"offered IS NOT NULL AND (is_live IS NOT TRUE OR {has_changed}) AS needs_version",
        )
        .withColumn("refusal", rejection_reason)
    )


def apply_comparison(
    comparison: DataFrame, config: SnapshotConfig, run_time: datetime
) -> DataFrame:
    """Return the rows that replace each key's latest version, flagged with `is_latest_version`."""
    run_ts = timestamp_literal(run_time)
    end_of_time = timestamp_literal(END_OF_TIME)
    stored = F.col("stored")
    is_accepted = F.expr("needs_version AND refusal IS NULL")
    # A version starting at or after the run time can't be closed yet. A later run will detect the delete.
    is_hard_deleted = F.expr("offered IS NULL AND is_live") & (
        stored.valid_from < run_ts
    )

    new_version = (
        F.col("offered")
        .withField("valid_to", end_of_time)
        .withField("is_deleted", F.lit(False))
    )
    successor = F.when(is_accepted, new_version)
    new_valid_to = F.when(
        is_accepted & is_open("stored.valid_to"), F.col("offered.valid_from")
    )
    if config.on_delete is not DeletePolicy.IGNORE:
        new_valid_to = new_valid_to.when(is_hard_deleted, run_ts)
    if config.on_delete is DeletePolicy.TOMBSTONE:
        tombstone = stored.withField("valid_from", run_ts).withField(
            "is_deleted", F.lit(True)
        )
        successor = successor.when(is_hard_deleted, tombstone)

    return (
        comparison.select(
            config.key,
            stored.withField(
                "valid_to", F.coalesce(new_valid_to, "stored.valid_to")
            ).alias("earlier"),
            successor.alias("later"),
        )
        .selectExpr(
            config.key,
            "inline(array(struct(earlier AS version, later IS NULL AS is_latest_version),"
            " struct(later AS version, true AS is_latest_version)))",
        )
        .where("version IS NOT NULL")
        .select(config.key, "version.*", "is_latest_version")
        .withColumn("version_id", surrogate_key(config.key, "valid_from"))
        .select(*config.columns, "is_latest_version")
    )


def with_run_action(
    history_before: DataFrame, history_after: DataFrame, key: str
) -> DataFrame:
    """Add a `run_action` column to `history_after` describing how the run affected each version."""
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    previous_intervals = history_before.selectExpr(
        key, "valid_from", "valid_to AS end_before"
    )
    action_expr = """
        CASE WHEN end_before IS NULL THEN 'opened'
             WHEN end_before = valid_to THEN 'kept'
             WHEN successor IS NULL THEN 'invalidated'
             ELSE 'superseded' END AS run_action"""
    return (
        history_after.withColumn("successor", next_valid_from)
        .join(previous_intervals, [key, "valid_from"], "left")
        .selectExpr(*history_after.columns, action_expr)
    )
