"""Source freshness checks: verify that each source was loaded recently enough for a build."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.clock import hours_between, timestamp_literal, in_time_range
from chronomart.operators.changes import current_rows
from chronomart.session import map_concurrently, create_literal_df
from chronomart.sources import schemas
from chronomart.sources.feeds import Sources

# Source age thresholds in hours, as (warn after, error after).
DEFAULT_THRESHOLD_HOURS = (36, 72)
THRESHOLD_HOURS_BY_FEED = {"raw_order_header": (30, 48)}


def check_freshness(sources: Sources, as_of: datetime) -> DataFrame:
    """Return each feed's freshness based on its latest current row. Deletes don't count as fresh data."""
    load_times = map_concurrently(
        sources.spark,
        lambda feed: _get_latest_current_load_time(sources, feed),
        schemas.FEEDS,
    )
    latest_loads_df = create_literal_df(
        sources.spark,
        [
            (
                feed,
                loaded_at,
                *THRESHOLD_HOURS_BY_FEED.get(feed, DEFAULT_THRESHOLD_HOURS),
            )
            for feed, loaded_at in zip(schemas.FEEDS, load_times)
        ],
        "source_table STRING, max_loaded_at TIMESTAMP_NTZ, warn_after_hours INT, error_after_hours INT",
    )
    age_hours = hours_between(F.col("max_loaded_at"), timestamp_literal(as_of))
    return latest_loads_df.withColumn("age_hours", age_hours).selectExpr(
        "source_table",
        "max_loaded_at",
        "age_hours",
        "warn_after_hours",
        "error_after_hours",
        """CASE WHEN age_hours <= warn_after_hours THEN 'pass'
                WHEN age_hours <= error_after_hours THEN 'warn'
                ELSE 'error' END AS status""",
    )


def _get_latest_current_load_time(sources: Sources, feed: str) -> datetime | None:
    """Return the latest load time among a feed's current rows.

    A change can only be superseded by a later one, so only the last day of changes needs to be
    shuffled. Falls back to the full feed if that day yields no current rows.
    """
    changes_df = sources[feed]
    key = schemas.id_column(feed)
    max_loaded_at = _get_max_load_time(changes_df)
    if max_loaded_at is None:
        return None
    last_day_df = changes_df.where(
        in_time_range("_loaded_at", max_loaded_at - timedelta(days=1), None)
    )
    return _get_max_load_time(current_rows(last_day_df, key)) or _get_max_load_time(
        current_rows(changes_df, key)
    )


def _get_max_load_time(df: DataFrame) -> datetime | None:
    return df.agg(F.max("_loaded_at")).first()[0]
