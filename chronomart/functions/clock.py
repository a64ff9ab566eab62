"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel bounds for open-ended validity windows.
START_OF_TIME = datetime(1900, 1, 1)
END_OF_TIME = datetime(9999, 12, 31)

DAILY_RUN_HOUR = 7


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `F.lit` would interpret the datetime in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def next_daily_run(timestamp: str) -> Column:
    """Return the time of the first daily run at or after `timestamp`."""
    run_offset = f"INTERVAL {DAILY_RUN_HOUR} HOURS"
    previous_run_day = (
        f"CAST({timestamp} - {run_offset} - INTERVAL 1 MICROSECOND AS DATE)"
    )
    return F.expr(
        f"CAST(date_add({previous_run_day}, 1) AS TIMESTAMP_NTZ) + {run_offset}"
    )


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({timestamp}))")


def epoch_seconds(timestamp: str) -> str:
    """Return SQL that converts a timestamp to whole seconds since the Unix epoch."""
    return f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01' AS BIGINT)"


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours, negative if `end` precedes `start`."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def in_time_range(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether a timestamp column is in (start, end]. None leaves that side unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(column) > timestamp_literal(start)
    if end is not None:
        condition &= F.col(column) <= timestamp_literal(end)
    return condition
