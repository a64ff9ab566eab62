"""Input size estimates used for all broadcast decisions and small-input fast paths."""

from pyspark.sql import DataFrame

SMALL_BYTES_SETTING = "spark.chronomart.smallInputBytes"
DEFAULT_SMALL_BYTES = 16 * 1024 * 1024
# Fraction of the small-input threshold that one task can process without skew handling.
TASK_SHARE = 0.25
# Minimum ratio of a broadcast table's in-memory size to its on-disk size.
EXPANSION_FACTOR = 4


def estimate_input_bytes(df: DataFrame, *, once: bool = False) -> int:
    """Estimate the on-disk size of a DataFrame's inputs from file listings, without running a job.

    This is an upper bound for any DataFrame without row fan-out. Spark's own estimate is unsuitable
    because it sizes a join as the product of its sides. A source of unknown size is treated as very
    large. A source that is scanned several times is counted each time, unless `once` is set.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    if once:
        scans = {scan.semanticHash(): scan for scan in scans}.values()
    return sum(int(str(scan.stats().sizeInBytes())) for scan in scans)


def _get_small_input_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES)))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's entire input is small enough to broadcast."""
    return estimate_input_bytes(df) <= _get_small_input_threshold(df)


def get_broadcast_budget(df: DataFrame) -> int:
    """Return the per-executor memory budget, in bytes, for a broadcast lookup used with this DataFrame."""
    return EXPANSION_FACTOR * _get_small_input_threshold(df)


def is_small(df: DataFrame, tasks: int = 1, *, once: bool = False) -> bool:
    """Return whether the input is small enough for skew not to matter with the given number of tasks."""
    return (
        estimate_input_bytes(df, once=once)
        <= tasks * _get_small_input_threshold(df) * TASK_SHARE
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by key up front, and return a large one unchanged.

    A small file is read by a single task, which would also do all the map-side sorting and partial
    aggregation. A large input needs that partial aggregation to shrink hot keys before the shuffle.
    """
    return df.repartition(key) if is_small(df) else df
