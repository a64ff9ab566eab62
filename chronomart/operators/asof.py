"""Point-in-time (as-of) joins: match each event to the version of its key valid at the event time.

`versions` holds the join key, a half-open interval [valid_from, valid_to) and the attribute columns.
Overlapping versions are truncated at the start of the key's next version, and the longest is kept when
several share a start time. Every event is therefore returned exactly once, with nulls if no interval
contains it, and both join strategies give the same result. Neither cross joins events with a key's full
history. A key may have any number of events, but its versions must fit in one task, which holds when a
snapshot creates at most one version per run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.clock import epoch_seconds
from chronomart.operators.joins import salt_hot_keys
from chronomart.operators.sizing import can_broadcast

# Keys with at most this many versions are cheap enough to search without time binning.
VERSION_BINNING_THRESHOLD = 8


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    ts_col: str,
    *,
    spread_by: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join events to versions using a broadcast range join if the history is small, else a forward fill."""
    versions = _resolve_overlaps(versions, key)
    if can_broadcast(versions):
        return _broadcast_range_join(events, versions, key, ts_col)
    return _join_by_forward_fill(events, versions, key, ts_col, spread_by, profile)


def _get_attribute_columns(versions: DataFrame, key: str) -> list[str]:
    return [
        name for name in versions.columns if name not in (key, "valid_from", "valid_to")
    ]


def _resolve_overlaps(versions: DataFrame, key: str) -> DataFrame:
    """Truncate overlaps and drop null keys and empty intervals. A row hash orders identical intervals."""
    window = Window.partitionBy(key).orderBy(
        "valid_from", "valid_to", F.xxhash64(*versions.columns)
    )
    return (
        versions.where(f"{key} IS NOT NULL AND valid_from < valid_to")
        .withColumn("valid_to", F.least("valid_to", F.lead("valid_from").over(window)))
        .where("valid_from < valid_to")
    )


def _time_bin_expr(ts_col: str) -> str:
    return f"if(_cells IS NULL, 0, width_bucket({epoch_seconds(ts_col)}, _first, _last + 1, _cells))"


def _broadcast_range_join(
    events: DataFrame, versions: DataFrame, key: str, ts_col: str
) -> DataFrame:
    """Range join against the broadcast history to avoid shuffling the events.

    For a key above the binning threshold, the time between its first and last change is split into
    as many bins as it has versions. An event is compared only with the versions that overlap its
    bin. Binning at most doubles the size of the history.
    """
    attributes = _get_attribute_columns(versions, key)
    key_window = f"OVER (PARTITION BY {key})"
    with_bin_specs = versions.selectExpr(
        "*",
        f"if(count(*) {key_window} > {VERSION_BINNING_THRESHOLD}, count(*) {key_window}, NULL) AS _cells",
        f"{epoch_seconds(f'min(valid_to) {key_window}')} AS _first",
        f"{epoch_seconds(f'max(valid_from) {key_window}')} AS _last",
    )
    bin_specs = (
        with_bin_specs.where("_cells IS NOT NULL")
        .selectExpr(key, "_cells", "_first", "_last")
        .distinct()
    )
    binned = with_bin_specs.selectExpr(
        f"{key} AS _key",
        f"explode(sequence({_time_bin_expr('valid_from')}, {_time_bin_expr('valid_to')})) AS _cell",
        "valid_from AS _from",
        "valid_to AS _to",
        *attributes,
    )
    condition = F.expr(
        f"{key} = _key AND {_time_bin_expr(ts_col)} = _cell AND {ts_col} >= _from AND {ts_col} < _to"
    )
    joined = events.join(F.broadcast(bin_specs), key, "left").join(
        F.broadcast(binned), condition, "left"
    )
    return joined.selectExpr(*events.columns, *attributes)


def _join_by_forward_fill(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    ts_col: str,
    spread_by: str,
    profile: DataFrame | None,
) -> DataFrame:
    """Union events and versions, sort by time within each key and forward fill the latest version.

    This needs one shuffle. Hot keys are salted, with their versions replicated to each salt bucket.
    Versions sort before events with the same timestamp, so a boundary event gets the newer version.
    """
    attributes = _get_attribute_columns(versions, key)
    version_starts = versions.select(
        key,
        F.col("valid_from").alias(ts_col),
        F.struct("valid_to", *attributes).alias("_version"),
    )
    salted_events, version_starts, partition_keys = salt_hot_keys(
        events, version_starts, key, spread_by, profile
    )
    fill_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(ts_col, "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted_events.unionByName(version_starts, allowMissingColumns=True)
        .withColumn("_is_event", F.isnull("_version"))
        .withColumn("_version", F.last("_version", ignorenulls=True).over(fill_window))
        .where("_is_event")
        .selectExpr(
            *events.columns,
            *(
                f"if({ts_col} < _version.valid_to, _version.{name}, NULL) AS {name}"
                for name in attributes
            ),
        )
    )
