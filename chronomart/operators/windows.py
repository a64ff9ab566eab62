"""Time-ordered window functions for keys with too many rows for a single task.

Rows are bucketed by minute and sorted only within their bucket. At most two rows per bucket go
through a second window that combines results across a key's buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.clock import epoch_seconds
from chronomart.operators.sizing import is_small
from chronomart.storage.scratch import materialize


def _epoch_minute(time_column: str) -> Column:
    return F.expr(f"{epoch_seconds(time_column)} DIV 60")


def with_running_total(
    df: DataFrame, name: str, amount_column: str, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the cumulative sum of `amount_column` per key, including rows tied with the current row.

    The first column of `order_by` must be a non-null timestamp.
    """
    if is_small(df):
        return df.withColumn(
            name, F.sum(amount_column).over(Window.partitionBy(key).orderBy(*order_by))
        )
    df = df.withColumn("_minute", _epoch_minute(order_by[0]))
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals_df = (
        df.groupBy(key, "_minute")
        .agg(F.sum(amount_column).alias("_carried"))
        .withColumn("_carried", F.zeroifnull(F.sum("_carried").over(preceding_window)))
    )
    minute_running_total = F.sum(amount_column).over(
        Window.partitionBy(key, "_minute").orderBy(*order_by)
    )
    return (
        df.join(prior_totals_df, [key, "_minute"])
        .withColumn(name, F.col("_carried") + minute_running_total)
        .drop("_minute", "_carried")
    )


def with_lag(
    df: DataFrame, name: str, value: Column, key: str, time_column: str
) -> DataFrame:
    """Add `value` from the key's previous row, like `lag`. Timestamps must be unique within a key."""
    return _with_offset_value(df, name, F.lag(value), -1, key, time_column)


def with_lead(
    df: DataFrame, name: str, value: Column, key: str, time_column: str
) -> DataFrame:
    """Add `value` from the key's next row, like `lead`. Timestamps must be unique within a key."""
    return _with_offset_value(df, name, F.lead(value), 1, key, time_column)


def _with_offset_value(
    df: DataFrame,
    name: str,
    offset_expr: Column,
    offset: int,
    key: str,
    time_column: str,
) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy(time_column)
    if is_small(df):
        return df.withColumn(name, offset_expr.over(key_window))
    minute_window = Window.partitionBy(key, "_minute").orderBy(time_column)
    flagged_df = df.withColumn("_minute", _epoch_minute(time_column)).withColumns(
        {
            name: offset_expr.over(minute_window),
            "_looks_outside": F.lead(time_column, offset).over(minute_window).isNull(),
            "_seen_from_outside": F.lead(time_column, -offset)
            .over(minute_window)
            .isNull(),
        }
    )
    is_boundary = F.expr("_looks_outside OR _seen_from_outside")
    boundary_value = F.when(
        F.col("_looks_outside"), offset_expr.over(key_window)
    ).otherwise(F.col(name))
    boundary_df = flagged_df.where(is_boundary).withColumn(name, boundary_value)
    return (
        flagged_df.where(~is_boundary)
        .unionByName(boundary_df)
        .select(*df.columns, name)
    )


def with_global_row_number(
    df: DataFrame, name: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add a global 1-based row number without moving all rows to a single partition.

    Each range partition is numbered independently, then offset by the cumulative partition sizes. Range
    boundaries come from a sample, so the partitioned data is materialized before it is used twice.
    """
    positions = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(positions)
    )
    sizes_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("_size"), F.max("_place").alias("_last")
    )
    offsets_df = sizes_df.selectExpr(
        "_range", "sum(_size) OVER (ORDER BY _range) - _last AS _offset"
    )
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.select(*df.columns, F.expr("_place + _offset").alias(name))
