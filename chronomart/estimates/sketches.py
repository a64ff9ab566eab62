"""Approximate distinct counts and quantiles using fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.clock import hours_between
from chronomart.operators.sizing import repartition_if_small

# 2^14 HyperLogLog registers give a standard error below 1%.
SKETCH_PRECISION = 14
PERMILLES = (500, 900, 990, 999)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def customer_sketches(lines_df: DataFrame) -> DataFrame:
    """Compute the line count and a mergeable HyperLogLog sketch of customer IDs per truck and day."""
    return (
        lines_df.where("truck_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("truck_id", "order_date")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
        )
    )


def distinct_customers(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches at each `grain`: truck and month, truck, month, and grand total."""
    grain_sql = "element_at(array('truck_month', 'truck', 'month', 'total'), int(grouping_id()) + 1)"
    return (
        sketches_df.withColumn("year_month", F.expr("left(string(order_date), 7)"))
        .cube("truck_id", "year_month")
        .agg(
            F.expr(grain_sql).alias("grain"),
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
        .select("grain", "truck_id", "year_month", "line_count", "approx_customers")
    )


def load_delay_quantiles(
    header_changes_df: DataFrame, line_changes_df: DataFrame
) -> DataFrame:
    """Estimate sale-to-load and load-to-commit delay quantiles, in hours, over deduplicated changes."""
    commit_delay = hours_between(F.col("_loaded_at"), F.col("_committed_at"))
    load_delay = F.when(
        F.expr("_op = 'I'"), hours_between(F.col("order_ts"), F.col("_loaded_at"))
    )
    header_delays_df = (
        repartition_if_small(header_changes_df, "order_id")
        .select(
            "order_id",
            "_seq",
            commit_delay.alias("header_commit"),
            load_delay.alias("sale_to_load"),
        )
        .distinct()
        .unpivot([], ["header_commit", "sale_to_load"], "measure", "hours")
    )
    line_delays_df = (
        repartition_if_small(line_changes_df, "order_line_id")
        .select("order_line_id", "_seq", commit_delay.alias("hours"))
        .distinct()
        .selectExpr("'line_commit' AS measure", "hours")
    )
    probabilities = [permille / 1000 for permille in PERMILLES]
    summary_df = (
        header_delays_df.union(line_delays_df)
        .where("hours IS NOT NULL")
        .groupBy("measure")
        .agg(
            F.count("*").alias("value_count"),
            F.max("hours").alias("max_hours"),
            F.lit(list(PERMILLES)).alias("permille"),
            F.percentile_approx("hours", probabilities, QUANTILE_ACCURACY).alias(
                "delay_hours"
            ),
        )
    )
    return summary_df.selectExpr(
        "measure",
        "value_count",
        "max_hours",
        "inline(arrays_zip(permille, delay_hours))",
    ).select("measure", "permille", "value_count", "delay_hours", "max_hours")
