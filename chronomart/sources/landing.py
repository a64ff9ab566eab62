"""Read landing-zone CSV files as numbered lines for the loader."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.storage.scratch import materialize


def read_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every `<landing_dir>/<source>/<file>.csv` as (file_name, line_no, line_text) rows.

    Large files are split into blocks and read in parallel. Each task numbers its own lines, so only
    the per-block line counts need sorting to compute the offsets.
    """
    lines_df = materialize(
        spark.read.text(f"{landing_dir}/*/*.csv").selectExpr(
            "substring_index(_metadata.file_path, '/', -2) AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    cumulative_line_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(F.count("*").alias("size"), F.max("position").alias("last"))
        .withColumn("offset", cumulative_line_count - F.col("last"))
    )
    return lines_df.join(offsets_df, ["file_name", "block"]).selectExpr(
        "file_name", "position + offset AS line_no", "line_text"
    )
