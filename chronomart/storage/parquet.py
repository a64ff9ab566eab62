"""Parquet writer for tables and intermediate results."""

from pyspark.sql import DataFrame

from chronomart.session import set_session_defaults

# Hex keys make up most of a fact table. Zstandard halves their size; Snappy can't compress them at all.
# Small row groups bound memory use in tasks with several open files and allow parallel reads of a file.
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 * 1024 * 1024,
}
# A task falls back to sorting its output by partition only once it has this many writers open.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a DataFrame as Parquet to a new directory, optionally partitioned by a column."""
    if partition_by:
        set_session_defaults(df.sparkSession, CONCURRENT_WRITER_CONF)
    df.write.options(**PARQUET_WRITE_OPTIONS).parquet(path, partitionBy=partition_by)
