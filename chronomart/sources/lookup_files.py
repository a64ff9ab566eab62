"""Read and write lookup tables as CSV for manual review and editing."""

from pyspark.sql import DataFrame, SparkSession

from chronomart.sources import schemas

# Values round-trip unchanged: whitespace is kept, an unquoted empty field is null and "" is an empty string.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark applies nullValue even to quoted fields, so the sentinel must never occur in real data.
SENTINEL_TEXT = "\ufffe\uffff"


def write_lookup(df: DataFrame, directory: str, name: str) -> None:
    """Export a lookup table to `<directory>/<name>.csv`, which must not already exist."""
    df.write.options(**CSV_OPTIONS).csv(f"{directory}/{name}.csv")


def read_lookup(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<directory>/<name>.csv`, failing on a header or type mismatch."""
    return spark.read.options(**CSV_OPTIONS).csv(
        f"{directory}/{name}.csv",
        schema=schemas.get_ddl(name),
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        nullValue=SENTINEL_TEXT,
    )
