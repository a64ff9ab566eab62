"""Document helpers shared by all operators, implemented with built-in expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a deduplication key."""
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32)))


def row_digest() -> Column:
    """Hash `doc_id` and `text` into a join key that works even when ids are null or duplicated."""
    return text_digest(
        F.concat_ws(":", F.zeroifnull(F.col("doc_id").cast("long")), text_or_empty())
    )


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns in a single-row generator so Spark won't recompute them in later filters and loops."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    df = docs.select("doc_id", text_or_empty().alias("text"))
    # A redundant cast leaves an alias in some branches of the plan, which prevents shuffle reuse.
    return (
        df
        if df.dtypes[0][1] == "bigint"
        else df.withColumn("doc_id", F.col("doc_id").cast("long"))
    )


def total_bytes(docs: DataFrame, row_bytes: int = 0) -> int:
    """Return the total UTF-8 text size plus `row_bytes` of overhead per row. Triggers one scan."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()) + row_bytes)).first()[0] or 0
