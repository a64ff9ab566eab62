"""Deterministic warehouse keys. They depend only on their inputs, so tables can be built in any order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hash input format for surrogate keys. Stored keys depend on both values, so they must never change.
SEPARATOR = "||"
NULL_PLACEHOLDER = "_DBT_NULL_"


def surrogate_key(*columns: str) -> Column:
    """Return a non-null MD5 of the concatenated columns. Nulls and empty strings hash differently."""
    columns_sql = ", ".join(
        f"coalesce(CAST({column} AS STRING), '{NULL_PLACEHOLDER}')"
        for column in columns
    )
    return F.expr(f"md5(concat_ws('{SEPARATOR}', {columns_sql}))")


def date_key(column: str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return F.expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def month_key(column: str) -> Column:
    """Convert a date or timestamp to a yyyymm integer key, or 0 if it is null."""
    return F.expr(f"coalesce(year({column}) * 100 + month({column}), 0)")
