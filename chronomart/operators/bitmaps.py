"""Bitmap encoding of integer ids: one 64-bit word per block of 64 consecutive ids.

Words are aggregated map-side, so dense ids cost only a few bits each in a shuffle. Sparse ids are
shuffled as one row each and give the same results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_index_expr(id_expr: str) -> str:
    """Return a SQL expression for the index of the block containing an id."""
    return f"shiftright(bigint({id_expr}), 6)"


def bit_mask_expr(id_expr: str) -> str:
    """Return a SQL expression for a 64-bit mask with only this id's bit set."""
    return f"shiftleft(1L, int({id_expr} & 63))"


def count_rows_and_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Return one row with the row count (`rows`) and the distinct non-null id count (`ids`)."""
    block_counts = df.groupBy(F.expr(block_index_expr(id_col))).agg(
        F.count("*").alias("rows"),
        F.expr(f"bit_count(bit_or({bit_mask_expr(id_col)})) AS ids"),
    )
    return block_counts.selectExpr(
        "zeroifnull(sum(rows)) AS rows", "zeroifnull(sum(ids)) AS ids"
    )
