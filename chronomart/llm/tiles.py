"""Partition the pairwise comparisons within groups of any size into tiles that each fit in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.operators.joins import join_lookup
from chronomart.storage.scratch import materialize

TILE_COLUMNS = ("low_block", "high_block")


def deal_to_tiles(
    members: DataFrame, group: str, identity: str, block_load: int
) -> DataFrame:
    """Replicate each member to every tile where it is compared with other members of its `group`.

    `members` must have `load` and `active` columns. Rows are hash-partitioned by `identity` into
    blocks of about `block_load`, with active and passive rows in separate blocks. A tile is a pair
    of blocks. Pairs of passive blocks and groups without active members produce no tiles. The
    result has the input columns, `block` and the two `TILE_COLUMNS`.
    """
    block_counts = members.groupBy(group).agg(
        F.ceil(F.sum(F.expr("if(active, load, 0)")) / block_load).alias(
            "active_blocks"
        ),
        F.ceil(F.sum(F.expr("if(active, 0, load)")) / block_load).alias(
            "passive_blocks"
        ),
    )
    block_counts = materialize(block_counts.where("active_blocks > 0"))
    hash_expr = f"xxhash64({identity}, {group})"
    block_expr = f"if(active, pmod({hash_expr}, active_blocks), active_blocks + pmod({hash_expr}, passive_blocks))"
    partners_expr = "sequence(0, active_blocks + if(active, passive_blocks, 0) - 1)"
    return (
        join_lookup(members, block_counts, group, spread_by=identity, how="inner")
        .selectExpr(
            *members.columns,
            f"{block_expr} AS block",
            f"explode({partners_expr}) AS partner",
        )
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("partner")
    )
