"""Operators for CDC feeds: logs of inserts, updates and deletes, ordered by (_loaded_at, _seq)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.clock import next_daily_run
from chronomart.operators.bitmaps import bit_mask_expr, block_index_expr
from chronomart.operators.joins import IdFilter, repartition_unless_skewed
from chronomart.operators.sizing import (
    get_broadcast_budget,
    can_broadcast,
    repartition_if_small,
)

CDC_COLUMNS = ("_op", "_seq", "_committed_at")
# A bitmap page holds one 8-byte word for each of 64 consecutive id blocks.
PAGE_BYTES = 64 * 8


def _recency(*keys: str) -> Column:
    return F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _loaded_at DESC, _seq DESC)"
    )


def latest_changes(changes: DataFrame, key: str, *periods: str) -> DataFrame:
    """Return the latest change per key, or per key and period, including deletes.

    Spark applies the rank filter before and after the shuffle, so at most one row per key and
    input partition is shuffled, regardless of the number of changes or duplicates.
    """
    ranked = repartition_if_small(changes, key).withColumn(
        "_recency", _recency(key, *periods)
    )
    return ranked.where("_recency = 1").drop("_recency")


def current_rows(changes: DataFrame, key: str) -> DataFrame:
    """Return the current state of the source table after applying all changes."""
    return latest_changes(changes, key).where("_op <> 'D'").drop(*CDC_COLUMNS)


def current_rows_by_bitmap(changes: DataFrame, key: str) -> DataFrame:
    """Compute `current_rows` for a stored, mostly insert-only feed with integer ids.

    Ids whose only change is a single insert can skip the sort and shuffle, at the cost of extra scans
    and a broadcast bitmap with one bit per id. Falls back to shuffling all changes if the feed is small,
    or if the ids are too numerous or sparse to broadcast the bitmap.
    """
    page_index = F.expr(block_index_expr(block_index_expr(key)))
    if can_broadcast(changes):
        return current_rows(changes, key)
    if changes.agg(F.approx_count_distinct(page_index)).first()[
        0
    ] * PAGE_BYTES > get_broadcast_budget(changes):
        return current_rows(changes, key)
    joined = changes.join(
        F.broadcast(_build_changed_id_bitmap(changes, key)),
        page_index == F.col("_page"),
        "left",
    )
    word_expr = f"coalesce(get(_words, int({block_index_expr(key)} & 63)), 0L)"
    needs_dedup = F.expr(f"{key} IS NULL OR ({word_expr} & {bit_mask_expr(key)}) <> 0")
    single_inserts, to_dedup = (
        joined.where(cond).select(*changes.columns)
        for cond in (~needs_dedup, needs_dedup)
    )
    return single_inserts.drop(*CDC_COLUMNS).unionByName(current_rows(to_dedup, key))


def _build_changed_id_bitmap(changes: DataFrame, key: str) -> DataFrame:
    """Build a bitmap (`_words` per `_page`) of the ids whose changes are not just a single insert.

    An id inserted twice is set in its block's OR but not in its XOR. If those ids don't account for all
    extra inserts in the block, some id has three or more and every bit in the block is set. The bitmap
    can therefore have false positives, but no false negatives.
    """
    insert_mask = f"if(_op = 'I', {bit_mask_expr(key)}, 0L)"
    blocks = changes.groupBy(F.expr(block_index_expr(key)).alias("block")).agg(
        F.expr(f"bit_or(if(_op = 'I', 0L, {bit_mask_expr(key)})) AS changed"),
        F.expr(f"bit_or({insert_mask}) ^ bit_xor({insert_mask}) AS doubled"),
        F.expr(f"count_if(_op = 'I') - bit_count(bit_or({insert_mask})) AS surplus"),
    )
    word_expr = "if(surplus = bit_count(doubled), changed | doubled, -1L)"
    return (
        blocks.where("block IS NOT NULL")
        .groupBy(F.expr(block_index_expr("block")).alias("_page"))
        .agg(
            F.expr(
                f"map_from_entries(collect_list((int(block & 63), {word_expr}))) AS words"
            )
        )
        .selectExpr(
            "_page",
            "transform(sequence(0, 63), place -> try_element_at(words, place)) AS _words",
        )
    )


def count_live_and_deleted_keys(changes: DataFrame, key: str) -> DataFrame:
    """Return one row with the counts of live and deleted keys in the source."""
    return latest_changes(changes, key).selectExpr(
        "count_if(_op <> 'D') AS current_rows", "count_if(_op = 'D') AS deleted_ids"
    )


def find_duplicate_inserts(changes: DataFrame, key: str) -> DataFrame:
    """Return keys that were inserted again while live and have not been deleted since.

    Inserts are counted per key first, so only changes for keys with multiple inserts are sorted.
    """
    candidate_filter = IdFilter(
        changes.where("_op = 'I'").groupBy(key).count().where("count > 1"), key
    )
    inserts_and_deletes = changes.where("_op IN ('I', 'D')")
    candidate_changes = (
        candidate_filter.apply(inserts_and_deletes)
        .union(inserts_and_deletes.where(F.isnull(key)))
        .selectExpr(key, "_loaded_at", "_seq", "_op = 'I' AS is_insert")
        .distinct()
    )
    last_two_changes = candidate_changes.withColumn("_recency", _recency(key)).where(
        "_recency <= 2"
    )
    insert_counts = last_two_changes.groupBy(key).agg(
        F.count_if("is_insert").alias("inserts")
    )
    return insert_counts.where("inserts = 2").select(key)


def summarize_daily_batches(
    changes: DataFrame, existing: DataFrame | None, key: str
) -> DataFrame:
    """Count the net inserts, updates, deletes and resulting rows per daily batch, starting from `existing`.

    All batches are computed in one pass. Changes are first aggregated to one row per key and batch,
    so each key's window partition is bounded by the number of days.
    """
    key_states = (
        repartition_unless_skewed(changes, key)
        .selectExpr(key, "_loaded_at", "_seq", "_op <> 'D' AS present")
        .distinct()
        .groupBy(key, next_daily_run("_loaded_at").cast("date").alias("batch_date"))
        .agg(
            F.count("*").alias("changes"),
            F.expr("max_by(present, (_loaded_at, _seq))").alias("present"),
        )
    )
    if existing is not None:
        initial_state = existing.selectExpr(key, "true AS present")
        key_states = key_states.unionByName(initial_state, allowMissingColumns=True)
    window = Window.partitionBy(key).orderBy("batch_date")
    batch_counts = (
        key_states.withColumn(
            "was_present", F.lag("present", default=False).over(window)
        )
        .groupBy("batch_date")
        .agg(
            F.sum("changes").alias("changes"),
            F.expr("count_if(present AND NOT was_present)").alias("inserted"),
            F.expr("count_if(present AND was_present)").alias("updated"),
            F.expr("count_if(was_present AND NOT present)").alias("deleted"),
        )
    )
    # The unpartitioned window sees only one row per day. Existing rows count as inserts in a
    # first batch with a null date.
    running_row_count = F.expr("sum(inserted - deleted) OVER (ORDER BY batch_date)")
    return batch_counts.withColumn("rows_after", running_row_count).where(
        "batch_date IS NOT NULL"
    )
