"""Benchmark decontamination with a prefix-filtered set similarity join, using only built-in expressions.

Each benchmark item is split into sliding windows of words, and each window is represented as a set of
(shingle, offset) pairs. Containment is the fraction of those pairs found in a document span. If a match
may miss at most m shingles, it must contain at least one of any m + 1. Each window's shingles are
therefore sorted by ascending corpus frequency, and only the first m + 1 are used as join keys. A joined
shingle determines the window's start position. Candidates that fall outside the document are dropped,
and the rest are verified against the actual words.

Full document text is never shuffled. A single scan keeps the corpus shingles that pass a Bloom filter of
the benchmark shingles, each with a few words of context, and all later stages use only those rows.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.documents import (
    evaluate_once,
    select_id_and_text,
    row_digest,
    text_or_empty,
)
from chronomart.operators.joins import salted_join, broadcast_if_small, join_lookup
from chronomart.session import union_all
from chronomart.storage.scratch import materialize

# A word is a run of ASCII alphanumeric or non-ASCII characters. Separators are listed individually
# because Java's regex engine checks such a list in one step, whereas a set of ranges takes several.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark text. A containment of 1 requires an exact window match.

    The Bloom filter has at most `filter_slots` rows of 64 bits, which bounds its broadcast size. The default
    suits benchmarks of up to about 25 million words. Larger benchmarks run slower but remain correct.
    """

    window_words: int = 10
    shingle_words: int = 4
    containment: float = 1.0
    filter_slots: int = 1 << 22

    def __post_init__(self):
        if (
            not 0 < self.containment <= 1
            or not 0 < self.shingle_words <= self.window_words
        ):
            raise ValueError(
                "containment must be in (0, 1], and a shingle no longer than a window"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `hit_words` and `item_ids` for each row of `docs`.

    `benchmark` has `item_id` and `text`. Matching is case-insensitive for ASCII letters only. A non-empty
    item shorter than a window is treated as a single window. `hit_words` holds the sorted, zero-based
    positions of the words covered by any match, and `item_ids` holds the sorted ids of the matched items.

    Null text has no words. Rows with null ids and duplicate rows are each evaluated on their own text.
    Duplicate items count once. Items with null ids contribute to `hit_words` but not to `item_ids`.
    """

    def collect_sorted_union(arrays: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    hits = (
        _find_occurrences(docs, benchmark, config)
        .groupBy("digest")
        .agg(
            collect_sorted_union(F.sequence("first", "last")).alias("hit_words"),
            collect_sorted_union("item_ids").alias("item_ids"),
        )
    )
    n_words = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    word_counts = select_id_and_text(docs).select(
        "doc_id", n_words.alias("n_words"), row_digest().alias("digest")
    )
    return word_counts.join(hits, "digest", "left").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(coalesce(hit_words, array()))) AS n_hit",
        "coalesce(hit_words, array()) AS hit_words",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, preserving all columns."""
    contaminated = materialize(
        _find_occurrences(docs, benchmark, config).select("digest").distinct()
    )
    keyed_docs = docs.select(row_digest().alias("digest"), F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(contaminated), "digest", "left_anti"
    ).select("row.*")


def _words() -> Column:
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)


def _explode_shingles(df: DataFrame, size: int) -> DataFrame:
    """Explode `words` into one row per shingle, adding the `shingle` hash and its `position`."""
    positions = F.posexplode(F.array_repeat(F.lit(True), F.size("words") - size + 1))
    shingle = F.xxhash64(
        *(F.get("words", F.col("position") + offset) for offset in range(size))
    )
    return df.select("*", positions.alias("position", "shingle")).withColumn(
        "shingle", shingle
    )


def _benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return distinct windows: `words`, `item_ids`, shingle `size` and `spare` (max missing shingles)."""
    items = benchmark.select("item_id", _words().alias("item")).where("size(item) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("item") - config.window_words + 1, F.lit(1))
    )
    size = F.least(F.size("words"), F.lit(config.shingle_words))
    max_missing = [
        n - math.ceil(round(n * config.containment, 9))
        for n in range(1, config.window_words + 1)
    ]
    return (
        items.withColumn("start", F.explode(starts))
        .groupBy(F.slice("item", F.col("start"), config.window_words).alias("words"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumns(
            {"size": size, "spare": F.get(F.lit(max_missing), F.size("words") - size)}
        )
    )


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each window match: the row `digest`, `first` and `last` word positions, and `item_ids`."""
    windows = materialize(_benchmark_windows(benchmark, config))
    sizes = [row.size for row in windows.select("size").distinct().collect()] or [
        config.shingle_words
    ]
    window_shingles = union_all(
        _explode_shingles(windows.where(F.col("size") == size), size) for size in sizes
    )
    candidates = materialize(_candidate_shingles(docs, window_shingles, sizes, config))
    frequencies = candidates.groupBy("shingle").agg(F.count("*").alias("frequency"))
    prefixes = _prefix_shingles(
        join_lookup(window_shingles, frequencies, "shingle", spread_by="words")
    )
    missing_sql = """filter(
        sequence(1, size(words) - size + 1),
        at -> slice(context, first - context_start + at, size) <> slice(words, at, size)
    )"""
    return (
        salted_join(
            candidates, prefixes, "shingle", spread_by="digest, position", how="inner"
        )
        .selectExpr(
            "*",
            "position - offset AS first",
            "position - offset + size(words) - 1 AS last",
        )
        .where(
            f"if(size(words) <= n_words AND first >= 0 AND last < n_words, size({missing_sql}) <= spare, false)"
        )
        .select("digest", "first", "last", "item_ids")
    )


def _candidate_shingles(
    docs: DataFrame, window_shingles: DataFrame, sizes: list[int], config: OverlapConfig
) -> DataFrame:
    """Return the corpus shingles that pass the Bloom filter, with the `context` needed to verify a match."""
    slot = F.pmod("shingle", F.lit(config.filter_slots))
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    bloom_filter = window_shingles.groupBy(slot.alias("slot")).agg(
        F.bit_or(bits).alias("bits")
    )
    might_contain = (slot == F.col("slot")) & (bits.bitwiseAND(F.col("bits")) == bits)

    tokenised_docs = docs.select(evaluate_once(digest=row_digest(), words=_words()))

    def find_candidates_of_size(size: int) -> DataFrame:
        max_offset = config.window_words - size
        return (
            _explode_shingles(tokenised_docs, size)
            .join(F.broadcast(bloom_filter), might_contain, "left_semi")
            .withColumn(
                "context_start", F.greatest(F.col("position") - max_offset, F.lit(0))
            )
            .withColumn(
                "context",
                F.slice(
                    "words",
                    F.col("context_start") + 1,
                    max_offset + config.window_words,
                ),
            )
            .withColumn("n_words", F.size("words"))
            .drop("words")
        )

    return union_all(map(find_candidates_of_size, sizes))


def _prefix_shingles(window_shingles: DataFrame) -> DataFrame:
    """Return each window's `spare` + 1 rarest shingles, excluding those absent from the corpus."""
    sort_key = F.struct(
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "position"
    )
    return (
        window_shingles.groupBy("words", "item_ids", "size", "spare")
        .agg(F.array_sort(F.collect_list(sort_key)).alias("by_rarity"))
        .select("*", F.inline(F.slice("by_rarity", 1, F.col("spare") + 1)))
        .where("frequency > 0")
        .drop("by_rarity", "frequency")
        .withColumnRenamed("position", "offset")
    )
