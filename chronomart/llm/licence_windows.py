"""Licence detection over sliding word windows, which may start and end anywhere in a text.

A window is scored as if it were at least as large as the template. Otherwise, the start of a notice would
match without the licence name that follows it. A match must contain at least c of the template's b bigrams,
and therefore at least one of any b - c + 1. The b - c + 1 rarest bigrams are the template's anchors. A text
is scanned only for templates with which it shares an anchor and at least c bigrams. This prefix filter
produces no false negatives.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.llm.documents import evaluate_once
from chronomart.operators.joins import broadcast_if_small


def window_matches(
    texts: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Return `digest`, `licence`, `template_size` and `dice` for each window that matches a licence.

    `texts` has a `digest` and its ordered `bigrams`. `templates` has a `licence`, its distinct bigrams
    (`expected`), and the minimum (`least`) and maximum (`most`) number of distinct bigrams in a match.
    """
    n_shared = F.size("places")
    template_size = F.col("template_size")
    total_size = F.greatest("size", template_size) + template_size
    shared_mask = F.transform(
        "bigrams", lambda bigram: F.array_contains("expected", bigram)
    )
    candidates = find_candidates(texts, templates).select(
        "*", evaluate_once(shared=shared_mask)
    )
    windows = candidates.select(
        "digest",
        "licence",
        F.xxhash64("expected").alias("wording"),
        F.size("expected").alias("template_size"),
        F.inline(_matching_windows(threshold)),
    )
    scores = {
        "dice": 2 * n_shared / total_size,
        "agreement": n_shared - (total_size - 2 * n_shared),
    }
    return _resolve_overlaps(windows.withColumns(scores))


def _with_anchors(templates: DataFrame) -> DataFrame:
    frequency = F.count("*").over(Window.partitionBy("bigram"))
    bigram_counts = templates.withColumn("bigram", F.explode("expected")).withColumn(
        "uses", frequency
    )
    rarest_first = F.sort_array(F.collect_set(F.struct("uses", "bigram")))["bigram"]
    anchors = F.slice(
        rarest_first, 1, F.size("expected") - F.col("least").cast("int") + 1
    )
    return bigram_counts.groupBy("licence", "expected", "least", "most").agg(
        anchors.alias("anchors")
    )


def find_candidates(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Return one row per (text, template) pair that shares the minimum number of bigrams (`least`) or more."""
    template_anchors = _with_anchors(templates).withColumn(
        "anchor", F.explode("anchors")
    )
    all_anchors = template_anchors.agg(F.collect_set("anchor")).scalar()
    return (
        texts.select(
            "*", evaluate_once(present=F.array_intersect("bigrams", all_anchors))
        )
        .withColumn("anchor", F.explode("present"))
        .join(broadcast_if_small(template_anchors), "anchor")
        .where(F.col("anchor") == F.get(F.array_intersect("anchors", "present"), 0))
        .where(F.size(F.array_intersect("bigrams", "expected")) >= F.col("least"))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _matching_windows(threshold: float) -> Column:
    """Return the windows that meet the threshold, with their `size` and shared bigram positions (`places`).

    A single pass tracks the last position of each distinct bigram, most recent first. The first n entries
    form the window of n distinct bigrams ending at the current position, regardless of duplicates. A
    position is evicted once it is followed by more non-template bigrams than the size bound allows.
    """
    bigrams = F.col("bigrams")
    shared_mask = F.col("shared")
    template_size = F.size("expected")

    def is_shared(pos: Column) -> Column:
        return F.coalesce(F.get(shared_mask, pos), F.lit(False))

    def get_candidate_sizes(positions: Column) -> Column:
        sizes = F.array_compact(
            F.transform(positions, lambda pos, i: F.when(shared_mask[pos], i + 1))
        )
        return F.filter(
            sizes, lambda size, i: size - (i + 1) <= F.col("most") - template_size
        )

    # Including an adjacent shared bigram never lowers the score, so skip windows that exclude one.
    def find_matches(positions: Column, sizes: Column) -> Column:
        def is_match(size: Column, i: Column) -> Column:
            dice = 2 * (i + 1) / (F.greatest(size, template_size) + template_size)
            return (dice >= threshold) & ~is_shared(F.get(positions, size))

        def build_window(size: Column) -> Column:
            return F.struct(
                size.alias("size"),
                F.filter(F.slice(positions, 1, size), is_shared).alias("places"),
            )

        return F.transform(F.filter(sizes, is_match), build_window)

    def update_state(state: Column, current_pos: Column) -> Column:
        def build_state(positions: Column, sizes: Column) -> Column:
            all_matches = F.concat(state["found"], find_matches(positions, sizes))
            return F.struct(
                F.slice(positions, 1, F.coalesce(F.array_max(sizes), F.lit(0))).alias(
                    "latest"
                ),
                F.when(
                    shared_mask[current_pos] & ~is_shared(current_pos + 1), all_matches
                )
                .otherwise(state["found"])
                .alias("found"),
            )

        new_positions = F.concat(
            F.array(current_pos),
            F.filter(state["latest"], lambda pos: bigrams[pos] != bigrams[current_pos]),
        )
        new_state = _let(
            new_positions,
            lambda positions: _let(
                get_candidate_sizes(positions),
                lambda sizes: build_state(positions, sizes),
            ),
        )
        return F.when(
            shared_mask[current_pos] | (F.size(state["latest"]) > 0), new_state
        ).otherwise(state)

    initial_state = F.struct(
        F.array().cast("array<int>").alias("latest"),
        F.array().cast("array<struct<size: int, places: array<int>>>").alias("found"),
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(bigrams) - 1), initial_state, update_state
    )["found"]


def _resolve_overlaps(windows: DataFrame) -> DataFrame:
    """Keep the windows of the best-matching licences within each group of overlapping windows.

    Non-overlapping windows are selected greedily by `agreement` (shared bigrams minus differing bigrams).
    By Dice alone, an exact excerpt such as the first two BSD clauses would outrank a lightly edited full text.
    """
    matches = windows.groupBy(
        "digest", "places", "agreement", "dice", "template_size"
    ).agg(
        F.min("licence").alias("licence"),
        F.expr("min(licence) = max(licence) OR min(wording) = max(wording)").alias(
            "is_telling"
        ),
    )
    window_spec = Window.partitionBy("digest").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    match_struct = F.struct(
        (-F.col("agreement")).alias("rank"),
        (1 - F.col("dice")).alias("distance"),
        *("licence", "template_size", "dice", "places", "is_telling"),
    )
    overlap_groups = (
        matches.withColumns(
            {"first": F.array_min("places"), "last": F.array_max("places")}
        )
        .withColumn("opens", F.col("first") > max_previous_end)
        .withColumn("stretch", F.count_if("opens").over(window_spec))
        .groupBy("digest", "stretch")
        .agg(F.sort_array(F.collect_list(match_struct)).alias("claims"))
    )

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        has_overlap = F.exists(
            acc, lambda other: F.arrays_overlap(other["places"], candidate["places"])
        )
        return F.when(has_overlap, acc).otherwise(F.concat(acc, F.array(candidate)))

    disjoint_matches = F.aggregate(
        "claims", F.slice("claims", 1, 0), append_if_disjoint
    )
    detected_licences = F.filter(disjoint_matches, lambda m: m["is_telling"])["licence"]
    selected_matches = _let(
        detected_licences,
        lambda licences: F.filter(
            "claims", lambda m: F.array_contains(licences, m["licence"])
        ),
    )
    return overlap_groups.select("digest", F.inline(selected_matches)).select(
        "digest", "licence", "template_size", "dice"
    )
