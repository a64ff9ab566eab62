"""Cluster near-duplicate documents into classes using LSH banding of DartMinHash signatures.

No step enumerates all candidate pairs in a bucket:

1. Exact duplicates are collapsed, and each distinct text is assigned to one bucket per band.
2. Buckets with the same leader (minimum id) form a neighbourhood, which is split into bounded-size
   cells for verification. Every cell includes the leader and emits only a spanning forest of its edges.
3. Splitting a neighbourhood can miss edges between cells. Texts with too many unique shingles cannot
   have such an edge and are pruned. Remaining texts outside the largest class are compared with all
   other members, tile by tile.

Cost is therefore linear in the size of a group of near duplicates or of texts that share boilerplate.
Texts that share a band and meet the similarity threshold always end up in the same class.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.arrays import find_equal_runs, min_component_labels
from chronomart.llm.dart_minhash import band_keys, pairwise_jaccard, word_shingles
from chronomart.llm.documents import text_digest, select_id_and_text, text_or_empty
from chronomart.llm.parcels import (
    PAYLOAD_SCHEMA,
    deserialize_records,
    serialize_records,
)
from chronomart.llm.texts import map_slabs, slab_udf
from chronomart.llm.tiles import TILE_COLUMNS, deal_to_tiles
from chronomart.operators.components import find_connected_components
from chronomart.operators.joins import HOT_KEY_LOAD_THRESHOLD, join_lookup
from chronomart.storage.scratch import materialize

# Floor for load estimates: shorter texts cost about as much to hash and compare as one of this size.
MIN_TEXT_BYTES = 4096
# Cell size shrinks by at most this factor when there is little work per task.
MAX_SPLIT_FACTOR = 8
# Amount of text per shingle-counting task, as a multiple of the cell size.
CELLS_PER_COUNT = 4

# A posting holds a shingle and its share of a text's weight (zero if known to occur in another text).
_POSTING_DTYPE = np.dtype([("shingle", "u8"), ("doc_id", "i8"), ("share", "f8")])


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    The default banding has a false-negative rate of 1 in 17,000 at similarity 0.8, and 1 in 3 million
    at 0.85. `cell_bytes` is the approximate limit on how much text a task compares at once.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    cell_bytes: int = 2 * 1024 * 1024


def near_duplicate_classes(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `kept` for each input row.

    Two texts share an edge if the weighted Jaccard similarity of their word shingles meets the threshold.
    Each class is a connected component: `class_id` is its minimum id, and `kept` flags rows with that id.

    Identical texts of any length always share a class, and null text is treated as empty. Duplicate rows
    get the same result, and different texts that first occur under the same id share a class. Rows with
    a null id are excluded from matching: they get a null class and are kept.
    """
    return _assign_classes(docs, config).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate to one row per class, preserving all columns and all rows with a null id.

    The row with the minimum id is kept. If several rows share that id, only one of them is kept.
    """
    representatives = _assign_classes(docs, config).where("doc_id = class_id")
    representatives = materialize(
        representatives.groupBy("doc_id").agg(
            F.min("digest").alias("digest"), F.count("*").alias("rows")
        )
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    retained_rows = join_lookup(
        rows, representatives, "doc_id", spread_by="row.text"
    ).where(
        F.col("doc_id").isNull()
        | (F.col("digest") == text_digest(text_or_empty("row.text")))
    )
    if representatives.where("rows > 1").isEmpty():
        return retained_rows.select("row.*")
    deduplicated = retained_rows.where("rows > 1").dropDuplicates(["doc_id"])
    return (
        retained_rows.where("rows IS NULL OR rows = 1")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _assign_classes(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    rows = select_id_and_text(docs)
    signatures = materialize(_compute_band_keys(rows, config))
    distinct = materialize(
        signatures.where("doc_id IS NOT NULL")
        .groupBy("digest", "load", "keys")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    roots = _find_component_roots(rows, distinct, config)
    classes = join_lookup(
        distinct.selectExpr("digest", "doc_id AS node"),
        roots,
        "node",
        spread_by="digest",
    )
    classes = classes.selectExpr("digest", "coalesce(root, node) AS class_id")
    return join_lookup(
        signatures.select("doc_id", "digest"), classes, "digest", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "if(doc_id IS NULL, NULL, class_id) AS class_id",
        "doc_id IS NULL OR doc_id = class_id AS kept",
        "digest",
    )


def _compute_band_keys(rows: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    def compute_keys(texts: pa.Array) -> pa.Array:
        return band_keys(
            word_shingles(texts, config.shingle_words), config.bands, config.band_size
        )

    return rows.select(
        "doc_id",
        text_digest("text").alias("digest"),
        F.greatest(F.octet_length("text"), F.lit(MIN_TEXT_BYTES)).alias("load"),
        slab_udf(compute_keys, "array<long>", row_bytes=MIN_TEXT_BYTES)("text").alias(
            "keys"
        ),
    )


def _find_component_roots(
    rows: DataFrame, distinct: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Map each distinct text (`node`) to its component's minimum id (`root`), omitting the roots themselves."""
    members = materialize(_bucket_neighbourhoods(distinct))
    candidates = materialize(
        distinct.join(members, "doc_id", "left_semi").select("doc_id", "digest")
    )
    texts = join_lookup(rows, candidates, "doc_id", spread_by="text", how="inner")
    texts = materialize(
        texts.where(F.col("digest") == text_digest("text"))
        .select("doc_id", "text")
        .distinct()
    )

    cell_load = _cell_load(members, config)
    cell_counts = members.groupBy("leader").agg(
        F.ceil(F.sum("load") / cell_load).alias("cells")
    )
    split_neighbourhoods = materialize(cell_counts.where("cells > 1"))
    cell_ids_sql = "if(doc_id = leader, sequence(0, cells - 1), array(pmod(xxhash64(doc_id, leader), cells)))"
    assignments = join_lookup(
        members, split_neighbourhoods, "leader", spread_by="doc_id"
    ).fillna(1, ["cells"])
    assignments = assignments.selectExpr(
        "leader", f"explode({cell_ids_sql}) AS cell", "doc_id"
    )
    roots = find_connected_components(_verified_links(assignments, texts, config))
    if split_neighbourhoods.isEmpty():
        return roots

    split_members = join_lookup(
        members, split_neighbourhoods, "leader", spread_by="doc_id", how="inner"
    )
    split_members = split_members.join(
        _find_unmatchable_members(split_members, texts, config), "doc_id", "left_anti"
    )
    cross_cell_edges = _verified_links(
        _unresolved_tiles(split_members, roots, config.cell_bytes), texts, config
    )
    return find_connected_components(roots.unionByName(cross_cell_edges))


def _bucket_neighbourhoods(distinct: DataFrame) -> DataFrame:
    """Pair each text with the `leader` (minimum id) of every bucket it shares with another text."""
    banded = distinct.select("doc_id", "load", F.explode("keys").alias("key"))
    buckets = banded.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.where("size > 1").drop("size"))
    return (
        join_lookup(banded, shared_buckets, "key", spread_by="doc_id", how="inner")
        .drop("key")
        .distinct()
    )


def _cell_load(members: DataFrame, config: NearDuplicateConfig) -> float:
    """Return the target cell size in bytes. Like hot keys, cells that would skew a partition are split."""
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = (
        HOT_KEY_LOAD_THRESHOLD
        * (members.agg(F.sum("load")).first()[0] or 0)
        / num_partitions
    )
    return min(
        config.cell_bytes, max(skew_threshold, config.cell_bytes / MAX_SPLIT_FACTOR)
    )


def _find_unmatchable_members(
    split_members: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Find members that share too little shingle weight with all others combined to match any of them."""
    members = split_members.select("doc_id", "load").distinct()
    num_buckets = math.ceil(
        members.agg(F.sum("load")).first()[0] / config.cell_bytes / CELLS_PER_COUNT
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, row_indices, shingles, _ = word_shingles(
                batch["text"], config.shingle_words
            ).unit_strips()
            columns = (
                shingles,
                batch["doc_id"].to_numpy()[row_indices],
                1 / np.bincount(row_indices)[row_indices],
            )
            postings = _merge_postings(
                np.rec.fromarrays(columns, _POSTING_DTYPE).view(np.ndarray)
            )
            yield serialize_records(postings, postings["shingle"], num_buckets)

    def sum_unique_shares(payloads: pa.Table) -> pa.Table:
        postings = _merge_postings(deserialize_records(payloads, _POSTING_DTYPE))
        doc_ids, doc_indices = np.unique(postings["doc_id"], return_inverse=True)
        return pa.table(
            {"doc_id": doc_ids, "share": np.bincount(doc_indices, postings["share"])}
        )

    return (
        map_slabs(
            texts.join(members, "doc_id", "left_semi"),
            emit_postings,
            PAYLOAD_SCHEMA,
            config.cell_bytes,
        )
        .groupBy("bucket")
        .applyInArrow(sum_unique_shares, "doc_id long, share double")
        .groupBy("doc_id")
        .agg(F.sum("share").alias("share"))
        .where(F.col("share") > 1 - config.threshold + 1e-9)
    )


def _merge_postings(postings: np.ndarray) -> np.ndarray:
    """Deduplicate postings by shingle, zeroing `share` for shingles that occur more than once."""
    order = np.argsort(postings["shingle"])
    run_starts, run_lengths = find_equal_runs(postings["shingle"][order])
    merged = postings[order[run_starts]]
    merged["share"] *= run_lengths == 1
    return merged


def _unresolved_tiles(
    split_members: DataFrame, roots: DataFrame, block_bytes: int
) -> DataFrame:
    """Build tiles that compare members outside a neighbourhood's largest class with every other member.

    Neighbourhoods with the same largest class overlap heavily, so they are merged before tiling.
    """
    with_roots = join_lookup(
        split_members,
        roots.withColumnRenamed("node", "doc_id"),
        "doc_id",
        spread_by="leader",
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "doc_id"))
    )
    class_sizes = with_roots.groupBy("leader", "root").agg(F.count("*").alias("size"))
    largest_classes = class_sizes.groupBy("leader").agg(
        F.max(F.struct("size", "root"))["root"].alias("core")
    )
    members = join_lookup(with_roots, largest_classes, "leader", spread_by="doc_id")
    members = materialize(
        members.selectExpr(
            "core", "doc_id", "load", "root <> core AS active"
        ).distinct()
    )
    return deal_to_tiles(members, "core", "doc_id", block_bytes).select(
        "core", *TILE_COLUMNS, "doc_id"
    )


def _verified_links(
    assignments: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return a spanning forest of each cell's verified edges. All columns but `doc_id` form the cell key."""

    def build_spanning_forest(cell: pa.Table) -> pa.Table:
        ids = cell["doc_id"].to_numpy()
        similarity = pairwise_jaccard(
            word_shingles(cell["text"].combine_chunks(), config.shingle_words)
        )
        roots = min_component_labels(
            ids, *np.nonzero(np.triu(similarity >= config.threshold, 1))
        )
        return pa.table({"node": ids[roots != ids], "root": roots[roots != ids]})

    key_columns = [name for name in assignments.columns if name != "doc_id"]
    return (
        assignments.join(texts, "doc_id")
        .groupBy(*key_columns)
        .applyInArrow(build_spanning_forest, "node long, root long")
    )
