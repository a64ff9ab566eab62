"""Near-duplicate vector detection using an exact metric range join with pivot-based partitioning.

For unit vectors, cosine similarity >= t is equivalent to Euclidean distance <= r = sqrt(2 - 2t). Each
vector's home cell is that of its nearest pivot. The segment between two linked vectors in different cells
crosses the boundary between those cells, so one of the two is within r/2 of it. By the triangle
inequality, that vector is at most r further from the other pivot than from its own. A vector is
replicated only to the cells that satisfy both conditions, and each cell joins its home vectors with each
other and with the replicas it receives.

Cells are split into tiles of bounded size. Each tile returns link counts and a spanning forest rather
than all pairs. Pruning efficiency depends on the data: the more uniformly vectors are distributed over
many dimensions, the higher the replication factor.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.arrays import (
    min_component_labels,
    counts_to_offsets,
    lookup_indices,
)
from chronomart.llm.documents import text_digest
from chronomart.llm.tiles import TILE_COLUMNS, deal_to_tiles
from chronomart.operators.components import find_connected_components
from chronomart.operators.joins import join_lookup
from chronomart.storage.scratch import materialize

# Tolerance for replication checks, well above the floating-point error in any distance.
TOLERANCE = 1e-6
ROWS_PER_BATCH = 512

# Maps each vector dimension to its first cell id and its pivot matrix.
Pivots = dict[int, tuple[int, np.ndarray]]
# Fallback cell for vectors whose dimension is too rare to have a sampled pivot.
NO_PIVOT = -1

_VALID_VECTOR_FILTER = """vec_id IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))
    AND exists(embedding, x -> x <> 0)"""
_LINKS_SCHEMA = "digest binary, node long, links long, root long"


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    cell_rows: int = 2048,
    block_rows: int = 4096,
    max_pivots: int = 4096,
) -> DataFrame:
    """Link all vectors whose cosine similarity, in double precision, is at least `threshold`.

    Takes `vec_id` and `embedding`. For each row, returns `vec_id`, `n_links` (the number of other rows
    linked directly), `component_id` (the minimum id in its connected component) and `kept` (whether that
    id is its own). About one pivot is sampled per `cell_rows` distinct vectors, up to `max_pivots`, and
    each task joins two blocks of about `block_rows` rows. These three settings affect only performance.

    Vectors that are null, empty or all zero, or contain null or non-finite values, are never linked.
    Vectors of different dimensions are not linked to each other. Duplicate rows link to each other, and
    distinct vectors with the same minimum `vec_id` share a component. Rows with a null id have no links
    and no component, and are kept.
    """
    keyed_vectors = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        F.when(
            F.expr(_VALID_VECTOR_FILTER), text_digest(F.col("embedding").cast("string"))
        ).alias("digest"),
    )
    distinct_vectors = materialize(
        keyed_vectors.groupBy("digest").agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    ).where("digest IS NOT NULL")
    pivots = _choose_pivots(
        distinct_vectors,
        min(max_pivots, math.ceil(distinct_vectors.count() / cell_rows)),
        threshold,
    )
    tile_results = materialize(
        deal_to_tiles(
            _cell_members(distinct_vectors, pivots, threshold),
            "cell",
            "digest",
            block_rows,
        )
        .groupBy("cell", *TILE_COLUMNS)
        .applyInArrow(lambda tile: _join_tile(tile, threshold), _LINKS_SCHEMA)
    )
    link_counts = tile_results.groupBy("digest").agg(F.sum("links").alias("links"))
    roots = find_connected_components(tile_results.select("node", "root").distinct())
    results = join_lookup(
        distinct_vectors.join(link_counts, "digest", "left"),
        roots,
        "node",
        spread_by="digest",
    ).selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, node) AS root",
    )
    return join_lookup(
        keyed_vectors.drop("embedding"), results, "digest", spread_by="vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "root IS NULL OR root = vec_id AS kept",
    )


def _threshold_to_radius(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold)


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of L2-normalised rows, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(
    distinct_vectors: DataFrame, sample_size: int, threshold: float
) -> Pivots:
    """Sample up to `sample_size` pivots, skipping close ones that would split a cluster of near-duplicates."""
    samples_by_dim = defaultdict(list)
    for row in distinct_vectors.orderBy("digest").select("embedding").take(sample_size):
        samples_by_dim[len(row.embedding)].append(row.embedding)
    pivots, n_cells = {}, 0
    for dim, vectors in samples_by_dim.items():
        unit_vectors = _normalise_vectors(pa.array(vectors))
        is_pivot = np.ones(len(vectors), bool)
        for i in range(len(unit_vectors)):
            if is_pivot[i]:
                distances = _cosines_to_distances(
                    unit_vectors[i + 1 :] @ unit_vectors[i]
                )
                is_pivot[i + 1 :] &= (
                    distances > _threshold_to_radius(threshold) + TOLERANCE
                )
        pivots[dim] = (n_cells, unit_vectors[is_pivot])
        n_cells += int(is_pivot.sum())
    return pivots


def _assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest pivot index and a mask of the other cells it must be replicated to."""
    cosines = unit_vectors @ pivots.T
    home_cells = cosines.argmax(axis=1)
    max_cosines = cosines.max(axis=1, keepdims=True)
    replica_mask = (
        _cosines_to_distances(cosines) - _cosines_to_distances(max_cosines)
        <= radius + TOLERANCE
    )
    replica_mask &= (
        max_cosines - cosines
        <= _cosines_to_distances(pivots[home_cells] @ pivots.T) * radius / 2 + TOLERANCE
    )
    replica_mask[np.arange(len(unit_vectors)), home_cells] = False
    return home_cells, replica_mask


def _cell_assignments(
    vectors: pa.Array, pivots: Pivots, radius: float
) -> pa.StructArray:
    dims = pc.list_value_length(vectors).to_numpy()
    home_cells = np.full(len(vectors), NO_PIVOT, np.int32)
    row_chunks = [np.zeros(0, np.int64)]
    cell_chunks = [np.zeros(0, np.int64)]
    for dim, (first_cell, pivot_matrix) in pivots.items():
        dim_rows = np.flatnonzero(dims == dim)
        for batch_rows in (
            dim_rows[start : start + ROWS_PER_BATCH]
            for start in range(0, len(dim_rows), ROWS_PER_BATCH)
        ):
            nearest_pivots, replica_mask = _assign_cells(
                _normalise_vectors(vectors.take(batch_rows)), pivot_matrix, radius
            )
            home_cells[batch_rows] = first_cell + nearest_pivots
            row_indices, cell_indices = np.nonzero(replica_mask)
            row_chunks.append(batch_rows[row_indices])
            cell_chunks.append(first_cell + cell_indices)
    row_indices = np.concatenate(row_chunks)
    cell_indices = np.concatenate(cell_chunks).astype(np.int32)
    offsets = counts_to_offsets(
        np.bincount(row_indices, minlength=len(vectors))
    ).astype(np.int32)
    replica_cells = pa.ListArray.from_arrays(
        offsets, cell_indices[np.argsort(row_indices, kind="stable")]
    )
    return pa.StructArray.from_arrays([home_cells, replica_cells], ["home", "visits"])


def _cell_members(
    distinct_vectors: DataFrame, pivots: Pivots, threshold: float
) -> DataFrame:
    """Explode each vector into an `active` row for its home cell and a replica for each cell in `visits`."""
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(pivots)
    radius = _threshold_to_radius(threshold)

    @F.arrow_udf("struct<home: int, visits: array<int>>")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        return _cell_assignments(vectors, broadcast_pivots.value, radius)

    assignments = materialize(
        distinct_vectors.withColumn("place", assign_cells_udf("embedding"))
    )
    return assignments.selectExpr(
        "*", "explode(array_append(place.visits, place.home)) AS cell"
    ).selectExpr(
        *distinct_vectors.columns,
        "cell",
        "place.home",
        "if(cell = place.home, place.visits, NULL) AS visits",
        "cell = place.home AS active",
        "1 AS load",
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Join a block of home vectors with itself or with another block in the same cell.

    Returns each linked vector with its link count (`links`) and component `root` within this tile.
    """
    columns = {
        name: tile[name].to_numpy() for name in ("node", "copies", "home", "block")
    }
    vectors = tile["embedding"].combine_chunks()
    dims = pc.list_value_length(vectors).to_numpy()
    left_block, right_block = (tile[name][0].as_py() for name in TILE_COLUMNS)
    in_lower_cell, home_indices = _lower_cell_visits(
        tile["visits"].combine_chunks(), columns["home"], tile["cell"][0].as_py()
    )

    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for dim in np.unique(dims):
        left_rows, right_rows = (
            np.flatnonzero((columns["block"] == block) & (dims == dim))
            for block in (left_block, right_block)
        )
        for left, right in _find_similar_pairs(
            vectors, left_rows, right_rows, threshold
        ):
            should_count = ~in_lower_cell[left, home_indices[right]] & (
                (left < right) | (left_block != right_block)
            )
            left = left[should_count]
            right = right[should_count]
            np.add.at(link_counts, left, columns["copies"][right])
            np.add.at(link_counts, right, columns["copies"][left])
            labels = min_component_labels(labels, left, right)
    roots = min_component_labels(columns["node"], np.arange(len(tile)), labels)
    result = pa.table(
        {
            "digest": tile["digest"],
            "node": tile["node"],
            "links": link_counts,
            "root": roots,
        }
    )
    return result.filter(link_counts > 0)


def _lower_cell_visits(
    replica_cells: pa.ListArray, home_cells: np.ndarray, cell: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of replication to lower-numbered home cells, and each row's home column in that mask.

    Two vectors replicated to each other's home cells are compared twice. To avoid double counting, only
    the lower-numbered cell counts their link.
    """
    lower_cells = np.unique(home_cells[home_cells < cell])
    in_lower_cell = np.zeros((len(home_cells), len(lower_cells) + 1), bool)
    in_lower_cell[
        pc.list_parent_indices(replica_cells).to_numpy(),
        lookup_indices(replica_cells.flatten().to_numpy(), lower_cells),
    ] = True
    in_lower_cell[:, -1] = False
    return in_lower_cell, lookup_indices(home_cells, lower_cells)


def _find_similar_pairs(
    vectors: pa.Array, left: np.ndarray, right: np.ndarray, threshold: float
):
    """Yield the row indices of pairs that meet the similarity threshold, processing `left` in batches."""
    if len(left) and len(right):
        left_vectors = _normalise_vectors(vectors.take(left))
        right_vectors = _normalise_vectors(vectors.take(right))
        for start in range(0, len(left), ROWS_PER_BATCH):
            matches = np.flatnonzero(
                left_vectors[start : start + ROWS_PER_BATCH] @ right_vectors.T
                >= threshold
            )
            yield left[start + matches // len(right)], right[matches % len(right)]
