"""Compare the pivot-based range join with the full cosine similarity matrix."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronomart.llm.embedding_duplicates import link_similar_vectors
from chronomart.session import create_literal_df
from tests.llm.support import find_connected_components


def collect_similar_pairs(spark, rows, **options) -> Counter:
    vectors_df = create_literal_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    name_collision_df = vectors_df.withColumns(
        {name: F.lit(0) for name in ("digest", "node", "cell", "n_links", "kept")}
    )
    return Counter(
        map(tuple, link_similar_vectors(name_collision_df, **options).collect())
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(3, 0.995), (6, 0.95), (32, 0.5)]
)
def test_similar_pairs_are_counted_once_across_cells_and_tiles(
    spark, dimensions, threshold
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(600, dimensions))
    dense_cluster = vectors[0] + 0.1 * rng.normal(size=(250, dimensions))
    matrix = rng.permutation(
        np.vstack(
            [vectors, dense_cluster, vectors[:30], vectors[:5], 3 * vectors[40:50]]
        )
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= threshold
    roots = find_connected_components(
        range(len(matrix)), np.argwhere(is_similar).tolist()
    )
    expected = Counter(
        (n, is_similar[n].sum() - 1, root, n == root) for n, root in roots.items()
    )
    assert (
        collect_similar_pairs(
            spark,
            enumerate(matrix.tolist()),
            threshold=threshold,
            cell_rows=40,
            block_rows=60,
        )
        == expected
    )


def test_handles_edge_case_vectors(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (22, [1e-300, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
        (31, [2.0, 0.0, 0.0]),
        (40, [5.0]),
        (41, [-5.0]),
    ]
    expected = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), None, 40, 41)]
    expected += [(20, 3, 20, True)] * 2 + [
        (21, 3, 20, False),
        (22, 3, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert collect_similar_pairs(spark, rows) == Counter(expected)


def test_long_vectors_differing_only_in_last_element_are_not_duplicates(spark):
    rows = [(1, [0.01] * 3000 + [9.0]), (2, [0.01] * 3000 + [-9.0])]
    assert collect_similar_pairs(spark, rows) == Counter(
        [(1, 0, 1, True), (2, 0, 2, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_similar_pairs(spark, []) == Counter()
