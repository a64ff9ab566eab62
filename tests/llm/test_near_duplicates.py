"""Test DartMinHash's statistical guarantees and compare duplicate clusters with an all-pairs reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chronomart.llm import near_duplicates
from chronomart.llm.dart_minhash import (
    NO_DART,
    WeightedSets,
    minhash_signatures,
    pairwise_jaccard,
    word_shingles,
)
from chronomart.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    find_connected_components,
    prose,
)


def shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / max((a | b).total(), 1)


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = combinations(texts, 2)
    return find_connected_components(
        texts,
        [
            (a, b)
            for a, b in pairs
            if texts[a] == texts[b]
            or jaccard(shingles_by_id[a], shingles_by_id[b]) >= 0.8
        ],
    )


@pytest.mark.parametrize("elements", [1, 7, 5000])
def test_signature_collision_rate_approximates_weighted_jaccard(elements):
    weights = np.random.default_rng(elements).uniform(0.1, 4, (2, elements))
    sets = WeightedSets(
        2,
        np.repeat([0, 1], elements),
        np.tile(np.arange(elements, dtype="u8"), 2),
        weights.ravel(),
    )
    a, b = minhash_signatures(sets, 4096)
    assert np.mean(a == b) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signatures_are_batch_independent_and_only_empty_sets_have_no_darts():
    texts = ["one", prose(1, 3000), "", " \n", prose(2, 40)]
    batch_signatures = minhash_signatures(word_shingles(pa.array(texts), 5), 64)
    assert [row.tolist() for row in batch_signatures] == [
        minhash_signatures(word_shingles(pa.array([t]), 5), 64)[0].tolist()
        for t in texts
    ]
    assert (batch_signatures == NO_DART).sum(axis=1).tolist() == [0, 0, 64, 64, 0]


def test_pairwise_jaccard_is_exact():
    base = prose(3, 60)
    texts = [
        base,
        base.upper(),
        replace_random_words(base, 1, 2),
        f"{base} {base}",
        "a " * 30,
        "a " * 20,
        "a b",
        "a\tb",
        "b a",
        "",
    ]
    texts += ["x" * 20 + "a" + "x" * 20, "x" * 20 + "b" + "x" * 20]
    expected = [[jaccard(shingles(a), shingles(b)) for b in texts] for a in texts]
    assert (
        pairwise_jaccard(word_shingles(pa.array(texts), 5), matrix_cells=200).tolist()
        == expected
    )


@pytest.mark.parametrize("cell_bytes", [NearDuplicateConfig.cell_bytes, 12_000])
def test_clusters_match_brute_force_regardless_of_cell_size(spark, cell_bytes):
    original = prose(10, 150)
    boilerplate = prose(11, 80)
    texts = [
        replace_random_words(original, seed, 1 + seed % 4) for seed in range(40)
    ] + [original] * 3
    texts += [
        f"{boilerplate} {prose(100 + seed // 2, 14)} {prose(200 + seed, 2)}"
        for seed in range(40)
    ]
    for step in range(12):
        texts.append(
            replace_random_words(texts[-1], step, 1) if step else prose(12, 100)
        )
    texts += [prose(seed, 30) for seed in range(300, 320)]
    texts_by_id = dict(
        zip(
            np.random.default_rng(0).permutation(len(texts)).tolist(),
            texts,
            strict=True,
        )
    )

    results = near_duplicate_classes(
        make_documents_df(spark, texts_by_id.items()),
        NearDuplicateConfig(cell_bytes=cell_bytes),
    ).collect()
    assert {row.doc_id: row.class_id for row in results} == brute_force_clusters(
        texts_by_id
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in results)


def test_large_near_duplicate_and_boilerplate_groups_skip_tiling(spark, monkeypatch):
    original = prose(13, 300)
    boilerplate = prose(14, 70)
    texts = [replace_random_words(original, seed, 1) for seed in range(200)]
    texts += [f"{boilerplate} {prose(400 + seed, 20)}" for seed in range(200)]
    tiled_dfs = []
    original_tile_fn = near_duplicates.deal_to_tiles
    monkeypatch.setattr(
        near_duplicates,
        "deal_to_tiles",
        lambda *args: tiled_dfs.append(original_tile_fn(*args)) or tiled_dfs[-1],
    )

    results = near_duplicate_classes(
        make_documents_df(spark, enumerate(texts)),
        NearDuplicateConfig(cell_bytes=80_000),
    ).collect()
    assert {row.doc_id: row.class_id for row in results} == {
        n: 0 if n < 200 else n for n in range(400)
    }
    assert [df.count() for df in tiled_dfs] == [0]


LONG_TEXT = prose(20, 120_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (None, LONG_TEXT),
    (4, LONG_TEXT),
    (5, replace_random_words(LONG_TEXT, 1, 50)),
    (6, "hi"),
    (6, "hi"),
    (7, "HI"),
]


def test_assigns_edge_case_rows_to_expected_clusters(spark, as_if_large):
    results = near_duplicate_classes(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    expected = [
        (1, 1),
        (2, 1),
        (3, 3),
        (None, None),
        (4, 4),
        (5, 4),
        (6, 6),
        (6, 6),
        (7, 6),
    ]
    assert Counter(map(tuple, results)) == Counter(
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_with_all_columns(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.digest) for row in deduplicated_df.collect()
    ) == Counter((n, "digest") for n in (1, 3, None, 4, 6))


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []
