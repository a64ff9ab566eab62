"""Compare suffix sorting with Python's sort, and passage removal with a brute-force index of all windows."""

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chronomart.llm.queries import suffix_dedup
from chronomart.llm.repeated_passages import remove_repeated_passages
from chronomart.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    get_physical_plan,
    prose,
)


def brute_force_repeated_passages(rows: list[tuple], length: int = 50) -> Counter:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    results = Counter()
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"\1" * length
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        )
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[
            doc_id,
            len(data),
            tuple((run[0], run[-1] + 1) for run in runs),
            retained_bytes,
        ] += 1
    return results


def removed(spark, rows: list[tuple], **options) -> Counter:
    results = remove_repeated_passages(
        make_documents_df(spark, rows), **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 9, b"a" * 23]), max_size=40
    ),
    st.integers(19, 60),
)
def test_suffix_sort_matches_python_sort(parts, depth):
    text = b"".join(parts)
    starts = np.arange(max(len(text) - depth + 1, 0))
    suffixes, ties = sort_suffixes(np.frombuffer(text, np.uint8), starts, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == starts.tolist()
    assert prefixes == sorted(prefixes)
    assert ties.tolist() == [
        i > 0 and prefixes[i] == prefixes[i - 1] for i in range(len(prefixes))
    ]


@pytest.mark.parametrize("length", [50, 24, 77])
def test_passage_removal_matches_brute_force(spark, length):
    rng, source = Random(length), prose(1, 600)
    texts = [
        source,
        replace_random_words(source, 1, 30),
        "la " * 300,
        "la " * 40,
        "x" * 500,
        "x" * 49,
        "x" * 50,
    ]
    for seed in range(120):
        start = rng.randrange(len(source))
        texts.append(
            prose(seed + 10, seed % 5)
            + source[start : start + rng.randint(20, 110)]
            + prose(-seed, seed % 3)
        )
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    assert removed(
        spark, rows, length=length, bucket_bytes=1000
    ) == brute_force_repeated_passages(rows, length)


def test_ignores_matches_spanning_document_boundaries_and_repeats_within_a_document(
    spark,
):
    passage = "".join(map(chr, range(40, 120)))
    rows = [(1, passage[:40]), (2, passage[40:]), (3, passage + passage)]
    assert all(spans == () for _, _, spans, _ in removed(spark, rows))


def test_edge_cases_match_brute_force(spark, as_if_large):
    long_text = prose(2, 60_000)
    a = prose(3, 30)
    b = prose(4, 30)
    rows = [
        (1, None),
        (2, ""),
        (None, a),
        (3, long_text),
        (4, replace_random_words(long_text, 1, 200)),
        (5, a),
        (5, a),
        (6, a),
        (6, b + a),
    ]
    rows += [
        (2**63 - 1, b),
        (-(2**63), "日本語" * 30),
        (7, "é" + "本語日" * 30),
        (8, "\0" * 60),
        (9, "\0" * 55),
    ]
    assert removed(spark, rows) == brute_force_repeated_passages(rows)
    assert removed(spark, []) == Counter()


def test_suffix_dedup_reports_removal_statistics(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = (
        spark.read.parquet(str(data_dir / "documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (n, size, size - len(retained_bytes), len(spans))
        for n, size, spans, retained_bytes in brute_force_repeated_passages(rows)
    }
    assert {
        tuple(row)[:4] for row in suffix_dedup(spark, str(data_dir)).collect()
    } == expected


def test_three_joins_reuse_one_text_shuffle(spark, data_root, as_if_large):
    result_df = remove_repeated_passages(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    )
    result_df.collect()
    assert get_physical_plan(result_df).count("ReusedExchange") == 2
