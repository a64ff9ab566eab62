"""Test token ids against `tokenizers`, tree-based first fit against a linear scan, and the packing round trip."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chronomart.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from chronomart.llm.tokenizing import Encoder, merge_ranks, read_tokenizer_definition
from tests.llm.support import make_documents_df, prose

FRAGMENTS = [*"  \n\t\xa0\u2003\x85\x1c", *"aé語🙂!", "'s", "12", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    ranks = merge_ranks(read_tokenizer_definition())
    assert ranks
    return Encoder(read_tokenizer_definition(), ranks)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_distinct_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoding_matches_reference_tokenizer_on_corpus_and_low_code_points(
    tokenizer, encoder, data_root
):
    texts = pq.read_table(data_root / "sf0.01" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts += [
        f"a a{chr(code)}a 1{chr(code)}1 !{chr(code)}! {chr(code) * 3} a"
        for code in range(0x900)
    ]
    assert encode_texts(encoder, texts) == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_other_tokenizers_fall_back_to_whole_text_encoding():
    definition = read_tokenizer_definition(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    texts = ["Hello  World", "", prose(1, 50)]
    expected = [
        Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encode_texts(Encoder(definition, merge_ranks(definition)), texts) == expected


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=50))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        target_bin = next(
            bin_index
            for bin_index, load in enumerate(bin_loads)
            if load + sizes[item] <= 20
        )
        expected[item] = (target_bin, bin_loads[target_bin])
        bin_loads[target_bin] += sizes[item]
    assert (
        dict(
            enumerate(
                zip(*first_fit_decreasing(np.array(sizes, np.int64), 20), strict=True)
            )
        )
        == expected
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [(n, prose(n, n % 40)) for n in range(300)] + [
        (300, None),
        (None, "no id"),
        (301, prose(0, 30_000)),
    ]
    chunks_df = pack_documents(
        make_documents_df(spark, rows), sequence_length=128, group_bytes=50_000
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(chunks_df).collect()
    }
    restored = defaultdict(list)
    for chunk in chunks_df.orderBy("start").collect():
        assert chunk.start == len(restored[chunk.doc_id])
        restored[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()

    assert restored == {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for n, text in rows
    }
    lengths = list(map(len, sequences.values()))
    assert sum(lengths) == sum(map(len, restored.values())) and max(lengths) == 128
    assert sum(lengths) > 0.98 * 128 * len(lengths)


def test_packing_depends_on_seed_but_not_partitioning(spark):
    rows = [(n // 2, prose(n // 2, 30)) for n in range(200)]

    def collect_chunks(num_partitions: int, seed: int) -> Counter:
        return Counter(
            pack_documents(
                make_documents_df(spark, rows, num_partitions),
                group_bytes=9000,
                seed=seed,
            ).collect()
        )

    baseline = collect_chunks(1, seed=0)
    assert baseline.total() == len(rows)
    assert baseline == collect_chunks(5, seed=0) != collect_chunks(5, seed=1)


def test_identical_rows_are_distributed_across_groups(spark):
    chunks = pack_documents(
        make_documents_df(spark, [(None, "again")] * 3000), group_bytes=20_000
    ).collect()
    group_sizes = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert group_sizes.total() == 3000 and max(group_sizes.values()) < 750


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []
