"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are tokenized map-side and split into pieces no longer than a sequence. A seeded hash
partitions the pieces into bounded-size groups, which are packed independently. Packing therefore needs
a single shuffle, and neither duplicate texts nor very large documents cause skew.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.arrays import expand_ranges, counts_to_offsets
from chronomart.llm.documents import select_id_and_text, total_bytes
from chronomart.llm.texts import BATCH_BYTES, to_binary_array, flatten_bytes, map_slabs
from chronomart.llm.tokenizing import Encoder, merge_ranks, read_tokenizer_definition

# Rows with the same id and text hash identically, so they are salted, with this many rows per salt.
MAX_COLOCATED_DUPLICATES = 16

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary"
_PACKED_SCHEMA = f"{_PIECES_SCHEMA}, sequence_id long, offset long"


class TournamentTree:
    """Tracks remaining bin capacity. Leaves are bins, and each node stores the maximum in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it. Return the bin index and the item's offset."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"no bin has room for {size}")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset within the bin. Equal sizes are placed in input order."""
    bins = TournamentTree(len(sizes), capacity)
    order = np.argsort(-sizes, kind="stable")
    placements = np.zeros((len(sizes), 2), np.int64)
    placements[order] = np.reshape(
        [bins.place(size) for size in sizes[order].tolist()], (-1, 2)
    )
    return placements[:, 0].copy(), placements[:, 1].copy()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = 1024,
    eos_token_id: int = 0,
    group_bytes: int = 8 * 1024 * 1024,
    seed: int = 0,
) -> DataFrame:
    """Append `eos_token_id` to each document and pack into sequences of at most `sequence_length` tokens.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`
    tokens, its token `ids` as little-endian uint32, its `sequence_id` and its `offset` in that sequence.
    Sequences have no gaps, and sequence ids are unique but not consecutive. A document is split only
    if it exceeds the sequence length. Each group holds about `group_bytes` of text.

    Null or empty text yields only the EOS token. Rows with a null id and duplicate rows are packed
    normally. The result depends on the seed. It depends on input partitioning only if a row has
    many duplicates.
    """
    rows = select_id_and_text(docs)
    num_groups = max(1, math.ceil(total_bytes(rows, row_bytes=64) / group_bytes))
    definition = read_tokenizer_definition(tokenizer_file)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (definition, merge_ranks(definition))
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, hash_counts = None, Counter()
        for batch in batches:
            encoder = encoder or Encoder(*tokenizer_broadcast.value)
            yield _tokenize_into_pieces(
                batch,
                _number_duplicates(batch["identity"], hash_counts),
                encoder,
                sequence_length,
                eos_token_id,
            )

    def pack(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        return _pack_group(
            pieces.drop_columns("group"), key[0].as_py(), sequence_length
        )

    group_id = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "start", "ids", "turn"), F.lit(num_groups)
    )
    sanitised = rows.withColumns(
        {"text": F.make_valid_utf8("text"), "identity": F.xxhash64("doc_id", "text")}
    )
    # Only distinct words need encoding, and larger batches have proportionally fewer of them.
    return (
        map_slabs(
            sanitised,
            tokenize,
            f"turn long, doc_tokens long, {_PIECES_SCHEMA}",
            BATCH_BYTES,
        )
        .withColumn("group", group_id)
        .drop("turn")
        .groupBy("group")
        .applyInArrow(pack, f"doc_tokens long, {_PACKED_SCHEMA}")
        .select(
            "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded `ids` and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _number_duplicates(row_hashes: pa.Array, hash_counts: Counter) -> np.ndarray:
    """Assign salts to duplicate rows within a partition. Any row order produces the same salts."""
    salts = []
    for row_hash in row_hashes.to_pylist():
        salts.append(hash_counts[row_hash] // MAX_COLOCATED_DUPLICATES)
        hash_counts[row_hash] += 1
    return np.array(salts)


def _tokenize_into_pieces(
    batch: pa.RecordBatch,
    salts: np.ndarray,
    encoder: Encoder,
    max_length: int,
    eos_token_id: int,
) -> pa.RecordBatch:
    """Tokenize a batch and split it into pieces, using the smallest dtype that fits the vocabulary."""
    ids, offsets = encoder.encode(batch["text"])
    token_dtype = np.min_scalar_type(max(encoder.id_count - 1, eos_token_id))
    ids = np.insert(ids.astype(token_dtype), offsets[1:], eos_token_id)
    doc_tokens = np.diff(offsets) + 1
    row_indices, piece_indices = expand_ranges(-(-doc_tokens // max_length))
    lengths = np.minimum(
        doc_tokens[row_indices] - piece_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "turn": salts[row_indices],
            "doc_tokens": doc_tokens[row_indices],
            "doc_id": batch["doc_id"].take(row_indices),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": to_binary_array(ids, counts_to_offsets(lengths)),
        }
    )


def _pack_group(pieces: pa.Table, group_id: int, capacity: int) -> pa.Table:
    # Sort so that sequence ids are deterministic across task retries, regardless of input order.
    sort_keys = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    pieces = pieces.take(pc.sort_indices(pieces, sort_keys))
    lengths = pieces["length"].to_numpy()
    sequence_indices, offsets = first_fit_decreasing(lengths, capacity)
    token_bytes, _ = flatten_bytes(pieces["ids"].combine_chunks())
    ids = to_binary_array(
        token_bytes.view(f"<u{len(token_bytes) // lengths.sum()}").astype("<u4"),
        counts_to_offsets(lengths),
    )
    packed_columns = {
        "ids": ids,
        "sequence_id": (group_id << 32) + sequence_indices,
        "offset": offsets,
    }
    return pa.table(
        {name: pieces[name] for name in pieces.column_names} | packed_columns
    )
