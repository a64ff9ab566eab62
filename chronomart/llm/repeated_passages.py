"""Cross-document exact substring deduplication using a partitioned suffix array.

Every window of `length` bytes has an anchor (minimizer): the minimum hash of its 24-byte substrings.
Identical windows have the same anchor, so suffixes can be partitioned into buckets by anchor and each
bucket sorted independently. Adjacent windows usually share an anchor and are shuffled as one segment.

1. Shuffle only the anchors to find those that occur in multiple documents. No other window can repeat.
2. Shuffle the segments with those anchors and build a suffix array per bucket. Suffixes with the same
   first `length` bytes are occurrences of one substring, which is kept only in the earliest document.
3. Join the duplicate spans back to their documents and remove them.

Anchors are used only for partitioning and candidate selection; removal is decided by comparing bytes.
Frequent passages do not cause skew: only the first of several identical texts is processed, and each
batch resolves its own duplicates before either shuffle, so a passage reaches its bucket from one
document per batch.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    find_equal_runs,
    expand_ranges,
    merge_ranges,
    mix64,
    counts_to_offsets,
    lookup_indices,
)
from chronomart.llm.documents import text_digest, select_id_and_text
from chronomart.llm.parcels import (
    PAYLOAD_SCHEMA,
    deserialize_records,
    serialize_records,
)
from chronomart.llm.suffix_sort import sort_suffixes
from chronomart.llm.texts import BATCH_BYTES, to_binary_array, flatten_bytes, map_slabs
from chronomart.operators.joins import join_lookup
from chronomart.storage.scratch import materialize

ANCHOR_BYTES = 24
# Texts are hashed in chunks that fit in the CPU cache, then combined in much larger batches.
HASH_CHUNK_BYTES = 64 * 1024
# Each bucket is sub-partitioned by anchor to reduce the memory needed to build its suffix array.
PARTS_PER_BUCKET = 8

_ANCHOR_OCCURRENCE_DTYPE = np.dtype([("mark", "i4"), ("doc_id", "i8"), ("shared", "?")])
_SPANS_SCHEMA = "doc_id long, variant long, start int, end int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every byte covered by a `length`-byte window that also occurs in a document with a smaller id.

    Returns one row per row of `docs`: `doc_id`, `n_bytes`, the maximal `removed` byte ranges
    (end exclusive) and the `kept` bytes, which may start or end mid-character. Matching uses the UTF-8
    bytes of the unmodified input texts. Each bucket corresponds to about `bucket_bytes` of the corpus.

    Null text is treated as empty. Rows with the same id are never deduplicated against each other, and
    each gets the spans of its own text. Rows with a null id are kept whole and do not affect other rows.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"passages must be at least {ANCHOR_BYTES} bytes long")
    docs_with_id = select_id_and_text(docs).where("doc_id IS NOT NULL")
    variant = F.xxhash64("text")
    text_digests = materialize(
        docs_with_id.select(
            "doc_id",
            variant.alias("variant"),
            F.octet_length("text").alias("end"),
            text_digest("text").alias("digest"),
        )
    ).where(F.col("end") >= length)
    duplicates = materialize(_exact_duplicate_spans(text_digests))
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(
        shuffle_partitions,
        math.ceil((text_digests.agg(F.sum("end")).first()[0] or 0) / bucket_bytes),
    )

    # All joins with the texts are outer joins on the same side, so they reuse one shuffle.
    deduplicated_text = F.when(F.array_contains("copied", variant), "").otherwise(
        F.col("text")
    )
    shared_anchors = (
        docs_with_id.join(
            duplicates.groupBy("doc_id").agg(F.collect_set("variant").alias("copied")),
            "doc_id",
            "left",
        )
        .select("doc_id", deduplicated_text.alias("text"))
        .transform(
            map_slabs,
            partial(_emit_anchor_occurrences, length=length, buckets=buckets),
            PAYLOAD_SCHEMA,
            BATCH_BYTES,
        )
        .groupBy("bucket")
        .applyInArrow(_find_shared_anchors, "doc_id long, mark int")
        .groupBy("doc_id")
        .agg(F.collect_list("mark").alias("marks"))
    )
    spans = (
        docs_with_id.join(shared_anchors, "doc_id", "left")
        .select(
            "doc_id",
            F.expr("if(marks IS NULL, '', text) AS text"),
            "marks",
            variant.alias("variant"),
        )
        .transform(
            map_slabs,
            partial(_emit_segments, length=length, buckets=buckets),
            PAYLOAD_SCHEMA,
            BATCH_BYTES,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda parcels: _find_repeated_spans(parcels, length), _SPANS_SCHEMA
        )
        .unionByName(duplicates)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("variant", "start", "end")).alias("spans"))
    )
    docs_without_id = select_id_and_text(docs).where("doc_id IS NULL")
    docs_with_spans = docs_with_id.join(spans, "doc_id", "left").unionByName(
        docs_without_id, allowMissingColumns=True
    )
    return map_slabs(
        docs_with_spans.withColumn("variant", variant), _remove_spans, _RESULT_SCHEMA
    )


def _exact_duplicate_spans(text_digests: DataFrame) -> DataFrame:
    """Return a full-text span for each exact duplicate of an earlier document."""
    id_bounds = text_digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = join_lookup(
        text_digests,
        id_bounds.where("first < last"),
        "digest",
        spread_by="doc_id",
        how="inner",
    )
    return (
        duplicates.where("doc_id > first")
        .selectExpr("doc_id", "variant", "0 AS start", "end")
        .distinct()
    )


class _Segments(NamedTuple):
    """Runs of consecutive windows within one text that have the same anchor."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    @property
    def mark(self) -> np.ndarray:
        """A 32-bit anchor fingerprint, which rarely collides within a bucket."""
        return (self.anchor >> 32).astype(np.uint32).view(np.int32)

    def take(self, indices: np.ndarray) -> "_Segments":
        return _Segments(*(column[indices] for column in self))


def _max_windows_per_segment(length: int) -> int:
    """Return how many windows can cover one anchor, which is the limit for a segment."""
    return length - ANCHOR_BYTES + 1


def _segment_dtype(length: int) -> np.dtype:
    """Return the record dtype for shuffled segments.

    `part` is the sub-partition within the bucket, or `PARTS_PER_BUCKET` for a known duplicate.
    `variant` distinguishes the texts of rows that share an id.
    """
    location_fields = [("doc_id", "i8"), ("variant", "i8"), ("start", "i4")]
    content_fields = [
        ("windows", "i4"),
        ("bytes", "u1", length + _max_windows_per_segment(length) - 1),
    ]
    return np.dtype([*location_fields, ("part", "u1"), ("content", content_fields)])


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum hash within each window of `length` bytes."""
    words = sliding_uint64(data) * GOLDEN_GAMMA
    hashes = np.zeros(len(data) - ANCHOR_BYTES + 1, np.uint64)
    for offset in range(0, ANCHOR_BYTES, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes ^= hashes >> 29
        hashes *= GOLDEN_GAMMA
    covered = 1
    while step := min(covered, _max_windows_per_segment(length) - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _split_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> _Segments:
    """Group windows into segments, excluding windows that cross a text boundary."""
    start_chunks = [np.zeros(0, np.int64)]
    anchor_chunks = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(data) - length + 1, HASH_CHUNK_BYTES):
        anchors = _window_anchors(
            data[chunk_start : chunk_start + HASH_CHUNK_BYTES + length - 1], length
        )
        is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_run_start[
            offsets[
                slice(
                    *np.searchsorted(offsets, [chunk_start, chunk_start + len(anchors)])
                )
            ]
            - chunk_start
        ] = True
        local_starts = np.flatnonzero(is_run_start)
        start_chunks.append(local_starts + chunk_start)
        anchor_chunks.append(anchors[local_starts])
    run_starts = np.concatenate(start_chunks)
    run_anchors = np.concatenate(anchor_chunks)
    row = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(run_starts, offsets))
    )
    run_lengths = np.minimum(
        np.diff(run_starts, append=len(data)),
        offsets[row + 1] - length + 1 - run_starts,
    )

    max_windows = _max_windows_per_segment(length)
    run, segment_idx = expand_ranges(-(-np.maximum(run_lengths, 0) // max_windows))
    start = run_starts[run] - offsets[row[run]] + segment_idx * max_windows
    return _Segments(
        row[run],
        start,
        np.minimum(run_lengths[run] - segment_idx * max_windows, max_windows),
        mix64(run_anchors[run]),
    )


def _min_doc_id_per_value(
    values: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values. Return each value's code and the minimum document id per code."""
    buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    encoded = pa.Array.from_buffers(
        pa.binary(values.itemsize), len(values), [None, buffer]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, np.ascontiguousarray(doc_ids))
    return codes, min_doc_ids


def _flag_shared_values(
    values: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each value occurs in another document, and whether in an earlier one."""
    codes, min_doc_ids = _min_doc_id_per_value(values, doc_ids)
    is_duplicate = min_doc_ids[codes] < doc_ids
    is_shared = np.zeros(len(min_doc_ids), bool)
    is_shared[codes[is_duplicate]] = True
    return is_shared[codes], is_duplicate


def _partition_hashes(
    anchors: np.ndarray, doc_ids: np.ndarray, is_duplicate: np.ndarray
) -> np.ndarray:
    """Return each record's partition hash: its anchor, or its hashed id for in-batch duplicates to avoid skew."""
    return np.where(is_duplicate, mix64(doc_ids.astype(np.uint64)), anchors)


def _emit_anchor_occurrences(
    slabs: Iterator[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in slabs:
        segments = _split_segments(*flatten_bytes(batch["text"]), length)
        segments = segments.take(find_equal_runs(segments.row, segments.anchor)[0])
        doc_ids = batch["doc_id"].to_numpy()[segments.row]
        is_shared, is_duplicate = _flag_shared_values(segments.anchor, doc_ids)
        occurrences = np.rec.fromarrays(
            [segments.mark, doc_ids, is_shared], _ANCHOR_OCCURRENCE_DTYPE
        ).view(np.ndarray)
        yield serialize_records(
            occurrences,
            _partition_hashes(segments.anchor, doc_ids, is_duplicate),
            buckets,
        )


def _find_shared_anchors(parcels: pa.Table) -> pa.Table:
    """Return (doc_id, mark) pairs for the anchors in a bucket that occur in multiple documents."""
    occurrences = deserialize_records(parcels, _ANCHOR_OCCURRENCE_DTYPE)
    is_shared, _ = _flag_shared_values(occurrences["mark"], occurrences["doc_id"])
    shared_idx = np.flatnonzero(is_shared | occurrences["shared"])
    return pa.table(
        {
            "doc_id": occurrences["doc_id"][shared_idx],
            "mark": occurrences["mark"][shared_idx],
        }
    )


def _emit_segments(
    slabs: Iterator[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    dtype = _segment_dtype(length)
    width = dtype["content"]["bytes"].itemsize
    for batch in slabs:
        data, offsets = flatten_bytes(batch["text"])
        segments = _filter_marked_segments(
            _split_segments(data, offsets, length), batch["marks"]
        )
        doc_ids = batch["doc_id"].take(segments.row).to_numpy()
        starts = offsets[segments.row] + segments.start
        segment_bytes = sliding_window_view(np.pad(data, (0, width)), width)[starts]

        records = np.zeros(len(doc_ids), dtype)
        records["doc_id"], records["start"] = doc_ids, segments.start
        records["variant"] = batch["variant"].to_numpy()[segments.row]
        content = records["content"]
        content["windows"] = segments.windows
        content["bytes"] = (
            segment_bytes * np.tri(width, dtype=np.uint8)[segments.windows + length - 2]
        )
        _, is_duplicate = _flag_shared_values(content, doc_ids)
        content["bytes"][is_duplicate] = 0
        records["part"] = np.where(
            is_duplicate, PARTS_PER_BUCKET, segments.mark % PARTS_PER_BUCKET
        )
        yield serialize_records(
            records, _partition_hashes(segments.anchor, doc_ids, is_duplicate), buckets
        )


def _filter_marked_segments(segments: _Segments, marks: pa.ListArray) -> _Segments:
    """Keep the segments whose anchor fingerprint is listed in their row's `marks`."""
    rows = pc.list_parent_indices(marks).to_numpy()
    lookup_keys = (rows << 32) + marks.flatten().to_numpy()
    match_idx = lookup_indices((segments.row << 32) + segments.mark, lookup_keys)
    return segments.take(np.flatnonzero(match_idx < len(lookup_keys)))


def _find_repeated_spans(parcels: pa.Table, length: int) -> pa.Table:
    """Build a bucket's suffix array and return the span of each segment that occurs in earlier documents."""
    records = deserialize_records(parcels, _segment_dtype(length))
    window_start = np.zeros(len(records), np.int32)
    window_end = records["content"]["windows"].copy()
    for part in range(PARTS_PER_BUCKET):
        record_idx = np.flatnonzero(records["part"] == part)
        doc_ids = records["doc_id"][record_idx]
        is_duplicate = (
            _min_doc_id_per_window(records["content"][record_idx], doc_ids, length)
            < doc_ids[:, None]
        )
        # All windows of a segment overlap, so its duplicate windows form a single span.
        window_start[record_idx] = is_duplicate.argmax(axis=1)
        window_end[record_idx] = (
            is_duplicate.shape[1] - is_duplicate[:, ::-1].argmax(axis=1)
        ) * is_duplicate.any(axis=1)
    spans = {
        "doc_id": records["doc_id"],
        "variant": records["variant"],
        "start": records["start"] + window_start,
        "end": records["start"] + window_end + (length - 1),
    }
    return pa.table({name: column[window_end > 0] for name, column in spans.items()})


def _min_doc_id_per_window(
    contents: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each window of each segment, return the minimum document id among identical windows."""
    codes, segment_min_ids = _min_doc_id_per_value(contents, doc_ids)
    distinct = np.empty(len(segment_min_ids), contents.dtype)
    distinct[codes] = contents
    width = distinct["bytes"].shape[1]
    segment, window = expand_ranges(distinct["windows"])
    suffixes, ties = sort_suffixes(
        distinct["bytes"].reshape(-1), segment * width + window, length
    )

    segment, window = np.divmod(suffixes, width)
    window_min_ids = np.full(
        (len(segment_min_ids), _max_windows_per_segment(length)), np.iinfo(np.int64).max
    )
    window_min_ids[segment, window] = np.minimum.reduceat(
        segment_min_ids[segment], np.flatnonzero(~ties)
    )[np.cumsum(~ties) - 1]
    return window_min_ids[codes]


def _remove_spans(slabs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slabs:
        data, offsets = flatten_bytes(batch["text"])
        row = pc.list_parent_indices(batch["spans"]).to_numpy()
        variant, start, end = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        same_variant = variant == batch["variant"].to_numpy()[row]
        # Pack the row index into the high bits so spans from different rows are never merged.
        start, end = merge_ranges(
            (row[same_variant] << 32) + start[same_variant],
            (row[same_variant] << 32) + end[same_variant],
        )
        row = start >> 32
        start = start & 0xFFFFFFFF
        end = end & 0xFFFFFFFF

        boundaries = np.column_stack(
            [offsets[row] + start, offsets[row] + end]
        ).reshape(-1)
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        span_offsets = np.searchsorted(row, np.arange(len(offsets))).astype(np.int32)
        removed = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, removed),
                "kept": to_binary_array(
                    data[keep_mask],
                    offsets - counts_to_offsets(end - start)[span_offsets],
                ),
            }
        )
