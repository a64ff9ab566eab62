"""Serialize many small fixed-size records into one binary payload per bucket for shuffling.

With one Spark row per record, the size and time overhead would be several times the cost of the record.
"""

import numpy as np
import pyarrow as pa
import zstandard

from chronomart.llm.arrays import find_equal_runs, counts_to_offsets
from chronomart.llm.texts import to_binary_array, flatten_bytes

PAYLOAD_SCHEMA = "bucket long, compressed boolean, parcel binary"
# At high bucket counts, payloads become too small to benefit from being compressed individually.
MIN_COMPRESSED_BYTES = 512


def serialize_records(
    records: np.ndarray, hashes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Hash-partition records and serialize each non-empty bucket as a `PAYLOAD_SCHEMA` row."""
    bucket_ids = (hashes % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    run_starts, run_lengths = find_equal_runs(bucket_ids[order])
    payloads = to_binary_array(records.take(order), counts_to_offsets(run_lengths))
    should_compress = records.nbytes > MIN_COMPRESSED_BYTES * len(payloads)
    if should_compress:
        payloads = pa.array(
            list(map(zstandard.ZstdCompressor(level=1).compress, payloads.to_pylist()))
        )
    columns = (
        bucket_ids[order[run_starts]].astype(np.int64),
        np.full(len(payloads), should_compress),
        payloads,
    )
    return pa.record_batch(list(columns), ["bucket", "compressed", "parcel"])


def deserialize_records(payloads: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize `PAYLOAD_SCHEMA` rows into an array of records with the given dtype."""
    is_compressed = payloads["compressed"].to_numpy()
    raw_bytes, _ = flatten_bytes(
        payloads["parcel"].filter(~is_compressed).combine_chunks()
    )
    decompressed = map(
        zstandard.ZstdDecompressor().decompress,
        payloads["parcel"].filter(is_compressed).to_pylist(),
    )
    return np.frombuffer(b"".join([raw_bytes, *decompressed]), dtype)
