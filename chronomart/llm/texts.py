"""Convert text columns to arrays inside tasks, in size-bounded sub-batches called slabs.

Texts are never split across slabs, so a task needs memory for one slab or its longest text, whichever is larger.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.arrays import counts_to_offsets

SLAB_BYTES = 512 * 1024
BATCH_BYTES = 4 * 1024 * 1024
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

LOWER = 1
UPPER = 2
DIGIT = 4
SYMBOL = 8
BLANK = 16
NEWLINE = 32
LETTER = LOWER | UPPER
ALPHANUMERIC = LETTER | DIGIT


def _character_class(character: str) -> int:
    if character.isspace():
        return NEWLINE if character == "\n" else BLANK
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    return DIGIT if character.isdigit() else SYMBOL


def _fold_to_byte(character: str) -> int:
    code_point = ord(character.lower()[0])
    return code_point if code_point < 128 else 128 + code_point % 128


# Both lookup tables cover the Basic Multilingual Plane. Higher code points clip to the last entry, a symbol.
_CHARACTER_CLASSES = np.array(
    [_character_class(chr(code)) for code in range(1 << 16)], np.uint8
)
_FOLDED_BYTES = np.array(
    [_fold_to_byte(chr(code)) for code in range(1 << 16)], np.uint8
)


def split_into_slabs(
    texts: pa.Array, slab_bytes: int = SLAB_BYTES, row_bytes: int = 64
) -> Iterator[slice]:
    """Split a batch into balanced slices of about `slab_bytes`, counting `row_bytes` of overhead per row."""
    offsets = counts_to_offsets(
        pc.binary_length(texts).to_numpy() + np.int64(row_bytes)
    )
    slab_ids = offsets[:-1] * round(offsets[-1] / slab_bytes) // max(offsets[-1], 1)
    boundaries = [0, *(np.flatnonzero(np.diff(slab_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries) if start < end)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch, all outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_slabs(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    slab_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Apply `mapInArrow`, splitting each partition into slabs by the size of its non-null `text` column."""

    def transform_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return transform(
            batch[slab]
            for batch in batches
            for slab in split_into_slabs(batch["text"], slab_bytes)
        )

    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(transform_slabs, schema)


def slab_udf(
    func: Callable[..., pa.Array], return_type: str, row_bytes: int = 64
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` once per slab. The first input column must be non-null text."""

    def apply_per_slab(*columns: pa.Array) -> pa.Array:
        slabs = split_into_slabs(columns[0], row_bytes=row_bytes)
        return pa.concat_arrays(
            [func(*(column[slab] for column in columns)) for slab in slabs]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_per_slab, return_type)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of `data` between consecutive offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_characters(
    texts: list[str], newlines: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by newlines, into arrays with one element per code point.

    Returns each character's class, its lowercase form folded into a byte, and the text offsets.
    """
    separator = "\n" * newlines
    code_points = np.frombuffer(
        separator.join([*texts, ""]).encode("utf-32-le"), np.uint32
    )
    offsets = counts_to_offsets(
        np.array([len(text) + newlines for text in texts], np.int64)
    )
    return (
        _CHARACTER_CLASSES.take(code_points, mode="clip"),
        _FOLDED_BYTES.take(code_points, mode="clip"),
        offsets,
    )
