"""Score text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. Each text is
compressed with both, block by block, so the dictionary matters as much at the end of a long text as at
the start. The bytes saved by the good dictionary relative to the bad one, per byte of text, are
calibrated into a score. Calibration is out-of-fold: each labelled text is measured with dictionaries
trained without its fold. Scoring is a projection and needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chronomart.llm.learning import (
    MAX_LABELLED_ROWS,
    Classifier,
    ConstantClassifier,
    fit_calibration,
    label_counts,
    sample_labelled_docs,
)
from chronomart.llm.texts import slab_udf
from chronomart.storage.scratch import materialize

BLOCK_BYTES = 1024
COMPRESSION_LEVEL = 3
FOLDS = 3
MIN_TRAINING_BLOCKS = 10
# Short texts are noisy, so smooth every text with this many pseudo-bytes at the median saving.
PRIOR_BYTES = 32


class CompressionDictionaries(NamedTuple):
    """Serialized zstandard dictionaries for good and bad text."""

    good: bytes
    bad: bytes


@dataclass(frozen=True)
class QualityClassifier(Classifier):
    """Scores text by its calibrated compression saving. `typical` is the median saving per byte."""

    dictionaries: CompressionDictionaries
    typical: float
    calibration: IsotonicRegressionModel

    def _with_score(self, docs: DataFrame) -> DataFrame:
        savings = docs.withColumns(
            {
                "saved": _bytes_saved([self.dictionaries], F.lit(0)),
                "size": F.octet_length("text"),
            }
        )
        return self.calibration.transform(
            savings.withColumn("raw", _smoothed_saving(self.typical))
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED_ROWS,
    max_blocks: int = 8192,
    dictionary_bytes: int = 32 * 1024,
) -> Classifier:
    """Train a quality classifier on at most `max_labelled` documents in `labels` (`doc_id`, `label`).

    Label 1 means good. Each dictionary is trained on at most `max_blocks` blocks. Scores depend only on
    the text, and empty text scores as if both dictionaries compressed it equally well. If all examples
    share a label, every score equals that label. With no examples, every score is 0.5.
    """
    sample = sample_labelled_docs(docs, labels, max_labelled).withColumn(
        "fold", F.pmod("family", F.lit(FOLDS))
    )
    num_bad, num_good = label_counts(sample)
    if not (num_bad and num_good):
        return ConstantClassifier(
            num_good / (num_bad + num_good) if num_bad + num_good else 0.5
        )
    blocks_by_label = _training_blocks(sample, max_blocks)
    *fold_dictionaries, final_dictionaries = (
        CompressionDictionaries(
            *(
                _train_dictionary(blocks, held_out_fold, dictionary_bytes)
                for blocks in blocks_by_label
            )
        )
        for held_out_fold in range(FOLDS + 1)
    )
    bytes_saved = _bytes_saved(fold_dictionaries, F.col("fold"))
    out_of_fold = materialize(
        sample.select(
            "label", bytes_saved.alias("saved"), F.octet_length("text").alias("size")
        )
    )
    median_saving = (
        out_of_fold.agg(F.median(F.try_divide("saved", "size"))).first()[0] or 0.0
    )
    return QualityClassifier(
        final_dictionaries,
        median_saving,
        fit_calibration(
            out_of_fold.withColumn("raw", _smoothed_saving(median_saving)), -1.0, 1.0
        ),
    )


def _smoothed_saving(median_saving: float) -> Column:
    smoothed = (F.col("saved") + median_saving * PRIOR_BYTES) / (
        F.col("size") + PRIOR_BYTES
    )
    return F.when(F.col("size") > 0, smoothed).otherwise(0.0)


def _bytes_saved(
    dictionary_pairs: Sequence[CompressionDictionaries], pair_index: Column
) -> Column:
    """Return the bytes saved by compressing `text` with the selected pair's good dictionary over its bad one."""

    def compute_savings(texts: pa.Array, pair_indices: pa.Array) -> pa.Array:
        compressors = [
            list(map(_compressor, dictionaries)) for dictionaries in dictionary_pairs
        ]
        savings = []
        for text, index in zip(
            texts.cast(pa.large_binary()).to_pylist(),
            pair_indices.to_pylist(),
            strict=True,
        ):
            good_compressor, bad_compressor = compressors[index]
            blocks = (
                text[offset : offset + BLOCK_BYTES]
                for offset in range(0, len(text), BLOCK_BYTES)
            )
            savings.append(
                sum(
                    len(bad_compressor.compress(block))
                    - len(good_compressor.compress(block))
                    for block in blocks
                )
            )
        return pa.array(savings, pa.int64())

    return slab_udf(compute_savings, "long")("text", pair_index)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )


def _training_blocks(sample: DataFrame, max_blocks: int) -> list[list[Row]]:
    """Sample blocks from the lines of good texts and of bad texts, in that order, each with its `fold`.

    Lines shared by several texts are excluded, as they would fill a dictionary without predicting the label.
    """
    blocks = materialize(
        sample.selectExpr(
            "family", "fold", "label", "explode(split(text, '\\n')) AS line"
        )
        .withColumn("line", F.expr("binary(line || '\\n')"))
        .selectExpr("*", f"explode(sequence(1, length(line), {BLOCK_BYTES})) AS start")
        .groupBy(F.substring("line", F.col("start"), BLOCK_BYTES).alias("block"))
        .agg(
            F.min("fold").alias("fold"),
            F.min("label").alias("label"),
            F.expr("min(family) = max(family) AS own"),
        )
        .where("own")
    )
    return [
        blocks.where(F.col("label") == label)
        .orderBy(F.xxhash64("block"))
        .take(max_blocks)
        for label in (1, 0)
    ]


def _train_dictionary(rows: list[Row], held_out_fold: int, max_bytes: int) -> bytes:
    """Train a dictionary on blocks outside the held-out fold, or concatenate them if there is too little data."""
    blocks = [bytes(row.block) for row in rows if row.fold != held_out_fold]
    training_bytes = sum(map(len, blocks))
    if training_bytes < MIN_TRAINING_BLOCKS * BLOCK_BYTES:
        return b"".join(blocks)
    return zstandard.train_dictionary(
        min(max_bytes, training_bytes // 2), blocks, k=50, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()
