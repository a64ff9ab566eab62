"""Shared utilities for document classifiers: bounded sampling of labelled data and score calibration."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.arrays import mix64
from chronomart.llm.dart_minhash import minhash_signatures, word_shingles
from chronomart.llm.documents import select_id_and_text, text_or_empty
from chronomart.llm.texts import slab_udf
from chronomart.session import create_literal_df
from chronomart.storage.scratch import materialize

MAX_LABELLED_ROWS = 20_000


class Classifier(ABC):
    """Base class for binary classifiers that estimate the probability that a text has label 1.

    Null text is treated as an empty string. Rows with null ids and duplicate rows are scored normally.
    """

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` between 0 and 1 for each row of `docs`."""
        return self._with_score(select_id_and_text(docs)).select("doc_id", "score")

    def keep(
        self, docs: DataFrame, *, at_least: float = 0.0, below: float = float("inf")
    ) -> DataFrame:
        """Return the rows where `at_least <= score < below`, preserving all columns."""
        scored = self._with_score(
            docs.select(text_or_empty().alias("text"), F.struct("*").alias("row"))
        )
        return scored.where(
            (F.col("score") >= at_least) & (F.col("score") < below)
        ).select("row.*")

    @abstractmethod
    def _with_score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column computed from the non-null `text` column."""


@dataclass(frozen=True)
class ConstantClassifier(Classifier):
    """Fallback classifier that returns a constant score when the labels don't include both classes."""

    value: float

    def _with_score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("score", F.lit(self.value))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by id hash, returning `text`, `label` and `family`.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored. If an id has multiple
    labels or texts, the maximum is used. `family` is a MinHash signature of length one. The sample is
    deduplicated by family and label so that duplicates don't dominate training, and splitting it by
    family keeps near-duplicates in the same split.
    """
    doc_texts = select_id_and_text(docs)
    valid_labels = labels.where("label IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("double").alias("label")
    )
    matched_labels = doc_labels.join(doc_texts.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    labelled_docs = doc_texts.join(F.broadcast(sampled_labels), "doc_id")
    sample = labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    family = slab_udf(_minhash_group_ids, "long")("text").alias("family")
    return materialize(
        sample.select("*", family)
        .groupBy("family", "label")
        .agg(F.max("text").alias("text"))
    )


def _minhash_group_ids(texts: pa.Array) -> pa.Array:
    return pa.array(
        mix64(minhash_signatures(word_shingles(texts, 3), 1)[:, 0]).view(np.int64)
    )


def label_counts(sample: DataFrame) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        sample.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )


def fit_calibration(
    scored: DataFrame, min_score: float, max_score: float
) -> IsotonicRegressionModel:
    """Fit an isotonic regression that maps `raw` scores to `score`, the probability of label 1.

    A synthetic row at each end of the score range keeps the model defined even with little or no data.
    """
    endpoints = create_literal_df(
        scored.sparkSession,
        [(min_score, 0.0), (max_score, 1.0)],
        "raw double, label double",
    )
    training_data = scored.select("raw", "label").unionByName(endpoints)
    return IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        training_data
    )
