"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

Training splits a bounded labelled sample into folds. Spark builds a lexicon of toxic terms from term
counts, the trees are fitted on all folds but one, and the held-out fold is used for calibration.
Training features always use out-of-fold counts, so the lexicon behaves as it would on unseen text.
Scoring is a projection over the whole corpus, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.arrays import mix64, counts_to_offsets
from chronomart.llm.learning import (
    MAX_LABELLED_ROWS,
    Classifier,
    ConstantClassifier,
    fit_calibration,
    label_counts,
    sample_labelled_docs,
)
from chronomart.llm.texts import slab_udf
from chronomart.llm.toxicity_features import (
    NO_TERM,
    EVIDENCE_THRESHOLDS,
    Lexicon,
    dense_features,
    tokenize_words,
)
from chronomart.storage.scratch import materialize

FOLDS = 5
CALIBRATION_FOLD = 0
# Minimum log-likelihood ratio for a term's association with toxic texts to count as evidence.
MIN_SIGNIFICANCE = 4.0


@dataclass(frozen=True)
class ToxicityClassifier(Classifier):
    """Calibrated toxicity model. Its lexicon has one version per held-out fold, then one using all folds."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def _with_score(self, df: DataFrame) -> DataFrame:
        features_df = df.withColumn(
            "features", _feature_vector(self.lexicon, F.lit(FOLDS))
        )
        return self.calibration.transform(_with_raw_score(features_df, self.trees))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED_ROWS,
    max_terms: int = 20_000,
    trees: int = 20,
    depth: int = 3,
) -> Classifier:
    """Train a classifier on at most `max_labelled` of the documents in `labels` (`doc_id`, `label`).

    Label 1 is toxic. The lexicon keeps the `max_terms` predictive terms most frequent in toxic texts.
    Scores depend only on the text. Every score is 0 if no example is toxic, and 1 if all of them are.
    """
    sample = sample_labelled_docs(docs, labels, max_labelled).withColumn(
        "fold", F.pmod("family", F.lit(FOLDS))
    )
    n_clean, n_toxic = label_counts(sample)
    if not (n_clean and n_toxic):
        return ConstantClassifier(float(n_toxic > 0))
    lexicon = _learn_lexicon(sample, n_toxic / (n_clean + n_toxic), max_terms)
    features_df = sample.select(
        "family",
        "fold",
        "label",
        _feature_vector(lexicon, F.col("fold")).alias("features"),
    )
    # A single sorted partition makes training deterministic on any cluster.
    features_df = materialize(
        materialize(features_df).orderBy("family", "label").limit(max_labelled)
    )
    train_df = features_df.where(F.col("fold") != CALIBRATION_FOLD)
    gbt_model = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.3,
        maxBins=128,
        checkpointInterval=-1,
        seed=0,
    ).fit(train_df if all(label_counts(train_df)) else features_df)
    calibration_df = _with_raw_score(
        features_df.where(F.col("fold") == CALIBRATION_FOLD), gbt_model
    )
    return ToxicityClassifier(
        lexicon, gbt_model, fit_calibration(calibration_df, 0.0, 1.0)
    )


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )


def _feature_vector(lexicon: Lexicon, version: Column) -> Column:
    def extract_features(texts: pa.Array, versions: pa.Array) -> pa.Array:
        matrix = dense_features(texts.to_pylist(), lexicon, versions.to_numpy())
        offsets = np.arange(0, matrix.size + 1, matrix.shape[1], np.int32)
        return pa.ListArray.from_arrays(offsets, matrix.reshape(-1))

    return array_to_vector(slab_udf(extract_features, "array<double>")("text", version))


def _extract_terms(texts: pa.Array) -> pa.Array:
    """Return the terms of each text's distinct words, so a stem counts once per distinct form in a text."""
    words = tokenize_words(texts.to_pylist())
    first_indices = np.sort(
        np.unique(mix64(words.terms[0], words.row), return_index=True)[1]
    )
    terms = words.terms[:, first_indices].T
    counts = np.bincount(
        words.row[first_indices], (terms != NO_TERM).sum(axis=1), len(texts)
    ).astype(np.int64)
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32),
        terms[terms != NO_TERM].view(np.int64),
    )


def _term_log_odds(n_toxic: Column, n_total: Column, base_rate: float) -> Column:
    """Return the log-odds that a term occurrence is in a toxic text, or 0 if negative or not significant.

    Unlike significance, the odds barely grow with sample size, so they are comparable across folds.
    """
    toxic_rate = F.try_divide(n_toxic, n_total)
    toxic_llr = n_toxic * F.log(toxic_rate / base_rate)
    clean_llr = F.coalesce(
        (n_total - n_toxic) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    is_significant = (toxic_rate > base_rate) & (
        toxic_llr + clean_llr >= MIN_SIGNIFICANCE
    )
    return F.greatest(
        F.when(is_significant, F.log(n_toxic / (n_total - n_toxic + 1))), F.lit(0.0)
    )


def _learn_lexicon(sample: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    terms = slab_udf(_extract_terms, "array<long>")("text")
    occurrences_df = sample.select("fold", "label", F.explode(terms).alias("term"))
    fold_masks = (F.col("fold") != held_out for held_out in range(FOLDS + 1))
    evidence_by_version = [
        _term_log_odds(
            F.count_if(mask & (F.col("label") == 1)), F.count_if(mask), base_rate
        )
        for mask in fold_masks
    ]
    top_terms = (
        occurrences_df.groupBy("term")
        .agg(
            F.array(*evidence_by_version).alias("evidence"),
            F.sum("label").alias("toxic_uses"),
        )
        .where(F.array_max("evidence") >= EVIDENCE_THRESHOLDS[0])
        .orderBy(F.desc("toxic_uses"), "term")
        .take(max_terms)
    )
    evidence = np.array(
        [*(row.evidence for row in top_terms), [0.0] * (FOLDS + 1)], np.float32
    )
    return Lexicon(
        np.array([row.term for row in top_terms], np.int64).view(np.uint64), evidence.T
    )
