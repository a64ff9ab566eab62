"""Test the toxicity and quality classifiers on held-out labels. Insults and corrupted texts are synthetic."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronomart.llm.learning import sample_labelled_docs
from chronomart.llm.quality import train_quality
from chronomart.llm.queries import quality_scores, toxicity_scores
from chronomart.llm.tables import QUALITY, TOXICITY
from chronomart.llm.toxicity import train_toxicity
from chronomart.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    dense_features,
    tokenize_words,
)
from chronomart.session import create_literal_df
from tests.llm.support import make_documents_df, prose


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, label int")


parametrize_classifiers = pytest.mark.parametrize(
    ("query", "labelling"), [(toxicity_scores, TOXICITY), (quality_scores, QUALITY)]
)


@parametrize_classifiers
def test_held_out_recall_is_at_least_90_percent_per_class(
    spark, data_root, query, labelling
):
    data_dir = data_root / "sf0.1"
    scored_rows = (
        query(spark, str(data_dir))
        .join(spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id")
        .collect()
    )
    for row in scored_rows:
        assert row.held_out == (
            crc32(b"%d" % row.doc_id) % labelling.folds == labelling.held_out_fold
        )
        assert 0 <= row.score <= 1 and row.predicted == (
            row.score >= labelling.threshold
        )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and row[labelling.column] == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


@parametrize_classifiers
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_root, tmp_path, query, labelling
):
    data_dir = data_root / "sf0.01"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    expected = {row.doc_id: row for row in query(spark, str(data_dir)).collect()}
    flipped_label = F.when(labelling.held_out(), 1 - F.col(labelling.column)).otherwise(
        F.col(labelling.column)
    )
    labels_df.withColumn(labelling.column, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert {
        row.doc_id: row for row in query(spark, str(tmp_path)).collect()
    } == expected


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(tokenize_words(["grub"]).terms[0], np.array([[2.0, 0.0]]))
    texts = ["YOU 1d!ot, such a grub grub sooo!", "", "you", "idiot"]
    toxic, empty, _, insult_only = (
        dict(zip(FEATURES, row, strict=True))
        for row in dense_features(texts, lexicon, np.zeros(4, int))
    )
    assert (
        toxic["insult_density"]
        == toxic["second_person_density"]
        == toxic["stretched_letters"]
        == 1 / 7
    )
    assert (
        toxic["fair_density"]
        == toxic["disguised_letters"]
        == toxic["exclamations"]
        == 2 / 7
    )
    assert (toxic["strong_density"], toxic["greatest_evidence"], toxic["capitals"]) == (
        0,
        2,
        3 / 34,
    )
    assert (
        toxic["second_person_proximity"],
        insult_only["second_person_proximity"],
    ) == (1, 0)
    assert not any(empty.values())


def test_toxicity_learns_unknown_words_and_handles_edge_cases(spark):
    def make_toxic_text(seed: int, num_words: int) -> str:
        return f"{prose(seed, num_words)} " + "zorgle blarnik " * (num_words // 20)

    docs_df = make_documents_df(
        spark,
        [
            (n, (make_toxic_text if n % 4 == 0 else prose)(n, 40 + n))
            for n in range(200)
        ],
    )
    classifier = train_toxicity(
        docs_df, make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    )
    edge_cases = [
        (1, None),
        (2, ""),
        (None, make_toxic_text(900, 50)),
        *[(3, prose(901, 50))] * 2,
        (4, make_toxic_text(902, 100_000)),
    ]
    scored_rows = classifier.score(make_documents_df(spark, edge_cases)).collect()
    assert Counter(row.doc_id for row in scored_rows if row.score < 0.5) == Counter(
        [1, 2, 3, 3]
    )
    non_toxic_df = classifier.keep(make_documents_df(spark, edge_cases), below=0.5)
    assert sorted((row.doc_id, row.score) for row in non_toxic_df.collect()) == [
        (n, "score") for n in (1, 2, 3, 3)
    ]
    assert classifier.score(make_documents_df(spark, [])).collect() == []


def test_stem_shared_with_clean_texts_has_lower_weight_than_toxic_word(spark):
    suffixes = {0: "zorgle", 4: "zorgle", 8: "zorgle", 12: "zorgle", 1: "zorro"}
    docs_df = make_documents_df(
        spark, [(n, f"{prose(n, 30)} {suffixes.get(n % 16, '')}") for n in range(480)]
    )
    classifier = train_toxicity(
        docs_df, make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(480)])
    )
    term_weights = dict(
        zip(classifier.lexicon.terms, classifier.lexicon.evidence.T, strict=False)
    )
    word, stem = tokenize_words(["zorgle"]).terms[:2, 0]
    assert term_weights[word].min() > 2 * term_weights[stem].max()
    assert {
        row.doc_id for row in classifier.keep(docs_df, at_least=0.5).collect()
    } == set(range(0, 480, 4))


def test_quality_scores_full_text_and_handles_edge_cases(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels_df = QUALITY.training_labels(spark, data_dir)
    clean_text = "\n".join(
        row.text
        for row in docs_df.join(labels_df.where("label = 1"), "doc_id").collect()
    )
    corrupted_text = " ".join(word + "###" for word in clean_text.split())
    edge_cases = [
        (1, None),
        (2, ""),
        (None, clean_text),
        (3, clean_text),
        (3, clean_text),
        (4, clean_text[:5000] + corrupted_text),
    ]
    classifier = train_quality(docs_df, labels_df)
    row_counts = Counter(
        map(tuple, classifier.score(make_documents_df(spark, edge_cases)).collect())
    )
    scores = dict(row_counts.keys())
    assert (
        row_counts.total() == 6
        and scores[1] == scores[2]
        and scores[None] == scores[3] >= 0.7 > scores[4]
    )
    assert classifier.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("train", "unlabelled"), [(train_toxicity, 0.0), (train_quality, 0.5)]
)
def test_insufficient_labels_produce_fallback_scores(spark, train, unlabelled):
    docs_df = make_documents_df(spark, [(1, "one text"), (2, None)])

    def train_and_score(labels: list[tuple]) -> set[float]:
        return {
            row.score
            for row in train(docs_df, make_labels_df(spark, labels))
            .score(docs_df)
            .collect()
        }

    assert train_and_score([(1, None), (None, 1), (9, 1)]) == {unlabelled}
    assert train_and_score([(1, 1)]) == {1.0}
    assert all(0 <= score <= 1 for score in train_and_score([(1, 1), (2, 0)]))


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs_df = make_documents_df(
        spark, [(n, prose(min(n, 30), 50)) for n in range(60)] * 2
    )
    labels_df = make_labels_df(spark, [(n, 1) for n in range(60)] + [(0, 0)])
    assert [
        row.label for row in sample_labelled_docs(docs_df, labels_df, 100).collect()
    ] == [1.0] * 31
    assert sample_labelled_docs(docs_df, labels_df, 10).count() <= 10
