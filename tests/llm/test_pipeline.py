"""Test the five pipeline stages on a small synthetic corpus. Its toxic terms and addresses are fictional."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chronomart.llm.tokenizing import read_tokenizer_definition
from chronomart.session import create_literal_df
from chronomart.storage.scratch import materialize
from tests.llm.support import make_documents_df, replace_random_words, prose

BENCHMARK_ITEM = prose(1000, 20)
CLEAN_DOCS = {n: prose(n, 80) for n in range(120)} | {
    500: prose(500, 40_000),
    501: None,
    None: "no id",
}
TOXIC_DOCS = {n: f"{prose(n, 60)} zorgle blarnik zorgle" for n in range(200, 240)}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[0],
    301: replace_random_words(CLEAN_DOCS[1], 1, 1),
    502: "",
}
CONTAMINATED_DOCS = {310: f"{prose(310, 40)} {BENCHMARK_ITEM}"}
PII_DOCS = {320: f"{prose(320, 40)} someone@example.org"}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(n, int(n in TOXIC_DOCS)) for n in (*range(120), *range(200, 235))]
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    create_literal_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
    docs_df = make_documents_df(spark, [*texts.items(), (5, CLEAN_DOCS[5])]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = set(texts)
    for (_, stage), dropped_docs in zip(
        corpus_pipeline.STAGES,
        (TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}),
        strict=False,
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        expected_ids -= set(dropped_docs)
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id for row in docs_df.collect()} == expected_ids
        )

    expected_texts = CLEAN_DOCS | {320: f"{prose(320, 40)} [EMAIL]"}
    assert (
        docs_df.count() == len(expected_texts)
        and docs_df.where("NOT n_chars <=> length(text)").isEmpty()
    )
    token_ids_by_doc = {}
    for chunk in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).orderBy("start").collect()
    ):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    assert {
        n: tokenizer.decode(token_ids[:-1]) for n, token_ids in token_ids_by_doc.items()
    } == {n: text or "" for n, text in expected_texts.items()}


def test_pipeline_handles_empty_corpus(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
