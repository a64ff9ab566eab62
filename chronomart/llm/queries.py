"""Queries that run each corpus operator on the full tables in a folder and summarise the results per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm import personal_data, secret_scan
from chronomart.llm.decontamination import find_contamination
from chronomart.llm.embedding_duplicates import link_similar_vectors
from chronomart.llm.learning import Classifier
from chronomart.llm.licences import scan_licences
from chronomart.llm.near_duplicates import near_duplicate_classes
from chronomart.llm.packing import pack_documents
from chronomart.llm.quality import train_quality
from chronomart.llm.repeated_passages import remove_repeated_passages
from chronomart.llm.tables import QUALITY, TOXICITY, LabelConfig, read_table
from chronomart.llm.toxicity import train_toxicity


def minhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class, using five-word shingles and a 0.8 similarity threshold."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the rule-based matches."""
    detections = personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    )
    return _summarise_spans(detections, [rule.kind for rule in personal_data.RULES])


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences that each document quotes or refers to."""
    matches = scan_licences(read_table(spark, folder, "documents"))
    return matches.withColumn("licences", F.array_join("licences", ","))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the 1024-token sequences and a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents. Return counts and a digest of the remaining text."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarise the matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS LONG) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being toxic, holding out a fifth of the labels from training."""
    docs = read_table(spark, folder, "documents")
    return _predict(
        train_toxicity(docs, TOXICITY.training_labels(spark, folder)), docs, TOXICITY
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges and connected component at a cosine similarity threshold of 0.95."""
    return link_similar_vectors(read_table(spark, folder, "embeddings"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all credential spans per document, with counts and a digest of the rule-based matches."""
    detections = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return _summarise_spans(detections, [rule.kind for rule in secret_scan.RULES])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being good text, holding out a quarter of the labels from training."""
    docs = read_table(spark, folder, "documents")
    return _predict(
        train_quality(docs, QUALITY.training_labels(spark, folder)), docs, QUALITY
    )


def _predict(
    classifier: Classifier, docs: DataFrame, label_config: LabelConfig
) -> DataFrame:
    predicted = (F.col("score") >= label_config.threshold).cast("int")
    return classifier.score(docs).select(
        "doc_id",
        label_config.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _summarise_spans(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    return detections.select(
        "doc_id",
        *map(count_rule_spans, kinds),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
