"""Pipeline stages that turn raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the folder of the other input tables.
All stages except the last preserve their input columns.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.decontamination import drop_contaminated
from chronomart.llm.near_duplicates import drop_near_duplicates
from chronomart.llm.packing import pack_documents
from chronomart.llm.personal_data import redact_personal_data
from chronomart.llm.tables import TOXICITY, read_table
from chronomart.llm.toxicity import train_toxicity
from chronomart.storage.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents predicted to be toxic by a classifier trained on the folder's `labels` table."""
    return train_toxicity(docs, TOXICITY.training_labels(spark, folder)).keep(
        docs, below=TOXICITY.threshold
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def reject_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that overlap with an item in the folder's `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data (PII) with placeholders, and recompute `n_chars` if the column exists."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize documents and pack their chunks into 1024-token sequences, adding a checksum per chunk."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


def run_stages(
    spark: SparkSession, folder: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Apply named stages to the folder's `documents`, writing each result to shared storage as Parquet."""
    docs = read_table(spark, folder, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, folder))
    return docs
