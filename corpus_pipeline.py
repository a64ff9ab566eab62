"""Five-stage pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from chronomart.llm import stages

STAGES = [
    ("toxicity", stages.reject_toxic),
    ("near_duplicates", stages.keep_one_of_each),
    ("decontamination", stages.reject_contaminated),
    ("personal_data", stages.redact),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return packed chunks of the documents in `sf_dir`. Each stage reads the previous stage's Parquet output."""
    return stages.run_stages(spark, sf_dir, STAGES)
