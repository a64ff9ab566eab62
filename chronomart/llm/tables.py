"""Input tables for the corpus jobs, and the train/holdout split of their labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.sizing import can_broadcast


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, repartitioning small tables across all cores to avoid a single task."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if can_broadcast(df)
        else df
    )


@dataclass(frozen=True)
class LabelConfig:
    """A `column` of the labels table, its holdout fold, and the minimum score for the positive class."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        """Return whether a row is held out, based on the CRC-32 of `doc_id` as a string. False for null ids."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return `doc_id` and `label` for the labelled rows outside the holdout fold."""
        labels = spark.read.parquet(f"{folder}/labels.parquet")
        return labels.where(~self.held_out()).select(
            "doc_id", F.col(self.column).alias("label")
        )


TOXICITY = LabelConfig("toxic", folds=5, held_out_fold=0, threshold=0.5)
QUALITY = LabelConfig("quality", folds=4, held_out_fold=2, threshold=0.7)
