"""Cancellation risk scoring for orders.

The model multiplies a base rate by one relative risk per feature. Risks are fitted sequentially, each
on the residual of the previous features, and shrunk towards 1 where data is sparse. Training uses
only counts, so it takes a single pass over the orders and is deterministic.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.clock import timestamp_literal
from chronomart.models.orders import flag_cancelled
from chronomart.operators.joins import join_lookup
from chronomart.storage.scratch import materialize

# Features are never null, so missing values are learnt as their own category.
FEATURES = {
    "channel": "coalesce(order_channel_code, '')",
    "hour": "hour(order_ts)",
    "truck": "coalesce(truck_id, -1)",
}
# Smoothing pseudocount added to both the expected and the observed cancellations.
PRIOR_CANCELLATIONS = 8


@dataclass(frozen=True)
class CancellationModel:
    """A base rate and, per feature, a lookup table mapping each value to its relative `risk`."""

    base_rate: float
    risks: dict[str, DataFrame]

    def score(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add `cancel_probability` from the feature columns. Unseen values get a relative risk of 1."""
        df = df.withColumn("cancel_probability", F.lit(self.base_rate))
        adjusted_probability = F.expr(
            "least(1, cancel_probability * coalesce(risk, 1))"
        )
        for feature, risks_df in self.risks.items():
            df = join_lookup(df, risks_df, feature, spread_by=spread_by)
            df = df.withColumn("cancel_probability", adjusted_probability).drop("risk")
        return df


def with_features(headers_df: DataFrame) -> DataFrame:
    """Add label and feature columns, dropping orders without a timestamp or status."""
    labelled_df = flag_cancelled(headers_df).where(
        "order_ts IS NOT NULL AND is_cancelled IS NOT NULL"
    )
    return labelled_df.withColumns(
        {name: F.expr(expr) for name, expr in FEATURES.items()}
    )


def train(orders_df: DataFrame) -> CancellationModel:
    """Fit the model on labelled orders with features. If the input is empty, every score is 0."""
    counts_df = materialize(
        orders_df.groupBy(*FEATURES).agg(
            F.count("*").alias("orders"), F.count_if("is_cancelled").alias("cancelled")
        )
    )
    (base_rate,) = counts_df.selectExpr(
        "zeroifnull(sum(cancelled) / sum(orders))"
    ).first()
    model = CancellationModel(base_rate, {})
    expected_sql = "double(sum(CAST(orders * cancel_probability AS DECIMAL(28,9))))"
    risk = F.expr(
        f"(sum(cancelled) + {PRIOR_CANCELLATIONS}) / ({expected_sql} + {PRIOR_CANCELLATIONS})"
    )
    for feature in FEATURES:
        scored_df = model.score(counts_df, spread_by=", ".join(FEATURES))
        risks_df = materialize(scored_df.groupBy(feature).agg(risk.alias("risk")))
        model = CancellationModel(base_rate, model.risks | {feature: risks_df})
    return model


def predict_cancellations(headers_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on orders before `cutoff` and return scores and actual labels for the remaining orders."""
    orders_df = with_features(headers_df)
    is_training = F.col("order_ts") < timestamp_literal(cutoff)
    scored_df = train(orders_df.where(is_training)).score(
        orders_df.where(~is_training), spread_by="order_id"
    )
    return scored_df.select("order_id", "is_cancelled", "cancel_probability")
