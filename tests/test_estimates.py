import math
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

import pandas as pd
import pytest

from chronomart.estimates import queries
from chronomart.estimates.cancellations import predict_cancellations
from chronomart.estimates.forecast import forecast_truck_revenue
from chronomart.models.catalog import Models
from chronomart.session import create_literal_df
from tests.support import collect_as_dict, march


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.01")


def test_merged_sketches_are_close_to_exact_counts(spark, folder):
    groups = defaultdict(list)
    lines_df = Models.over(spark, folder).sold_lines.select(
        "truck_id", "order_date", "customer_id"
    )
    for truck_id, order_date, customer_id in lines_df.dropna(
        subset=["truck_id", "order_date"]
    ).collect():
        month = f"{order_date:%Y-%m}"
        group_keys = [
            ("truck_month", truck_id, month),
            ("truck", truck_id, None),
            ("month", None, month),
        ]
        for group_key in (*group_keys, ("total", None, None)):
            groups[group_key].append(customer_id)

    estimates = queries.approx_distinct_customers(spark, folder).collect()
    assert {row[:3]: row.line_count for row in estimates} == {
        key: len(ids) for key, ids in groups.items()
    }
    for row in estimates:
        assert row.approx_customers == pytest.approx(
            len(set(groups[row[:3]]) - {None}), rel=0.05, abs=2
        )


def test_delay_quantile_rank_error_is_within_half_a_permille(spark, folder):
    headers_pdf, lines_pdf = (
        pd.read_parquet(f"{folder}/raw_order_{name}.parquet").drop_duplicates()
        for name in ("header", "line")
    )
    delays = {
        "header_commit": headers_pdf["_committed_at"] - headers_pdf["_loaded_at"],
        "line_commit": lines_pdf["_committed_at"] - lines_pdf["_loaded_at"],
        "sale_to_load": (headers_pdf["_loaded_at"] - headers_pdf["order_ts"])[
            headers_pdf["_op"] == "I"
        ].dropna(),
    }
    quantiles = queries.approx_load_delay_quantiles(spark, folder).collect()
    assert len(quantiles) == 12
    for row in quantiles:
        hours = sorted(delays[row.measure].dt.total_seconds() / 3600)
        min_rank = max(1, math.floor(len(hours) * (row.permille - 0.5) / 1000))
        max_rank = min(
            len(hours), math.ceil(len(hours) * (row.permille + 0.5) / 1000) + 1
        )
        assert hours[min_rank - 1] <= row.delay_hours <= hours[max_rank - 1]
        assert (row.value_count, row.max_hours) == (len(hours), hours[-1])


def test_forecast_beats_flat_baseline_on_holdout_days(spark, folder):
    forecast_pdf = queries.forecast_truck_revenue(spark, folder).toPandas()
    actual = forecast_pdf.actual_revenue.astype(float)
    assert fmean(abs(forecast_pdf.predicted_revenue - actual)) <= 0.9 * fmean(
        abs(forecast_pdf.baseline_revenue - actual)
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    monday = date(2026, 1, 5)
    cutoff = monday + timedelta(weeks=4)
    monday_orders = [(1, monday + timedelta(weeks=week), 70) for week in range(4)]
    edge_cases = [
        (1, cutoff, 999),
        (2, monday, -28),
        (3, cutoff, 5),
        (4, monday, 0),
        (None, monday, 5),
        (1, None, 5),
    ]
    orders_df = create_literal_df(
        spark,
        monday_orders + edge_cases,
        "truck_id INT, order_date DATE, gross_revenue INT",
    )
    forecast_df = forecast_truck_revenue(orders_df, monday, cutoff, horizon_days=2)
    revenue_expr = "(actual_revenue, baseline_revenue, predicted_revenue)"
    assert collect_as_dict(
        forecast_df, "(truck_id, weekday(business_date))", revenue_expr
    ) == {
        (1, 0): (999, 10, 70),
        (1, 1): (0, 10, 0),
        (2, 0): (0, -1, 0),
        (2, 1): (0, -1, 0),
        (4, 0): (0, 0, 0),
        (4, 1): (0, 0, 0),
    }


def test_cancellation_scores_meet_auc_threshold_and_are_calibrated(spark, folder):
    scores_pdf = queries.predict_cancellations(spark, folder).toPandas()
    num_positives = scores_pdf.is_cancelled.sum()
    num_negatives = (~scores_pdf.is_cancelled).sum()
    rank_sum = scores_pdf.cancel_probability.rank()[scores_pdf.is_cancelled].sum()
    assert (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    ) >= 0.63
    assert scores_pdf.cancel_probability.mean() == pytest.approx(
        scores_pdf.is_cancelled.mean(), abs=0.02
    )


@pytest.mark.parametrize(
    "past_status, score", [("CANCELLED", 1), ("COMPLETED", 0), (None, 0)]
)
def test_single_class_or_missing_training_labels_give_constant_score(
    spark, past_status, score
):
    training_rows = [(n, march(1, n), "APP", 1, past_status) for n in range(3)]
    holdout_rows = [
        (10, march(5), None, None, "COMPLETED"),
        (11, march(6), "NEW", 2, "CANCELLED"),
    ]
    unscored_rows = [(12, None, "APP", 1, "COMPLETED"), (13, march(6), "APP", 1, None)]
    headers_df = create_literal_df(
        spark,
        training_rows + holdout_rows + unscored_rows,
        "order_id INT, order_ts TIMESTAMP_NTZ, order_channel_code STRING, truck_id INT, order_status STRING",
    )
    scores_df = predict_cancellations(headers_df, march(5))
    assert collect_as_dict(scores_df, "order_id", "cancel_probability") == {
        10: score,
        11: score,
    }
