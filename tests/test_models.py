"""Validate the models against exact feature values, held-out labels and simple baselines."""

from datetime import date, timedelta

import numpy as np
import pytest

from acquaint.models.account_segments import account_segments
from acquaint.models.lapse_prediction import lapse_prediction
from acquaint.sources.tables import read_table, table_path
from tests.support import (
    add_rows,
    to_multiset,
    connect_duckdb,
    make_event,
    make_payment,
    collect_multiset,
)

CUTOFF = date(2024, 6, 1)

ACCOUNTS_AT_CUTOFF_SQL = """
    WITH days AS (SELECT DISTINCT account_id, $1 - received_at::DATE AS age FROM activity_log)
    SELECT account_id,
           count(*) FILTER (age BETWEEN 1 AND 28) AS active_days,
           min(age) FILTER (age >= 1) AS idle_days,
           count(*) FILTER (age BETWEEN -27 AND 0) = 0 AS lapses
    FROM days WHERE account_id IS NOT NULL
    GROUP BY account_id HAVING active_days > 0 ORDER BY account_id
"""
ACCOUNT_FEATURES_SQL = """
    SELECT account_id,
           count(DISTINCT event_id),
           count(DISTINCT received_at::DATE),
           (SELECT max(received_at)::DATE FROM activity_log) - max(received_at)::DATE,
           (SELECT count(DISTINCT payment_id) FROM payments p
            WHERE p.account_id = e.account_id AND pay_status = 'paid' AND revision =
                (SELECT max(revision) FROM payments r WHERE r.payment_id = p.payment_id))
    FROM activity_log e WHERE account_id IS NOT NULL GROUP BY account_id
"""


def query_accounts_at_cutoff(data_dir, cutoff: date) -> list[tuple]:
    return connect_duckdb(data_dir).execute(ACCOUNTS_AT_CUTOFF_SQL, [cutoff]).fetchall()


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def within_cluster_sum_of_squares(clusters) -> float:
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lapse_model_matches_or_beats_baselines_on_holdout_period(
    spark, data_root, scale
):
    input_dir = str(data_root / scale)
    rows = sorted(lapse_prediction(spark, input_dir).collect())
    ground_truth = query_accounts_at_cutoff(input_dir, CUTOFF)
    assert [row[:3] for row in rows] == [row[:3] for row in ground_truth]

    labels = np.array([row[3] for row in ground_truth])
    idle_days, probabilities = np.array([row[2:] for row in rows]).T
    prior_lapse_rate = np.mean(
        [row[3] for row in query_accounts_at_cutoff(input_dir, CUTOFF - timedelta(28))]
    )
    assert roc_auc(probabilities, labels) >= roc_auc(idle_days, labels)
    assert np.mean((probabilities - labels) ** 2) < np.mean(
        (prior_lapse_rate - labels) ** 2
    )


def test_lapse_features_match_sql_on_edge_case_data(spark, awkward_dir):
    predictions_df = lapse_prediction(spark, awkward_dir)
    assert [dtype for _, dtype in predictions_df.dtypes] == [
        "bigint",
        "int",
        "int",
        "double",
    ]
    rows = sorted(predictions_df.collect())
    assert [row[:3] for row in rows] == [
        row[:3] for row in query_accounts_at_cutoff(awkward_dir, CUTOFF)
    ]
    assert rows and all(0 < row.lapse_probability < 1 for row in rows)


def test_lapse_model_does_not_leak_data_on_or_after_cutoff(spark, sample_dir, data_dir):
    pre_cutoff_df = read_table(spark, sample_dir, "activity_log").filter(
        f"date(received_at) < '{CUTOFF}'"
    )
    pre_cutoff_df.repartition(5).write.parquet(table_path(data_dir, "activity_log"))
    full_data_predictions = sorted(lapse_prediction(spark, sample_dir).collect())
    assert sorted(lapse_prediction(spark, data_dir).collect()) == full_data_predictions


def test_lapse_feature_window_is_28_days_before_cutoff(spark, data_dir):
    times = [
        "2024-05-03 23:59:59.999999",
        "2024-05-04",
        "2024-05-31 23:59:59.999999",
        "2024-06-01",
    ]
    add_rows(
        data_dir, activity_log=[make_event(n, n, time) for n, time in enumerate(times)]
    )
    assert collect_multiset(lapse_prediction(spark, data_dir)) == to_multiset(
        (1, 1, 28, 2 / 3), (2, 1, 1, 2 / 3)
    )
    assert collect_multiset(
        lapse_prediction(spark, data_dir, cutoff="2024-05-04")
    ) == to_multiset((0, 1, 1, 0.5))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_lower_wcss_than_event_count_quintiles(spark, data_root, scale):
    segments_df = account_segments(spark, str(data_root / scale))
    rows = np.array(segments_df.orderBy("event_count", "account_id").collect())
    log_features = np.log1p(rows[:, 1:5])
    labels = rows[:, 5]
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(labels) == set(range(5))
    model_wcss = within_cluster_sum_of_squares(
        scaled_features[labels == label] for label in range(5)
    )
    assert model_wcss <= 0.85 * within_cluster_sum_of_squares(
        np.array_split(scaled_features, 5)
    )
    assert len({tuple(row[1:]) for row in rows}) == len(
        {tuple(row[1:5]) for row in rows}
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segment_features_match_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    segments_df = account_segments(spark, input_dir)
    assert [
        dtype for _, dtype in segments_df.dtypes
    ] == "bigint bigint int int bigint int".split()
    expected = connect_duckdb(input_dir).execute(ACCOUNT_FEATURES_SQL).fetchall()
    assert collect_multiset(segments_df.drop("segment_id")) == to_multiset(*expected)


def test_accounts_with_identical_features_share_a_segment(spark, data_dir):
    events = [make_event(n, n) for n in range(6)] + [make_event(9, None, "2024-01-04")]
    add_rows(data_dir, activity_log=events, payments=[])
    actual = collect_multiset(account_segments(spark, data_dir))
    assert actual == to_multiset(*[(n, 1, 1, 3, 0, 0) for n in range(6)])
    add_rows(data_dir, payments=[make_payment(1, 5)])
    actual = collect_multiset(
        account_segments(spark, data_dir), "paid_count", "segment_id"
    )
    assert actual == to_multiset(*[(0, 0)] * 5, (1, 1))
