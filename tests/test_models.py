"""Evaluate models on holdout data and check for leakage of future data."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, hour

from deskfunnel.catalog import QUERIES
from deskfunnel.functions.times import timestamp_literal
from deskfunnel.plans.models import behaviour, forecast, outcomes
from deskfunnel.plans.models.queries import FORECAST_CUTOFF
from deskfunnel.sources import inputs
from deskfunnel.specs import spec_sql
from tests.builders import make_input_df, make_log_row
from tests.comparing import assert_matches_spec, collect_sorted_rows, run_sql

SCORERS = {
    "lead_approval_model": ("scored_leads", outcomes.lead_examples),
    "buyout_model": ("scored_shipments", outcomes.shipment_examples),
}


def compute_roc_auc(outcome: pd.Series, probability: pd.Series) -> float:
    positives = outcome.sum()
    negatives = (~outcome).sum()
    concordant_pairs = (
        probability.rank()[outcome].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * negatives)


@pytest.mark.parametrize("name", SCORERS)
def test_holdout_scores_meet_auc_and_calibration_thresholds(spark, data_root, name):
    data_dir = str(data_root / "sf0.1")
    scores = QUERIES[name](spark, data_dir)
    assert_matches_spec(scores.drop("probability"), SCORERS[name][0], data_dir)

    labelled = (
        scores.toDF("order_id", "at", "outcome", "probability")
        .dropna()
        .toArrow()
        .to_pandas()
    )
    assert compute_roc_auc(labelled.outcome, labelled.probability) > 0.65
    assert labelled.probability.mean() == pytest.approx(
        labelled.outcome.mean(), abs=0.04
    )


@pytest.mark.parametrize("name", SCORERS)
def test_saved_model_reproduces_scores_without_future_rows(
    spark, awkward_dir, dense_sample, tmp_path, name
):
    spec, build_examples = SCORERS[name]
    scores = QUERIES[name](spark, awkward_dir, model_path=str(tmp_path / "model"))
    assert_matches_spec(scores.drop("probability"), spec, awkward_dir)
    assert all(0 < row.probability < 1 for row in scores.collect())

    scoring_times = scores.select(scores.columns[:2]).toDF("order_id", "scored_at")
    logs = inputs.stored_logs(spark, awkward_dir).join(scoring_times, "order_id")
    examples = build_examples(logs.where(col("created_at") <= col("scored_at")))
    rescored = outcomes.score(examples, PipelineModel.load(str(tmp_path / "model")))
    columns = ["order_id", "probability"]
    assert collect_sorted_rows(rescored.select(*columns)) == collect_sorted_rows(
        scores.select(*columns)
    )


def test_leads_are_scored_without_training_history(spark, tmp_path):
    examples = outcomes.lead_examples(
        make_input_df(spark, "stored_logs", [make_log_row(1, 10, 4)])
    )
    scores = outcomes.train_and_score(
        examples, date(2024, 1, 1), str(tmp_path / "model")
    )
    assert scores.first().probability == pytest.approx(0.5)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_mean_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    forecast_df = QUERIES["workload_forecast"](spark, data_dir)
    assert_matches_spec(forecast_df.drop("forecast"), "hourly_acceptances", data_dir)

    baseline_sql = f"""SELECT role_name, count(*) / 336 FROM ({spec_sql("department_acceptances")})
                   WHERE created_at >= '2024-08-22' AND created_at < '2024-09-05' GROUP BY 1"""
    baseline = dict(collect_sorted_rows(run_sql(baseline_sql, data_dir)))
    hourly_rows = forecast_df.collect()
    error = sum(abs(row.forecast - row.actual) for row in hourly_rows)
    assert error < 0.8 * sum(
        abs(baseline.get(row.role_name, 0) - row.actual) for row in hourly_rows
    )


def test_forecast_ignores_data_from_forecast_horizon(spark, awkward_dir):
    logs = inputs.stored_logs(spark, awkward_dir)
    users = inputs.stored_users(spark, awkward_dir)
    history_df = logs.where(col("created_at") < timestamp_literal(FORECAST_CUTOFF))
    full_forecast = forecast.workload_forecast(logs, users, FORECAST_CUTOFF)
    history_forecast = forecast.workload_forecast(history_df, users, FORECAST_CUTOFF)

    assert_matches_spec(
        full_forecast.drop("forecast"), "hourly_acceptances", awkward_dir
    )
    assert collect_sorted_rows(full_forecast.drop("actual")) == collect_sorted_rows(
        history_forecast.drop("actual")
    )
    assert all(0 <= row.forecast < 100 for row in full_forecast.collect())


@pytest.mark.parametrize("days_of_history", [2, 10, 30])
def test_forecast_extrapolates_steady_workload(spark, days_of_history):
    rows = [
        make_log_row(day, 10, 4, minute=-1440 * day) for day in range(days_of_history)
    ]
    logs = make_input_df(spark, "stored_logs", rows)
    users = make_input_df(spark, "stored_users", [])
    nonzero_df = forecast.workload_forecast(logs, users, date(2024, 9, 13)).where(
        "forecast > 0"
    )
    expected = {datetime(2024, 9, day, 12): 1.0 for day in range(13, 20)}
    assert dict(nonzero_df.select("hour_start", "forecast").collect()) == pytest.approx(
        expected
    )


def test_forecast_uses_history_of_any_age(spark):
    def forecast_noon_and_evening(*rows):
        logs = make_input_df(spark, "stored_logs", list(rows))
        users = make_input_df(spark, "stored_users", [])
        forecast_df = forecast.workload_forecast(logs, users, date(2024, 9, 13))
        totals_by_hour = dict(
            forecast_df.groupBy(hour("hour_start")).sum("forecast").collect()
        )
        return totals_by_hour[12], totals_by_hour[18]

    evening_rows = [
        make_log_row(day, 10, 4, minute=360 - 1440 * day) for day in range(30, 37)
    ]
    assert forecast_noon_and_evening(*evening_rows) == pytest.approx((0, 7))
    noon, evening = forecast_noon_and_evening(
        *evening_rows, *[make_log_row(d, 10, 4, -1440 * d) for d in range(7)]
    )
    assert noon > evening > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segmentation_converges_to_compact_clusters(spark, data_root, scale):
    segments = QUERIES["agent_segments"](spark, str(data_root / scale))
    assert_matches_spec(
        segments.drop("segment"), "working_styles", str(data_root / scale)
    )

    agents = segments.toArrow().to_pandas()
    features = agents.drop(columns=["user_id", "segment"])
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(agents.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(agents)), agents.segment]

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.6 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize("durations", [[5], [5, 5, 5], [5, 5, 90]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, durations):
    rows = [
        make_log_row(f"{user}-{n}", 4, 3, user_id=user, duration=duration)
        for user, duration in enumerate(durations)
        for n in range(20)
    ]
    segments = behaviour.agent_segments(
        make_input_df(spark, "stored_logs", rows)
    ).collect()
    assert len(segments) == len(durations)
    assert len({agent.segment for agent in segments}) == len(set(durations))


def test_flags_only_anomalous_agent_days_and_reports_reason(spark):
    normal_calls = [(4, 3, 200)] * 5 + [(4, 13, 70)] * 4 + [(10, 32, 20)]
    calls_by_user = dict.fromkeys(range(100), normal_calls) | {
        100: [(4, 3, 0)] * 10 + [(4, 13, 70)] * 10,
        101: [(10, 32, 20)] * 25,
        102: [(4, 3, 200)] * 40,
        103: [(4, 3, 0)],
    }
    rows = [
        make_log_row(
            f"{user}-{n}",
            old_status,
            new_status,
            user_id=user,
            order_id=1000 * user + n,
            duration=duration,
        )
        for user, calls in calls_by_user.items()
        for n, (old_status, new_status, duration) in enumerate(calls)
    ]
    rows += [
        make_log_row(f"loop-{n}", *[(10, 4), (4, 10)][n % 2], user_id=104)
        for n in range(30)
    ]
    logs = make_input_df(spark, "stored_logs", rows)
    users = make_input_df(spark, "stored_users", [])
    flagged_df = behaviour.unusual_agent_days(logs, users).where("is_flagged")

    assert dict(flagged_df.select("user_id", "reason").collect()) == {
        100: "silent_approvals",
        101: "lead_dumping",
        102: "approval_spike",
        104: "status_loops",
    }


def test_anomaly_rate_is_low_on_sample_data(spark, sample_dir):
    agent_days = QUERIES["unusual_agent_days"](spark, sample_dir).collect()
    assert all(day.score >= 0 for day in agent_days)
    assert 0 < sum(day.is_flagged for day in agent_days) < 0.02 * len(agent_days)
