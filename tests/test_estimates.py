"""Test approximate aggregations and sampling against exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from deskfunnel.catalog import QUERIES
from deskfunnel.plans.reports.agents import approx_agent_quantiles, call_review_sample
from deskfunnel.sources import inputs
from tests.comparing import collect_sorted_rows, run_sql

ORDERS_TOUCHED_SQL = """
    SELECT role_name, period.kind, period.start, count(*), count(DISTINCT order_id)
    FROM (SELECT *, unnest([{kind: 'day', start: created_at::DATE},
                            {kind: 'week', start: date_trunc('week', created_at)::DATE},
                            {kind: 'all', start: NULL}]) AS period
          FROM stored_logs WHERE order_id IS NOT NULL AND created_at IS NOT NULL)
    LEFT JOIN stored_users ON stored_users.id = user_id::VARCHAR
    GROUP BY ALL"""
SORTED_METRICS_SQL = """
    SELECT user_id, 'talk_seconds', list(duration::DOUBLE ORDER BY duration)
    FROM stored_logs WHERE duration > 0 GROUP BY 1
    UNION ALL
    SELECT user_id, 'approved_total', list(cart_total ORDER BY cart_total)
    FROM stored_logs WHERE old_status_id = 4 AND new_status_id = 3 AND cart_total IS NOT NULL
    GROUP BY 1"""
CALLS_BY_OUTCOME_SQL = """
    SELECT user_id,
           CASE WHEN old_status_id = 4 AND new_status_id = 3 THEN 'approved'
                WHEN new_status_id = 13 THEN 'rejected'
                WHEN new_status_id = 32 THEN 'trash' END AS outcome,
           list({id: id, order_id: order_id, duration: duration} ORDER BY id)
    FROM stored_logs WHERE user_id IS NOT NULL AND duration > 0 AND outcome IS NOT NULL
    GROUP BY 1, 2"""


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_distinct_orders_are_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(run_sql(ORDERS_TOUCHED_SQL, data_dir))
    }
    approx_rows = collect_sorted_rows(QUERIES["approx_orders_touched"](spark, data_dir))

    assert len(approx_rows) == len(exact_counts)
    for *key, transitions, estimate in approx_rows:
        exact_transitions, exact_orders = exact_counts[tuple(key)]
        assert transitions == exact_transitions
        assert estimate >= 1 and abs(estimate - exact_orders) <= max(
            2, 0.05 * exact_orders
        )


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    values_by_group = {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_sql(SORTED_METRICS_SQL, data_dir))
    }
    approx_rows = QUERIES["approx_agent_quantiles"](spark, data_dir).collect()

    assert len(approx_rows) == len(values_by_group)
    for row in approx_rows:
        values = values_by_group[row.user_id, row.metric]
        size = len(values)
        assert (row.value_count, row.min_value, row.max_value) == (
            size,
            values[0],
            values[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = math.floor((quantile - 0.01) * size)
            max_rank = math.ceil((quantile + 0.01) * size)
            assert estimate in values[max(min_rank, 1) - 1 : max_rank]


def test_quantiles_are_accurate_when_agent_spans_many_partitions(spark):
    constant_columns = {
        "user_id": 7,
        "old_status_id": 0,
        "new_status_id": 0,
        "cart_total": 0.0,
    }
    calls_df = spark.range(1, 200_001, numPartitions=50).toDF("duration")
    logs_df = calls_df.withColumns(
        {name: lit(value) for name, value in constant_columns.items()}
    )
    row = approx_agent_quantiles(logs_df).first()
    assert [row.p50, row.p90, row.p99] == pytest.approx(
        [100_000, 180_000, 198_000], abs=2000
    )


def test_samples_up_to_three_calls_uniformly_per_group(spark, data_dir):
    calls_by_group = {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_sql(CALLS_BY_OUTCOME_SQL, data_dir))
    }
    picks_by_group = defaultdict(list)
    in_lower_half = []
    sampled_rows = QUERIES["call_review_sample"](spark, data_dir).collect()
    for row in sampled_rows:
        calls = calls_by_group[row.user_id, row.outcome]
        call_index = calls.index(
            {"id": row.id, "order_id": row.order_id, "duration": row.duration}
        )
        assert row.calls == len(calls)
        picks_by_group[row.user_id, row.outcome].append(row.pick_no)
        if len(calls) % 2 == 0:
            in_lower_half.append(call_index < len(calls) / 2)

    assert len({row.id for row in sampled_rows}) == len(sampled_rows)
    for key, calls in calls_by_group.items():
        assert sorted(picks_by_group[key]) == [1, 2, 3][: len(calls)]
    assert abs(sum(in_lower_half) - len(in_lower_half) / 2) < 1.5 * math.sqrt(
        len(in_lower_half)
    )


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    logs_df = inputs.stored_logs(spark, sample_dir)
    sampled_rows = collect_sorted_rows(call_review_sample(logs_df))
    assert (
        collect_sorted_rows(call_review_sample(logs_df.repartition(5, "duration")))
        == sampled_rows
    )
    assert collect_sorted_rows(call_review_sample(logs_df, seed=1)) != sampled_rows
