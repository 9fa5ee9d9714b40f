"""Check that physical plans retain the properties needed to scale to large datasets."""

import re
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from deskfunnel.catalog import QUERIES
from deskfunnel.config import DEFAULT_WINDOW, HUMAN
from deskfunnel.operators.entries import (
    get_latest_transitions,
    paginate,
    validate_entries,
)
from deskfunnel.operators.keyed import in_key_range
from deskfunnel.operators.report import build_report
from deskfunnel.plans.feeds.decoding import decode_log_pages
from deskfunnel.plans.reports.daily import update_daily_totals
from deskfunnel.sources import inputs, pages
from deskfunnel.sources.pages import deduplicate_pages, rebalance_pages
from deskfunnel.sources.records import entries_from_pages
from deskfunnel.sources.scratch import materialize, new_scratch_path, staged, successive
from deskfunnel.sources.warehouse import Warehouse
from tests.builders import entry, make_input_df, log_page
from tests.comparing import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names from the scans to the root, excluding projections."""
    return re.findall(r"^\(\d+\) (?!Project)(\w+)", plan, re.MULTILINE)


def test_report_aggregates_before_join_and_prunes_columns(spark, sample_dir, plan_of):
    logs = inputs.stored_logs(spark, sample_dir)
    users = inputs.stored_users(spark, sample_dir)
    plan = plan_of(build_report(logs, users))

    assert get_plan_operators(plan)[:4] == [
        "Scan",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert get_plan_operators(plan).count("Exchange") == 1
    assert "status_name" not in plan and "Python" not in plan


def test_load_pushes_down_feed_filter_and_parses_each_page_once(
    spark, sample_dir, plan_of
):
    entries = entries_from_pages(inputs.log_pages(spark, sample_dir))
    plan = plan_of(validate_entries(entries, [HUMAN], DEFAULT_WINDOW))

    # Any additional parse is a fallback for bodies that the first parse could not decode.
    assert len(re.findall(r"StructField\(log,ArrayType\(StructType", plan)) == 1
    assert re.search(r"coalesce\(transform\(array\($", plan.partition("from_json(")[0])
    assert "EqualTo(performer_type,User)" in plan and "Python" not in plan


def test_load_pushes_down_feed_filter_and_does_not_filter_on_received_at(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        validate_entries(
            inputs.read_feed_entries(spark, sample_dir), [HUMAN], DEFAULT_WINDOW
        )
    )
    assert "EqualTo(performer_type,User)" in plan
    assert not re.search("(Condition|PushedFilters) ?:.*received_at", plan)


def test_duplicate_ids_are_dropped_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        get_latest_transitions(inputs.read_feed_entries(spark, sample_dir)).select(
            "id", "user_id"
        )
    )

    assert "WindowGroupLimit Exchange" in " ".join(get_plan_operators(plan))
    assert "cart_total" not in plan


def test_lookup_skips_files_outside_key_range(spark):
    stored_df = materialize(spark.range(1000, numPartitions=10), "numbers")
    matched_df = stored_df.filter(in_key_range(spark.range(850, 860), "id"))
    assert len(matched_df.collect()) == 10

    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100


@pytest.mark.parametrize("name", ["upsert_logs", "upsert_users", "incremental_load"])
def test_upserted_table_is_read_without_join_or_shuffle(
    spark, awkward_dir, plan_of, name
):
    assert not re.search("Join|Exchange", plan_of(QUERIES[name](spark, awkward_dir)))


def test_tables_are_read_without_join_or_shuffle_after_daily_totals_update(
    spark, awkward_dir, plan_of
):
    warehouse = Warehouse.temporary(spark, awkward_dir)
    update_daily_totals(warehouse, inputs.read_feed_entries(spark, awkward_dir))
    for name in ("logs", "daily_totals", "quarantine"):
        assert not re.search("Join|Exchange", plan_of(warehouse.open(name).read()))


def test_deduplication_shuffles_only_duplicate_page_bodies(spark, sample_dir, plan_of):
    plan = plan_of(deduplicate_pages(inputs.scan(spark, sample_dir, "log_pages")))

    assert get_plan_operators(plan).count("Exchange") == 1
    assert "BroadcastHashJoin Sort WindowGroupLimit Exchange" in " ".join(
        get_plan_operators(plan)
    )
    assert re.findall(r"Join type: (\w+)", plan) == ["LeftAnti", "LeftSemi"]


def test_decoding_extracts_entries_and_failures_in_one_parse(spark, warehouse):
    landed_df = make_input_df(
        spark, "log_pages", [log_page(1, [entry("a")]), log_page(2, body="<html>")]
    )
    with patch.object(pages, "parse_pages", wraps=pages.parse_pages) as parse_spy:
        assert decode_log_pages(warehouse, landed_df).count() == 1
    assert parse_spy.call_count == 1 and warehouse.quarantine.read().count() == 1


def test_deep_pagination_avoids_single_partition(spark, plan_of):
    page = paginate(spark.range(50_000).withColumn("id", -col("id")), 20_000, 2, ["id"])

    assert collect_sorted_rows(page) == [(-10_000, 40_000), (-10_001, 39_999)]
    assert not re.search("TakeOrdered|SinglePartition", plan := plan_of(page))
    assert re.search(r"windowspecdefinition\(_all#\w+, _slice#", plan)


def test_rebalancing_large_input_deduplicates_hot_pages_and_keeps_all_ids(spark):
    landed_pages = [log_page(number) for number in range(400)] + [log_page(7)] * 200
    num_partitions = spark.sparkContext.defaultParallelism
    rebalanced_df = rebalance_pages(
        make_input_df(spark, "log_pages", landed_pages).repartition(num_partitions)
    )
    assert sorted(page.page_id for page in rebalanced_df.collect()) == list(range(400))


def test_date_filter_is_pushed_down_for_adopted_table(spark, sample_dir, plan_of):
    logs = Warehouse.temporary(spark, sample_dir).logs.read(
        [*DEFAULT_WINDOW.days(), None]
    )
    assert "GreaterThanOrEqual(created_at,2024-09-12T00:00)" in plan_of(logs)


@pytest.mark.parametrize("name", ["status_chain_breaks", "reopened_orders"])
def test_order_history_queries_shuffle_once_without_skew(
    spark, sample_dir, plan_of, name
):
    assert (
        get_plan_operators(plan_of(QUERIES[name](spark, sample_dir))).count("Exchange")
        == 1
    )


def test_skewed_order_is_split_across_window_partitions(
    spark, awkward_dir, dense_sample, plan_of
):
    plan = plan_of(QUERIES["status_chain_breaks"](spark, awkward_dir))
    assert re.search(
        r"windowspecdefinition\(order_id#\w+, _slice#\w+, created_at", plan
    )


@pytest.mark.parametrize("name", ["top_agents", "call_review_sample"])
def test_rankings_apply_group_limit_before_shuffle(spark, sample_dir, plan_of, name):
    assert "WindowGroupLimit Exchange" in " ".join(
        get_plan_operators(plan_of(QUERIES[name](spark, sample_dir)))
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_staged_cleans_up_only_its_own_files_on_exit(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    with pytest.raises(KeyError), staged(spark.range(3), "numbers") as staged_df:
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staged_df.count() == 3
        raise KeyError

    assert not staging_dir.exists()
    assert materialized_df.count() == 3


def test_iteration_keeps_only_latest_checkpoint_on_disk(spark):
    df, checkpoint_dirs = spark.range(3), []
    with successive("numbers") as checkpoint:
        for _ in range(3):
            df = checkpoint(df.withColumn("id", col("id") + 1))
            checkpoint_dirs.append(Path(urlparse(df.inputFiles()[0]).path).parent)
            assert [
                path for path in checkpoint_dirs if path.exists()
            ] == checkpoint_dirs[-1:]
        assert collect_sorted_rows(df) == [(3,), (4,), (5,)]
    assert not checkpoint_dirs[-1].exists()


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_mock_session(master: str) -> Mock:
        context = Mock(
            master=master, applicationId="app", getCheckpointDir=lambda: None
        )
        return Mock(conf={}, sparkContext=context)

    assert new_scratch_path(make_mock_session("local[2]"), "work")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session("yarn"), "work")
