"""Tests that skew-handling operators split hot keys and match their standard Spark equivalents."""

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lag,
    last,
    lead,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from deskfunnel.operators import counted, sequences, skew
from deskfunnel.operators.components import connected_components
from deskfunnel.operators.sequences import SLICE, Sequences
from tests.comparing import collect_sorted_rows

NUM_ROWS = 90_000
ORDER_BY_COLUMNS = ["time", "id"]


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: a third of the rows share key 7 and the same time; a sixth have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN 100 + id % 5000 END AS key",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 11 > 0 THEN pmod(hash(id), 100) END AS time",
        "CASE WHEN id % 4001 = 0 THEN id END AS rare",
    )


def test_find_hot_keys_returns_only_frequent_keys(rows):
    assert set(
        collect_sorted_rows(skew.find_hot_keys(rows, ["key"]).table.select("key"))
    ) == {(7,), (None,)}
    assert skew.find_hot_keys(rows, ["id"]) is None


def test_sample_size_is_capped(rows, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_RATE", 1.0)
    monkeypatch.setattr(skew, "MAX_SAMPLE_ROWS", 300)
    assert 70 < skew.find_hot_keys(rows, ["key"]).most_hits < 130


def test_hot_key_is_split_into_small_slices_despite_tied_timestamps(rows):
    slice_counts_df = (
        Sequences(rows, ["key"], ORDER_BY_COLUMNS)
        .sliced(rows)
        .groupBy("key", SLICE)
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < NUM_ROWS / 15


def test_sliced_scans_match_window_functions(rows):
    actual_df = Sequences(rows, ["key"], ORDER_BY_COLUMNS).scan(
        rows,
        before=sequences.previous_row("rare"),
        after=sequences.next_row("id"),
        latest=sequences.last_non_null(col("rare")),
        so_far=sequences.running_sum(col("id")),
        record=sequences.preceding_max(col("rare")),
        total=sequences.key_total(col("id")),
    )
    window = Window.partitionBy("key").orderBy(*ORDER_BY_COLUMNS)
    expected_df = rows.select(
        "*",
        lag(struct("rare")).over(window),
        lead(struct("id")).over(window),
        last("rare", ignorenulls=True).over(window),
        F.sum("id").over(window),
        F.max("rare").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum("id").over(Window.partitionBy("key")),
    )
    assert actual_df.count() == NUM_ROWS
    assert expected_df.exceptAll(actual_df).isEmpty()


def test_query_planning_is_fast_with_thousands_of_slices(rows, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_RATE", 1.0)
    numbered_df = Sequences(rows, ["key"], ORDER_BY_COLUMNS).scan(
        rows, place=sequences.running_sum(lit(1))
    )

    start_time = time.monotonic()
    numbered_df.explain()

    assert time.monotonic() - start_time < 10
    assert (
        numbered_df.filter("key = 7 AND place = id DIV 3 + 1").count() == NUM_ROWS // 3
    )


def test_aggregate_in_steps_matches_with_and_without_hot_key_splitting(
    rows, monkeypatch
):
    steps = [
        {"first_rare": F.min("rare")},
        {"follower": F.min(when(col("id") > col("first_rare"), col("id")))},
        {"later": count_if(col("id") > col("follower"))},
    ]
    split_result = collect_sorted_rows(skew.aggregate_in_steps(rows, "key", *steps))
    monkeypatch.setattr(skew, "SAMPLE_RATE", 0.0)

    assert split_result == collect_sorted_rows(
        skew.aggregate_in_steps(rows, "key", *steps)
    )
    assert (7, 0, 3, NUM_ROWS // 3 - 2) in split_result


def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, rows):
    right_df = spark.range(300).selectExpr("id % 200 AS key", "id AS label")
    salted_df = skew.salted_join(rows, right_df, ["key"], spread_by="id", how="left")
    expected_df = rows.join(right_df, "key", "left")
    assert salted_df.count() == expected_df.count()
    assert expected_df.exceptAll(salted_df).isEmpty()

    salted_left_df = skew.Salting(rows, ["key"]).scatter(rows, "id")
    assert (
        salted_left_df.groupBy("key", skew.SALT).count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 10
    )


def test_sample_size_stays_near_cap_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SAMPLE_ROWS", 200)
    large_df = spark.range(2_000_000).withColumn("key", col("id") % 1)
    assert 140 < skew.find_hot_keys(large_df, ["key"]).most_hits < 260


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_count_based_salted_join_matches_unsalted_join(rows, how):
    key_counts_df = rows.filter("key < 2000").groupBy("key").count()
    salted_df = counted.SkewAwareTable(key_counts_df, ["key"], "count").join_to(
        rows, how
    )
    expected_df = rows.join(key_counts_df, "key", how)
    assert (
        salted_df.columns == expected_df.columns
        and salted_df.count() == expected_df.count()
    )
    assert expected_df.exceptAll(salted_df).isEmpty()


def test_count_based_salting_distributes_duplicates_across_partitions(
    spark, small_salts, shuffled_joins
):
    duplicates_df = spark.range(0, NUM_ROWS, 1, 64).selectExpr("id % 1 AS key")
    joined_df = counted.SkewAwareTable(
        duplicates_df.groupBy("key").count(), ["key"], "count"
    ).join_to(duplicates_df)
    partition_sizes_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, max_partition_rows = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == NUM_ROWS and max_partition_rows <= NUM_ROWS / 3


def test_many_large_keys_are_not_treated_as_hot(spark, monkeypatch):
    monkeypatch.setattr(counted, "MAX_HOT_KEYS", 10)
    uniform_df = spark.range(10).withColumn("count", lit(10**9))
    assert not counted.SkewAwareTable(uniform_df, ["id"], "count").has_hot_keys
    assert counted.SkewAwareTable(uniform_df.limit(9), ["id"], "count").has_hot_keys
    assert not counted.SkewAwareTable(uniform_df.limit(0), ["id"], "count").has_hot_keys


def test_connected_components_with_salted_high_degree_nodes(
    spark, small_salts, dense_sample
):
    # Three star graphs, with the first two connected by an edge between two leaves.
    star_edges = [
        (leaf % 3, leaf) if leaf % 2 else (leaf, leaf % 3) for leaf in range(3, 600)
    ]
    components_df = connected_components(
        spark.createDataFrame([*star_edges, (3, 4)], ["a", "b"])
    )
    groups = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in groups) == [
        [node for node in range(600) if node % 3 != 2],
        list(range(2, 600, 3)),
    ]
