"""Check that reconciliation shuffles few full rows and still returns exact results.

All entries and log rows are synthetic.
"""

import re
from collections import Counter

import pytest

from deskfunnel.catalog import QUERIES
from deskfunnel.plans.quality import deliveries
from deskfunnel.sources.scratch import materialize
from tests.builders import NOON, delivery, entry, make_log_row, write_tables
from tests.comparing import assert_matches_spec, collect_sorted_rows

QUERY_NAME = "reconcile_feed_with_logs"
BLOOM_FILTER_MAX_BITS_CONF = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"


def loaded(entry_id: str, /, **overrides) -> dict:
    """Return the log row produced by loading `entry(entry_id)`, with any overrides applied."""
    status_names = {"old_status_name": "status_4", "new_status_name": "status_3"}
    cart_fields = {"cart_total": 100, "new_category_id": ",,", "old_category_id": ",,"}
    return (
        make_log_row(entry_id, 4, 3, duration=60, **status_names, **cart_fields)
        | overrides
    )


@pytest.fixture
def plans(spark, sample_dir, monkeypatch, capsys) -> str:
    """Capture the physical plans of the query's intermediate and final results."""

    def explain_and_materialize(df, purpose):
        df.explain("formatted")
        return materialize(df, purpose)

    monkeypatch.setattr(deliveries, "materialize", explain_and_materialize)
    QUERIES[QUERY_NAME](spark, sample_dir).explain("formatted")
    return capsys.readouterr().out


def test_wide_scans_apply_bloom_filter_on_shared_ids(plans):
    plan_nodes = re.split(r"^\(\d+\) ", plans, flags=re.MULTILINE)
    wide_scans = [
        i
        for i, node in enumerate(plan_nodes)
        if re.search("ReadSchema: .*duration", node)
    ]

    assert len(wide_scans) == 2
    assert all(
        re.match("Filter.*might_contain", plan_nodes[i + 1], re.DOTALL)
        for i in wide_scans
    )


def test_no_table_is_broadcast(plans):
    assert "Broadcast" not in plans


def test_saturated_bloom_filter_does_not_change_results(spark, sample_dir):
    spark.conf.set(BLOOM_FILTER_MAX_BITS_CONF, "64")
    try:
        assert_matches_spec(
            QUERIES[QUERY_NAME](spark, sample_dir), QUERY_NAME, sample_dir
        )
    finally:
        spark.conf.unset(BLOOM_FILTER_MAX_BITS_CONF)


def test_handles_null_empty_and_duplicate_ids(spark, tmp_path):
    feed = [
        delivery(1, entry(None)),
        delivery(2, entry("")),
        *[delivery(3, entry("copied"))] * 2,
        delivery(4, entry("revised")),
        delivery(5, entry("revised", duration=None)),
        delivery(6, entry("spoilt")),
        delivery(7, entry("spoilt", createdAt="never", duration=1)),
        delivery(8, entry("no move", 4, 4)),
        delivery(9, entry("blank")),
        delivery(10, entry("twice")),
        *[delivery(11, entry("07"))] * 2,
    ]
    logs = [
        *map(loaded, ["", "copied", "revised", "spoilt", "no move", "twice", "7"]),
        loaded("", id=None),
        loaded("blank", created_at=None, new_resp_user_id=""),
        loaded("twice", cart_total=None),
    ]
    expected = [
        ("", NOON, "same", None),
        ("copied", NOON, "same", None),
        ("revised", NOON, "update", "duration"),
        ("spoilt", NOON, "same", None),
        ("blank", NOON, "update", "created_at,new_resp_user_id"),
        ("twice", NOON, "same", None),
        ("twice", NOON, "update", "cart_total"),
        ("07", NOON, "insert", None),
    ]
    result = QUERIES[QUERY_NAME](
        spark, write_tables(tmp_path, order_changes=feed, stored_logs=logs)
    )
    assert Counter(collect_sorted_rows(result)) == Counter(expected)


@pytest.mark.parametrize(
    ("fed", "stored"), [("", ""), ("", "a"), ("a", ""), ("a", "b")]
)
def test_every_entry_is_an_insert_when_no_ids_match(spark, tmp_path, fed, stored):
    feed = [delivery(1, entry(entry_id)) for entry_id in fed]
    logs = [loaded(entry_id) for entry_id in stored]
    result = QUERIES[QUERY_NAME](
        spark, write_tables(tmp_path, order_changes=feed, stored_logs=logs)
    )
    assert collect_sorted_rows(result) == [
        (entry_id, NOON, "insert", None) for entry_id in fed
    ]


def test_session_conf_is_restored_after_success_and_failure(
    spark, sample_dir, shuffled_joins, monkeypatch
):
    def fail(*_):
        raise KeyError

    original_conf = spark.conf.getAll
    QUERIES[QUERY_NAME](spark, sample_dir)
    assert spark.conf.getAll == original_conf

    monkeypatch.setattr(deliveries, "_differs", fail)
    with pytest.raises(KeyError):
        QUERIES[QUERY_NAME](spark, sample_dir)
    assert spark.conf.getAll == original_conf
