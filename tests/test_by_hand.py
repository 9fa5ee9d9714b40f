"""Test named queries against hand-computed results on rows with ties, nulls and duplicates."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from deskfunnel.catalog import QUERIES
from deskfunnel.config import AUTOMATION
from tests.builders import (
    NEXT_MORNING,
    NOON,
    delivery,
    entry,
    log_body,
    log_page,
    make_log_row,
    person,
    snapshot,
    user_record,
    write_tables,
)
from tests.comparing import collect_sorted_rows

MINUTES_PER_DAY = 1440
TODAY = NOON.date()
ANN = ("Ann", "Lee", "Sales")
STAFF = [
    {"id": "1", "first_name": "Ann", "last_name": "Lee", "role_name": "Sales"},
    {"id": "2", "role_name": "Sales"},
    {"id": "03", "role_name": "Support"},
]


def at(minute: float) -> datetime:
    return NOON + timedelta(minutes=minute)


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        result_df = QUERIES[query_name](
            spark, write_tables(tmp_path / "data", **tables)
        )
        assert Counter(collect_sorted_rows(result_df)) == Counter(expected)

    return assert_query_result


def test_user_history_creates_version_for_each_change(expect):
    records = [
        user_record(1, person("1"), fetched_at=at(0)),
        user_record(2, person("1", "Overruled"), fetched_at=at(1)),
        *[user_record(3, person("1"), fetched_at=at(1))] * 2,
        user_record(4, person("1"), fetched_at=at(2), banned=None),
        user_record(5, person("1"), fetched_at=at(3)),
        user_record(6, {"id": "1"}, fetched_at=at(4)),
    ]
    expected = [
        ("1", 1, *ANN, False, at(0), at(2)),
        ("1", 2, *ANN, None, at(2), at(3)),
        ("1", 3, *ANN, False, at(3), None),
    ]
    expect("user_history", expected, user_records=records)


def test_upsert_active_users_keeps_latest_unbanned_values(expect):
    records = [
        user_record(1, person("1", first=None)),
        user_record(2, person("1", "Banned"), banned=True),
        user_record(3, person("2"), banned=None),
        user_record(4, person("3")),
    ]
    unchanged_rows = [("2", None, None, "Sales"), ("03", None, None, "Support")]
    expected = [("1", None, "Lee", "Sales"), ("3", *ANN), *unchanged_rows]
    expect("upsert_active_users", expected, user_records=records, stored_users=STAFF)


def test_first_user_page_sorts_numeric_ids_first(expect):
    user_ids = ["x", "10", "9", "09", "5"]
    records = [user_record(i, person(user_id)) for i, user_id in enumerate(user_ids)]
    records.append(user_record(9, person("5"), banned=None))
    expected = [
        (user_id, *ANN, position)
        for position, user_id in enumerate(["09", "9", "10", "x"], 1)
    ]
    expect("first_user_page", expected, user_records=records)


def test_quarantine_entries_reports_first_failure_reason(expect):
    feed = [
        *[delivery(1, entry(None, createdAt="never"))] * 2,
        delivery(2, entry("a", createdAt="2024-02-30 10:00:00", performer=None)),
        delivery(3, entry("b", performer=None), performer_type="Api"),
        delivery(4, entry("c", performer={"id": "x"})),
        delivery(5, entry("c")),
        delivery(6, entry("idle", 3, 3, performer=None)),
    ]
    expected = [
        (1, NEXT_MORNING, None, "never", "User", "no_id"),
        (2, NEXT_MORNING, "a", "2024-02-30 10:00:00", "User", "bad_time"),
        (3, NEXT_MORNING, "b", str(NOON), "Api", "missing_field"),
        (4, NEXT_MORNING, "c", str(NOON), "User", "bad_number"),
    ]
    expect("quarantine_entries", expected, order_changes=feed)


def test_load_completeness_counts_empty_page_as_missing(expect):
    pages = [
        *[
            log_page(
                1, body=log_body([entry("a"), entry(None)], pagesCount=3, itemsCount=5)
            )
        ]
        * 2,
        log_page(2, page_number=2, http_status=503),
        log_page(
            3, page_number=2, body=log_body([entry("a"), entry("b")], itemsCount=6)
        ),
        log_page(4, page_number=3),
        log_page(5, load_id=2, body=log_body([entry("c")], pagesCount=1, itemsCount=1)),
        log_page(6, load_id=3, body=None),
    ]
    expected = [
        (1, 4, 1, 3, 1, 6, 2, True, False),
        (2, 1, 0, 1, 0, 1, 1, False, True),
        (3, 1, 1, None, None, None, 0, False, False),
    ]
    expect("load_completeness", expected, log_pages=pages)


def test_redelivery_conflicts_compares_first_and_last_delivery(expect):
    feed = [
        *[delivery(1, entry("copied"))] * 2,
        *[delivery(2, entry("a"))] * 2,
        delivery(3, entry("a", 4, 13)),
        delivery(4, entry("a", duration=None)),
        delivery(5, entry("b")),
        delivery(6, entry("b"), received_at=NOON),
    ]
    expected = [
        ("a", 3, 3, NEXT_MORNING, NEXT_MORNING, False, False, False, True),
        ("b", 2, 1, NOON, NEXT_MORNING, False, False, False, False),
    ]
    expect("redelivery_conflicts", expected, order_changes=feed)


def test_reconciliation_ignores_attributed_user(expect):
    status_names = {"old_status_name": "status_4", "new_status_name": "status_3"}
    common_fields = {
        **status_names,
        "cart_total": 100,
        "new_category_id": ",,",
        "old_category_id": ",,",
    }
    logs = [
        make_log_row("a", 4, 3, duration=60, user_id=9, **common_fields),
        make_log_row("b", 4, 3, 1, **common_fields),
    ]
    feed = [delivery(i, entry(entry_id)) for i, entry_id in enumerate("abcc")]
    updated_row = ("b", NOON, "update", "created_at,duration")
    expected = [("a", NOON, "same", None), updated_row, ("c", NOON, "insert", None)]
    expect("reconcile_feed_with_logs", expected, order_changes=feed, stored_logs=logs)


def test_arrival_delays_uses_first_arrival_and_handles_day_boundary(expect):
    arrivals = [("a", -1), ("a", 900), ("b", 719), ("c", 720)]
    feed = [
        delivery(i, entry(entry_id), received_at=at(minute))
        for i, (entry_id, minute) in enumerate(arrivals)
    ]
    expect(
        "arrival_delays",
        [(TODAY, "User", 3, 1, 1, 43_140, 43_200, 43_200)],
        order_changes=feed,
    )


def test_status_chain_breaks_orders_ties_by_id_lexicographically(expect):
    logs = [
        make_log_row(9, None, None),
        make_log_row(10, 10, 4),
        make_log_row(2, None, 3, 1),
        make_log_row(3, 5, 6, order_id=None),
    ]
    expect(
        "status_chain_breaks", [("9", 100, NOON, "10", NOON, 4, None)], stored_logs=logs
    )


def test_status_catalog_selects_one_current_name_per_status(expect):
    logs = [
        make_log_row(1, 4, 4, old_status_name="b", new_status_name="B"),
        make_log_row(2, 4, None),
        make_log_row(3, 4, 3, created_at=None, old_status_name="b"),
    ]
    named_rows = [(4, "B", 1, NOON, NOON, True), (4, "b", 2, NOON, NOON, False)]
    unnamed_rows = [(4, None, 1, NOON, NOON, False), (3, None, 1, None, None, True)]
    expect("status_catalog", named_rows + unnamed_rows, stored_logs=logs)


def test_directory_gaps_matches_only_canonical_numeric_ids(expect):
    logs = [
        make_log_row(i, 4, 3, i, user_id=user_id)
        for i, user_id in enumerate([1, 3, 3, None])
    ]
    idle_users = [
        ("2", "idle_user", "Sales", 0, None),
        ("03", "idle_user", "Support", 0, None),
    ]
    expected = [("3", "unknown_user", None, 2, at(2)), *idle_users]
    expect("directory_gaps", expected, stored_logs=logs, stored_users=STAFF)


def test_trigger_id_collisions_requires_change_without_responsible_user(expect):
    assigned_entry = entry("b", new=snapshot(100, 3, responsible=[2]))
    unmatched_entry = entry("d", performer={"id": "3"})
    changes = [
        entry("a"),
        entry("b"),
        assigned_entry,
        entry("c", 10, 4),
        unmatched_entry,
    ]
    feed = [
        delivery(i, change, performer_type=AUTOMATION)
        for i, change in enumerate(changes)
    ]
    expected = [(1, *ANN, 2, 1, 1, 1.0)]
    expect("trigger_id_collisions", expected, order_changes=feed, stored_users=STAFF)


def test_banned_user_activity_includes_changes_at_export_timestamp(expect):
    ban_states = [(0, False), (0, True), (1, None), (2, False)]
    records = [
        user_record(i, {"id": "1"}, fetched_at=at(minute), banned=banned)
        for i, (minute, banned) in enumerate(ban_states)
    ]
    feed = [
        delivery(i, entry(str(i), 3, 3, createdAt=str(at(i)))) for i in (-1, 0, 1, 2)
    ]
    expected = [(str(minute), at(minute), "1", "100", NOON) for minute in (0, 1)]
    expect("banned_user_activity", expected, order_changes=feed, user_records=records)


def test_agent_rolling_week_spans_calendar_days(expect):
    logs = [
        make_log_row(1, 4, 3, -720, cart_total=500),
        make_log_row(2, 10, 4, 6 * MINUTES_PER_DAY + 719),
        make_log_row(3, 4, 3, 6 * MINUTES_PER_DAY + 720),
        make_log_row(4, 4, 3, user_id=None),
    ]
    expected = [
        (1, TODAY, 1, 0, 1, 0.0, 5.0, None),
        (1, date(2024, 9, 18), 2, 1, 1, 100.0, 5.0, None),
        (1, date(2024, 9, 19), 2, 1, 1, 100.0, 0.0, 5.0),
    ]
    expect("agent_rolling_week", expected, stored_logs=logs)


def test_department_rollup_aggregates_before_rounding(expect):
    logs = [
        make_log_row(1, 4, 3, cart_total=100, duration=59),
        make_log_row(2, 4, 3, cart_total=101, duration=59, user_id=2),
        make_log_row(3, 10, 11, user_id=None),
    ]
    expected = [
        ("agent", "Sales", 1, 0, 1, 0.0, 1.0, 1.0, 0.0, 0),
        ("agent", "Sales", 2, 0, 1, 0.0, 1.01, 1.01, 0.0, 0),
        ("agent", None, None, 1, 0, 0.0, 0.0, 0.0, 0.0, None),
        ("department", "Sales", None, 0, 2, 0.0, 1.01, 2.01, 0.0, 1),
        ("department", None, None, 1, 0, 0.0, 0.0, 0.0, 0.0, None),
        ("company", None, None, 1, 2, 200.0, 1.01, 2.01, 0.0, 1),
    ]
    expect("department_rollup", expected, stored_logs=logs, stored_users=STAFF)


def test_top_agents_breaks_ties_by_lowest_id(expect):
    totals_by_user = {4: 200, 3: 100, 2: 100, 1: None, 9: 900}
    logs = [
        make_log_row(user_id, 4, 3, user_id=user_id, cart_total=total)
        for user_id, total in totals_by_user.items()
    ]
    logs.append(make_log_row("monday", 4, 3, created_at=datetime(2024, 9, 16)))
    rankings = [(9, 1, 4, 2.0), (9, 2, 2, 1.0), (9, 3, 3, 1.0), (16, 1, 1, 0.0)]
    expected = [
        (date(2024, 9, day), None, rank, user_id, None, None, 1, revenue)
        for day, rank, user_id, revenue in rankings
    ]
    expect(
        "top_agents",
        expected,
        stored_logs=logs,
        stored_users=[{"id": user_id} for user_id in "1234"],
    )


def test_human_vs_automation_uses_latest_performer_type_per_id(expect):
    performer_types = [
        ("a", "User"),
        ("a", AUTOMATION),
        ("b", "User"),
        ("c", "Api"),
        ("d", None),
    ]
    feed = [
        delivery(i, entry(entry_id), performer_type=performer_type)
        for i, (entry_id, performer_type) in enumerate(performer_types)
    ]
    feed.append(delivery(9, entry("e", None, 10)))
    expected = [(4, 3, 1, 1, 2, 0.25), (None, 10, 1, 0, 0, 0.0)]
    expect("human_vs_automation", expected, order_changes=feed)


def test_credit_shift_compares_ids_numerically(expect):
    responsible_id_lists = [["01"], [None, 2], []]
    changes = [
        entry(str(user_ids), new=snapshot(100, 3, 250, responsible=user_ids))
        for user_ids in responsible_id_lists
    ]
    feed = [delivery(i, change) for i, change in enumerate(changes * 2)]
    expect(
        "credit_shift",
        [(1, 3, 2, 1, 0, -2.5), (2, 0, 1, 0, 1, 2.5)],
        order_changes=feed,
    )


def test_order_summary_preserves_nulls_from_latest_row(expect):
    logs = [
        make_log_row(1, 10, 27, cart_total=5),
        make_log_row(2, 27, 4, 1, duration=30),
        make_log_row(10, 4, 3, 2, user_id=2, cart_total=7),
        make_log_row(9, 3, 6, 2, user_id=None),
        make_log_row(3, 3, 11, created_at=None),
    ]
    expected_row = (
        100,
        4,
        2,
        NOON,
        at(2),
        6,
        None,
        None,
        at(1),
        at(2),
        None,
        at(2),
        30,
    )
    expect("order_summary", [expected_row], stored_logs=logs)


def test_reopened_orders_ignores_changes_before_first_reopening(expect):
    transitions = [(4, 3), (13, 32), (32, None), (32, 4), (13, 4), (11, 6)]
    logs = [
        make_log_row(i, old, new, duration=10**i, user_id=i)
        for i, (old, new) in enumerate(transitions)
    ]
    expect(
        "reopened_orders",
        [(100, 2, NOON, 3, 32, False, True, 111_000)],
        stored_logs=logs,
    )


def test_transition_matrix_treats_null_as_status(expect):
    logs = [
        make_log_row(1, 4, 3, duration=10),
        make_log_row(2, 4, 3, duration=15, created_at=None),
        make_log_row(3, 4, 3, order_id=None),
        make_log_row(4, 4, None),
        make_log_row(5, None, 4),
    ]
    expected = [
        (4, 3, 3, 1, 0.75, 12.5),
        (4, None, 1, 1, 0.25, None),
        (None, 4, 1, 1, 1.0, None),
    ]
    expect("transition_matrix", expected, stored_logs=logs)


def test_status_dwell_times_distinguishes_closed_open_and_broken_intervals(expect):
    logs = [
        make_log_row(1, 10, 4),
        make_log_row(2, 4, 4),
        make_log_row(3, 4, 4, 1),
        make_log_row(4, None, 3, 2),
    ]
    expected = [
        (4, 2, 0, 1, 30.0, 0.0, 60.0, 60.0),
        (3, 0, 1, 0, None, None, None, None),
    ]
    expect("status_dwell_times", expected, stored_logs=logs)


def test_cart_category_lines_counts_duplicates_in_old_and_new_carts(expect):
    logs = [
        make_log_row(1, 4, 3, old_category_id=",8,18,", new_category_id=",8,,8,"),
        make_log_row(2, 4, 3),
    ]
    expect(
        "cart_category_lines",
        [("1", "8", 100, 1, 2), ("1", "18", 100, 1, 0)],
        stored_logs=logs,
    )


def test_category_kpis_counts_cart_once_per_category(expect):
    logs = [
        *[make_log_row(i, 10, 13, new_category_id=",18,") for i in range(3)],
        make_log_row("both", 4, 3, new_category_id=",18,8,18,", cart_total=150),
        make_log_row("unpriced", 4, 3, new_category_id=",18,"),
    ]
    expected = [("18", 3, 2, 66.67, 3, 1, 1.5, 0.0), ("8", 0, 1, 0.0, 0, 1, 1.5, 0.0)]
    expect("category_kpis", expected, stored_logs=logs)


def test_approx_frequent_carts_ignores_ordering_duplicates_and_rare_itemsets(expect):
    carts = [",8,18,"] * 200 + [",18,8,8,"] * 96 + [",1,"] * 3 + [",2,", ",,", None]
    logs = [make_log_row(i, 4, 3, new_category_id=cart) for i, cart in enumerate(carts)]
    expect(
        "approx_frequent_carts", [("18,8", 296, 300), ("1", 3, 300)], stored_logs=logs
    )


def test_upsell_by_agent_counts_edits_without_status_change(expect):
    cart_changes = [
        ((100, [18]), (350, [8, 8])),
        ((350, [8]), (300, [])),
        ((None, [8]), (900, [8])),
    ]
    feed = [
        delivery(i, entry(str(i), old=snapshot(1, 4, *old), new=snapshot(1, 4, *new)))
        for i, (old, new) in enumerate(cart_changes)
    ]
    expect("upsell_by_agent", [(1, 3, 1, 1, 1, 2.5, 0.5)], order_changes=feed * 2)


def test_handover_pairs_compares_ids_as_strings(expect):
    handovers = [
        ("1", "03"),
        ("1", "03"),
        ("03", "1"),
        ("03", "3"),
        ("1", "1"),
        (None, "1"),
    ]
    logs = [
        make_log_row(i, 4, 3, old_resp_user_id=old, new_resp_user_id=new)
        for i, (old, new) in enumerate(handovers)
    ]
    expected = [
        ("1", "03", "Sales", "Support", 2, 1, 1),
        ("03", "1", "Support", "Sales", 1, 1, 2),
        ("03", "3", "Support", None, 1, 1, 0),
    ]
    expect("handover_pairs", expected, stored_logs=logs, stored_users=STAFF)


def test_stream_hourly_funnel_excludes_window_end(expect):
    logs = [
        make_log_row(1, 4, 3, cart_total=250),
        make_log_row(2, 10, 13, 45),
        make_log_row(3, 3, 11, created_at=None),
    ]
    expected = [
        *[(at(minute), 1, 0, 1, 0, 0, 0, 0, 2.5) for minute in (-45, -30, -15)],
        (NOON, 2, 1, 1, 1, 0, 0, 0, 2.5),
        *[(at(minute), 1, 1, 0, 1, 0, 0, 0, 0.0) for minute in (15, 30, 45)],
    ]
    expect("stream_hourly_funnel", expected, stored_logs=logs)


def test_buyout_curve_treats_in_transit_shipments_as_censored(expect):
    def make_shipment_row(order_id, minute):
        return make_log_row(
            f"{order_id}a", 5, 11, minute, order_id=order_id, new_category_id=",1,1,"
        )

    logs = [
        make_shipment_row(1, 0),
        make_shipment_row(2, MINUTES_PER_DAY + 1),
        make_shipment_row(3, 0),
        make_shipment_row(4, 0),
    ]
    logs += [
        make_log_row("1b", 11, 6, MINUTES_PER_DAY - 1, order_id=1),
        make_log_row("0", 11, 7, order_id=1),
    ]
    logs += [make_log_row("3b", 11, 7, 2 * MINUTES_PER_DAY, order_id=3)]
    expected = [("1", 0, 4, 1, 0, 1, 0.25, 0.0), ("1", 2, 2, 0, 1, 1, 0.25, 0.375)]
    expect("buyout_curve", expected, stored_logs=logs)


def test_status_loops_requires_three_alternating_transitions(expect):
    transitions = [(10, 4), (4, 10), (10, 4), (4, 3), (3, 4), (4, 4), (4, 4), (4, 4)]
    logs = [
        make_log_row(i, old, new, i // 2, user_id=i or None)
        for i, (old, new) in enumerate(transitions)
    ]
    expect(
        "status_loops", [("0", 100, 10, 4, NOON, at(1), 3, 2, 2, 0)], stored_logs=logs
    )


def test_shared_revenue_allocates_by_talk_time_up_to_last_approval(expect):
    logs = [
        make_log_row(1, 4, 3, duration=30, user_id=None, cart_total=9),
        make_log_row(2, 3, 4, duration=10, user_id=2),
        make_log_row(3, 4, 3, duration=-5, cart_total=800),
        make_log_row(4, 3, 11, duration=600, user_id=4),
        make_log_row(5, 4, 3, order_id=2, user_id=2, cart_total=100),
    ]
    expected = [
        ("Sales", 1, "Ann", "Lee", 1, 8.0, 0, 0.0),
        ("Sales", 2, None, None, 1, 1.0, 1, 3.0),
        (None, None, None, None, 0, 0.0, 1, 6.0),
    ]
    expect("shared_revenue_report", expected, stored_logs=logs, stored_users=STAFF)
