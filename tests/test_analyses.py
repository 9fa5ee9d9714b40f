"""Test analytical queries on small synthetic inputs against hand-computed results."""

from datetime import timedelta

import pytest

from deskfunnel.catalog import QUERIES
from deskfunnel.config import AUTOMATION, DEFAULT_WINDOW
from deskfunnel.plans.orders import leads, milestones, routes, waiting
from deskfunnel.plans.quality import deliveries, landings
from deskfunnel.plans.reports import agents, call_load, departments
from deskfunnel.sources.records import entries_from_feed, users_from_exports
from tests.builders import (
    NOON,
    delivery,
    entry,
    make_input_df,
    log_body,
    log_page,
    make_log_row,
    person,
    snapshot,
    user_record,
)
from tests.comparing import collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def log(spark):
    return lambda *rows: make_input_df(spark, "stored_logs", list(rows))


@pytest.fixture
def feed(spark):
    return lambda *rows: entries_from_feed(
        make_input_df(spark, "order_changes", list(rows))
    )


def test_missing_pages_reports_pages_without_successful_non_empty_fetch(spark):
    full_body = log_body([entry("a")], pagesCount=5)
    empty_body = log_body([], pagesCount=2)
    pages = [
        log_page(1, body=full_body),
        log_page(2, page_number=2, body=full_body),
        log_page(3, page_number=2, http_status=502),
        log_page(4, page_number=3, http_status=502),
        *[log_page(5, page_number=3, body=full_body[:-1])] * 2,
        log_page(6, page_number=4, body=empty_body),
        log_page(7, load_id=2, http_status=None),
        log_page(8, load_id=3),
    ]
    missing_df = landings.missing_pages(make_input_df(spark, "log_pages", pages))

    assert collect_sorted_rows(
        missing_df.select("load_id", "page_number", "attempts", "last_outcome")
    ) == [
        (1, 3, 2, "bad_json"),
        (1, 4, 1, "empty"),
        (1, 5, 0, "missing"),
        (2, 1, 1, "no_status"),
    ]


def test_each_delivery_has_exactly_one_outcome(feed):
    entries_df = feed(
        *[delivery(1, entry("a"))] * 2,
        delivery(2, entry("a")),
        delivery(3, entry("b", 3, 3, performer=None)),
        delivery(4, entry("c", createdAt="2024-09-13 00:00:01", performer=None)),
        delivery(5, entry(None)),
        delivery(6, entry("d", action=None)),
        delivery(7, entry("e"), performer_type=None),
    )
    outcomes_df = deliveries.count_delivery_outcomes(entries_df, DEFAULT_WINDOW).drop(
        "performer_type"
    )

    assert collect_sorted_rows(outcomes_df) == [
        ("loaded", 2, 1),
        ("no_id", 1, 0),
        ("no_order_update", 1, 1),
        ("other_performer", 1, 1),
        ("outside_window", 1, 1),
        ("status_unchanged", 1, 1),
    ]


def test_lead_response_requires_human_but_approval_accepts_any_performer(feed):
    def make_change(
        change_id, order_id, minute, old, new, action="UPDATE", **overrides
    ):
        snapshots = {"old": snapshot(order_id, old), "new": snapshot(order_id, new)}
        created_at = str(NOON + timedelta(minutes=minute))
        log_entry = entry(
            str(change_id), createdAt=created_at, action=action, **snapshots
        )
        return delivery(change_id, log_entry, **overrides)

    entries_df = feed(
        *[
            make_change(order_id, order_id, 0, None, 10, "CREATE")
            for order_id in (1, 2, 3, 4)
        ],
        make_change(11, 1, 5, 10, 4),
        make_change(12, 1, 500, 4, 3),
        make_change(21, 2, 6, 10, 4),
        make_change(31, 3, 1, 10, 27, performer_type=AUTOMATION),
        make_change(22, 2, 7, 4, 3, performer_type="Api"),
        make_change(32, 3, 2, 4, 3, performer_type=AUTOMATION),
        make_change(41, 4, -1, 10, 4),
    )
    assert collect_sorted_rows(
        leads.lead_response_times(entries_df).drop("lead_date")
    ) == [
        ("out_of_order", 1, 0, 0.0),
        ("untouched", 1, 1, 100.0),
        ("within_30_minutes", 1, 1, 100.0),
        ("within_5_minutes", 1, 1, 100.0),
    ]


def test_call_attempts_count_only_transitions_out_of_call_status(log):
    history_df = log(
        make_log_row(1, 10, 4, duration=30),
        make_log_row(2, 4, 27, duration=40),
        make_log_row(3, 27, 4),
        make_log_row(4, 4, 3, duration=179),
        make_log_row(5, 10, 4, order_id=2),
        make_log_row(6, 27, 13, order_id=2, duration=600),
    )
    assert collect_sorted_rows(leads.call_attempts(history_df)) == [
        (1, 2, 0, 0, 1, 0.0, 1),
        (2, 1, 1, 0, 0, 100.0, 2),
    ]


def test_overlapping_calls_do_not_double_count_busy_time(log):
    calls_df = log(
        make_log_row("long", 4, 3, minute=10, duration=600),
        make_log_row("inside", 4, 3, minute=2, duration=60),
        make_log_row("straddling", 4, 3, minute=11, duration=120),
        make_log_row("adjoining", 4, 3, minute=12, duration=60),
        make_log_row("silent", 4, 3, minute=5, duration=0),
    )
    assert collect_sorted_rows(call_load.overlapping_calls(calls_df)) == [
        (1, NOON.date(), 4, 2, 840, 720.0, 0)
    ]
    assert collect_sorted_rows(call_load.hourly_call_load(calls_df)) == [
        (NOON, 4, 840.0, 2)
    ]


def test_flags_excessive_call_durations_including_extreme_values(log):
    calls_df = log(
        make_log_row("timer", 4, 3, minute=10, duration=90_000),
        make_log_row("call", 4, 3, duration=60),
        make_log_row("endless", 4, 3, duration=2**62, user_id=2),
    )
    assert collect_sorted_rows(
        call_load.overlapping_calls(calls_df).drop("log_date")
    ) == [
        (1, 2, 1, 90_060, 90_000.0, 1),
        (2, 1, 0, 2**62, 2.0**62, 1),
    ]


def test_approval_lift_adjusts_for_category_baseline(log):
    outcomes = {
        (1, ",1,"): [3, 3, 3, 13],
        (2, ",2,1,"): [3, 13],
        (3, ",2,"): [13, 32, 27],
    }
    decisions = [
        make_log_row(
            f"{user_id}-{index}",
            4,
            status,
            user_id=user_id,
            new_category_id=category_ids,
        )
        for (user_id, category_ids), statuses in outcomes.items()
        for index, status in enumerate(statuses)
    ]
    assert collect_sorted_rows(agents.agent_approval_lift(log(*decisions))) == [
        (1, 4, 3, 3.0, 1.0),
        (2, 2, 1, 0.5, 2.0),
        (3, 2, 0, 0.5, 0.0),
    ]


def test_department_change_takes_effect_at_export_time(spark, log):
    exports = [
        user_record(1, person("1", role="Sales"), fetched_at=NOON),
        user_record(
            2, person("1", role="Support"), fetched_at=NOON + timedelta(hours=1)
        ),
        user_record(3, person("2"), fetched_at=NOON + timedelta(hours=2)),
    ]
    minutes = [-1, 0, 59, 60, 121, MINUTES_PER_DAY]
    transitions_df = log(
        *[make_log_row(minute, 4, 3, minute=minute) for minute in minutes]
    )
    users_df = users_from_exports(make_input_df(spark, "user_records", exports))

    report_df = departments.department_kpis_as_of(transitions_df, users_df).select(
        "role_name", "transitions"
    )
    assert dict(report_df.collect()) == {None: 1, "Sales": 2, "Support": 3}


def test_funnel_stages_count_only_in_sequence(log):
    history_df = log(
        make_log_row(1, 10, 4),
        make_log_row(2, 3, 11),
        make_log_row(3, 4, 3, user_id=8, cart_total=100),
        make_log_row(4, 11, 6, cart_total=200),
        make_log_row(5, 3, 11),
        make_log_row(6, 11, 6, cart_total=300),
    )
    assert collect_sorted_rows(milestones.cohort_funnel(history_df)) == [
        (NOON.date(), 1, 1, 1, 1, 3.0)
    ]
    assert collect_sorted_rows(milestones.approver_buyout(history_df)) == [
        (8, 1, 1, 1, 1.0, 100.0)
    ]
    assert routes.order_paths(history_df).first().status_path == "10>4>11>3>6>11>6"


def test_daily_backlog_forward_fills_status_on_days_without_events(log):
    history_df = log(
        make_log_row(1, None, 10, cart_total=500),
        make_log_row(2, 10, 13, minute=4 * MINUTES_PER_DAY),
    )
    backlog_df = waiting.daily_backlog(history_df).orderBy("log_date").drop("log_date")
    assert backlog_df.collect() == [
        *[(10, 1, 5.0, 0)] * 3,
        (10, 1, 5.0, 1),
        (13, 1, 0.0, 0),
    ]


def test_sort_queries_return_ordered_rows(spark, awkward_dir):
    log_rows = QUERIES["sort_by_created"](spark, awkward_dir).collect()
    sort_keys = [(row.created_at, row.id) for row in log_rows if row.created_at]
    order_counts = [
        row.total_orders for row in QUERIES["sort_report"](spark, awkward_dir).collect()
    ]

    assert sort_keys == sorted(sort_keys)
    assert order_counts == sorted(order_counts, reverse=True)
