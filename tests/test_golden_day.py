"""Run one day of synthetic data through real storage and compare with hand-computed reports."""

import pytest

from deskfunnel import Funnel
from deskfunnel.config import AUTOMATION, DEFAULT_WINDOW
from deskfunnel.operators.report import REPORT_LABELS
from deskfunnel.plans.loading import logs, runs
from deskfunnel.plans.reports.agents import avg_check_first_row
from deskfunnel.sources.records import entries_from_pages
from tests.builders import entry, make_input_df, log_page, person, snapshot, user_page
from tests.comparing import collect_sorted_rows
from tests.faults import InjectedStop, stop_at_commit

# id, day and time, performer, user fields, order, statuses, total, duration, old and new cart
HUMAN_CHANGES = [
    ("L01", "12 00:00:00", 1, [], 100, 10, 4, 10000, 50, [1], [1]),
    ("L02", "12 09:00:00", 1, [], 100, 4, 3, 30000, 69, [1], [1, 8]),
    ("L03", "12 09:10:00", 1, [None], 101, 27, 13, 5000, None, [18], [18]),
    ("L04", "12 09:20:00", 1, [], 102, 10, 27, 7000, 0, [], []),
    ("L05", "12 09:30:00", 1, [], 102, 27, 27, 7000, 600, [8], [8]),
    ("L06", "12 09:40:00", 1, [], 103, 30, 32, 0, 0, [8], [2]),
    ("L07", "12 10:00:00", 1, [None, 2, 3], 104, 4, 3, 100, 30, [2], [2]),
    ("L08", "12 10:10:00", 2, [], 105, 4, 3, 999, 30, [2], [2]),
    ("L08", "12 10:10:00", 2, [], 105, 4, 3, 101, 30, [2], [2]),
    ("L09", "12 11:00:00", 3, [], 100, 3, 11, 30000, None, [1, 8], [1, 8]),
    ("L10", "12 11:10:00", 3, [], 104, 3, 11, 100, None, [2], [2]),
    ("L11", "12 11:20:00", 3, [], 105, 3, 11, 101, None, [2], [2]),
    ("L12", "12 11:30:00", 3, [], 100, 11, 6, 30000, None, [1, 8], [1, 8]),
    ("L13", "13 00:00:00", 4, [], 106, 18, 4, 2000, 120, [1], [1]),
    ("L14", "13 00:00:01", 1, [], 106, 4, 3, 2000, 10, [1], [1]),
]
AUTOMATED_CHANGES = [
    ("G01", "12 12:00:00", 900, [3], 104, 11, 6, 100, None, [2], [2]),
    ("G02", "12 13:00:00", 2, [], 107, 10, 32, 0, None, [], []),
    ("G03", "13 00:00:00", 900, [3], 105, 11, 6, 101, None, [2], [2]),
]

HUMAN_REPORT = [
    ("Sales", 1, "Ann", "Lee", 3, 1, 33.33, 1, 1, 2, 300.0, 300.0, 0.0, 1),
    (None, 4, None, None, 1, 0, 0.0, 0, 0, 0, 0.0, 0.0, 0.0, 2),
    ("Sales", 2, "Bo", "Kim", 0, 2, 0.0, 0, 0, 0, 1.01, 2.01, 0.0, 1),
    ("Logistics", 3, "Cy", "Roy", 0, 0, 0.0, 0, 0, 2, 0.0, 0.0, 33.33, None),
]
FULL_REPORT = [
    ("Sales", 1, "Ann", "Lee", 3, 1, 33.33, 1, 1, 2, 300.0, 300.0, 0.0, 1),
    ("Sales", 2, "Bo", "Kim", 1, 2, 200.0, 0, 1, 0, 1.01, 2.01, 0.0, 1),
    (None, 4, None, None, 1, 0, 0.0, 0, 0, 0, 0.0, 0.0, 0.0, 2),
    ("Logistics", 3, "Cy", "Roy", 0, 0, 0.0, 0, 0, 2, 0.0, 0.0, 66.67, None),
    (None, 900, None, None, 0, 0, 0.0, 0, 0, 0, 0.0, 0.0, 0.0, None),
]


def make_log_entry(
    entry_id,
    day_time,
    performer_id,
    responsible_ids,
    order_id,
    old_status,
    new_status,
    cart_total,
    duration,
    old_categories,
    new_categories,
):
    return entry(
        entry_id,
        createdAt=f"2024-09-{day_time}",
        performer={"id": str(performer_id)},
        old=snapshot(order_id, old_status, cart_total, old_categories),
        new=snapshot(order_id, new_status, cart_total, new_categories, responsible_ids),
        duration=duration,
    )


@pytest.fixture
def pages(spark):
    log_pages = [
        log_page(1, [make_log_entry(*row) for row in HUMAN_CHANGES]),
        log_page(
            2,
            [make_log_entry(*row) for row in AUTOMATED_CHANGES],
            performer_type=AUTOMATION,
        ),
    ]
    active_users = [
        person("1", "Ann", "Lee", "Sales"),
        person("2", "Bo", "Kim", "Sales"),
        person("3", "Cy", "Roy", "Logistics"),
        person("5", "Ed", "Poe", "Support"),
    ]
    user_pages = [
        user_page(1, active_users),
        user_page(2, [person("4", "Di", "Fox")], banned=True),
    ]
    return make_input_df(spark, "log_pages", log_pages), make_input_df(
        spark, "user_pages", user_pages
    )


def test_refresh_reports_on_human_changes_only(warehouse, pages):
    report_df = runs.refresh_and_report(warehouse, *pages, DEFAULT_WINDOW)

    assert report_df.collect() == HUMAN_REPORT
    assert warehouse.read_logs().count() == 12
    stored_report_df = warehouse.open("report").read()
    assert stored_report_df.columns == list(REPORT_LABELS.values())
    assert stored_report_df.collect() == HUMAN_REPORT

    legacy_df = avg_check_first_row(warehouse.read_logs()).select(
        "user_id", "legacy_avg_check"
    )
    assert collect_sorted_rows(legacy_df) == [(1, 100.0), (2, 0.5), (3, 0.0), (4, 0.0)]


def test_nightly_run_reports_on_both_feeds(warehouse, pages):
    assert (
        runs.daily_load_and_report(warehouse, *pages, DEFAULT_WINDOW).collect()
        == FULL_REPORT
    )
    assert warehouse.read_logs().count() == 15

    logs.load_user_changes(warehouse, entries_from_pages(pages[0]), DEFAULT_WINDOW)
    assert warehouse.read_logs().filter("id = 'L07'").first().user_id == 1


def test_nightly_run_recovers_from_failure_in_each_stage(warehouse, pages):
    # Inject failures during the user sync, log table creation, log load and report write.
    for table, prior_commits in [("users", 1), ("logs", 0), ("logs", 1), ("report", 0)]:
        with stop_at_commit(table, prior_commits), pytest.raises(InjectedStop):
            runs.daily_load_and_report(warehouse, *pages, DEFAULT_WINDOW)

    assert (
        runs.daily_load_and_report(warehouse, *pages, DEFAULT_WINDOW).collect()
        == FULL_REPORT
    )
    assert warehouse.read_logs().count() == 15


def test_report_uses_custom_funnel_settings(warehouse, pages):
    funnel = Funnel(
        intake=(10,), addon_category="2", money_divisor=1, duration_divisor=1
    )
    ann_row = runs.refresh_and_report(warehouse, *pages, DEFAULT_WINDOW, funnel).first()

    assert (ann_row.total_orders, ann_row.cross_sell_count) == (2, 1)
    assert (ann_row.approved_revenue, ann_row.talk_minutes) == (30000, 119)
