"""Tests for loads with duplicates, invalid input and interruptions.

All input is synthetic, including the malformed pages.
"""

import json
from datetime import date, timedelta

import pytest

from deskfunnel import DateWindow, Warehouse
from deskfunnel.config import AUTOMATION, DEFAULT_WINDOW
from deskfunnel.plans.feeds import decoding
from deskfunnel.plans.loading import logs, users
from deskfunnel.plans.reports import daily
from deskfunnel.sources import inputs
from deskfunnel.sources.quarantine import RejectedInputError
from deskfunnel.sources.records import (
    entries_from_feed,
    entries_from_pages,
    users_from_pages,
)
from tests.builders import (
    NEXT_MORNING,
    delivery,
    entry,
    make_input_df,
    log_body,
    log_page,
    make_log_row,
    person,
    user_page,
)
from tests.comparing import assert_matches_spec, collect_sorted_rows
from tests.faults import InjectedStop, stop_at_commit


def parse_pages(spark, *pages):
    return entries_from_pages(make_input_df(spark, "log_pages", list(pages)))


def parse_feed(spark, *deliveries):
    return entries_from_feed(make_input_df(spark, "order_changes", list(deliveries)))


def read_quarantined_rows(warehouse):
    return collect_sorted_rows(
        warehouse.quarantine.read().select("source_id", "entry_no", "reason")
    )


def test_latest_valid_entry_replaces_entire_row(spark, warehouse):
    later = NEXT_MORNING + timedelta(seconds=1)
    entries = parse_pages(
        spark,
        log_page(
            1, [entry("nulled", duration=None), entry("idle", 3, 3)], fetched_at=later
        ),
        log_page(2, [entry("nulled", duration=1), entry("idle", duration=2)]),
        log_page(3, [entry("twice", duration=3), entry("twice", duration=4)]),
        log_page(4, [entry("twice", performer=None)]),
    )
    logs.load_user_changes(warehouse, entries, DEFAULT_WINDOW)

    stored_df = warehouse.read_logs().select("id", "duration")
    assert collect_sorted_rows(stored_df) == [
        ("idle", 2),
        ("nulled", None),
        ("twice", 4),
    ]


def test_load_quarantines_only_in_scope_input_without_duplicates(spark, warehouse):
    out_of_scope = [
        entry("idle", 3, 3, performer=None),
        entry("old", createdAt="2020-01-01 00:00:00", performer=None),
    ]
    entries = parse_pages(
        spark,
        log_page(1, [entry("good"), entry("undated", createdAt="soon"), *out_of_scope]),
        log_page(2, http_status=502, body="<html>"),
        log_page(2, http_status=502, body="<html>"),
        log_page(3, http_status=502, performer_type=AUTOMATION),
        log_page(4, None),
    )
    for _ in range(2):
        logs.load_user_changes(warehouse, entries, DEFAULT_WINDOW)

    assert collect_sorted_rows(warehouse.read_logs().select("id")) == [("good",)]
    assert read_quarantined_rows(warehouse) == [
        (1, 2, "bad_time"),
        (2, 0, "http_error"),
    ]
    payloads = dict(
        warehouse.quarantine.read().select("source_id", "payload").collect()
    )
    assert json.loads(payloads[1])["new_order"]["status"] == {
        "id": "3",
        "name": "status_3",
    }
    assert payloads[2] == "<html>"


@pytest.mark.parametrize("start", [date(2024, 9, 12), date(2024, 8, 20)])
def test_pages_requested_for_other_dates_are_not_pruned(spark, warehouse, start):
    # The escaped dashes are synthetic; they decode to a regular timestamp.
    escaped_body = log_body([entry("escaped")]).replace("-", "\\u002D")
    july_range = {"start_date": date(2024, 7, 1), "end_date": date(2024, 7, 2)}
    pages = [
        log_page(1, [entry("stray")], **july_range),
        log_page(2, [entry("midnight", createdAt="2024-09-13 00:00:00")], **july_range),
        log_page(3, body=escaped_body, **july_range),
        log_page(4, http_status=502, body="<html>", **july_range),
        log_page(5, http_status=502, body=None),
    ]
    window = DateWindow(start, date(2024, 9, 13))
    logs.load_user_changes(warehouse, parse_pages(spark, *pages), window)

    assert collect_sorted_rows(warehouse.read_logs().select("id")) == [
        ("escaped",),
        ("midnight",),
        ("stray",),
    ]
    assert read_quarantined_rows(warehouse) == [
        (4, 0, "http_error"),
        (5, 0, "http_error"),
    ]


@pytest.mark.parametrize("days", [7, 8])
def test_malformed_page_fails_strict_load_for_any_window_length(spark, warehouse, days):
    truncated_body = log_body([entry("a", createdAt="2024-09-25 10:00:00")])[:-9]
    page = log_page(
        1, body=truncated_body, start_date=date(2024, 9, 25), end_date=date(2024, 9, 26)
    )
    window = DateWindow(date(2024, 9, 1), date(2024, 9, 1 + days))
    with pytest.raises(RejectedInputError, match="bad_json in log_pages 1"):
        logs.load_user_changes(warehouse, parse_pages(spark, page), window, strict=True)


def test_entry_without_timestamp_is_quarantined_regardless_of_arrival_time(
    spark, warehouse
):
    month_earlier = NEXT_MORNING - timedelta(days=30)
    stale = delivery(1, entry("undated", createdAt=None), received_at=month_earlier)
    logs.rebuild_logs(
        warehouse, parse_feed(spark, stale, delivery(2, entry("good"))), DEFAULT_WINDOW
    )

    assert collect_sorted_rows(warehouse.read_logs().select("id")) == [("good",)]
    assert read_quarantined_rows(warehouse) == [(1, 0, "bad_time")]


def test_type_mismatch_rejects_only_the_affected_entry(spark, warehouse):
    mistyped = [entry("half", duration=1.5), entry("flat", performer=7), "no entry"]
    page = log_page(1, [entry("first"), *mistyped, None, entry("last")])
    logs.load_user_changes(warehouse, parse_pages(spark, page), DEFAULT_WINDOW)

    assert collect_sorted_rows(warehouse.read_logs().select("id")) == [
        ("first",),
        ("last",),
    ]
    assert read_quarantined_rows(warehouse) == [
        (1, entry_no, "bad_type") for entry_no in (2, 3, 4)
    ]
    quarantined_row = warehouse.quarantine.read().filter("entry_no = 2").first()
    assert json.loads(quarantined_row.payload) == mistyped[0]


def test_both_feeds_load_in_one_commit_and_prefer_automation_on_id_conflict(
    spark, warehouse
):
    later = NEXT_MORNING + timedelta(hours=1)
    automation_page = log_page(
        1, [entry("shared", duration=1)], performer_type=AUTOMATION
    )
    human_page = log_page(
        2, [entry("shared", duration=2), entry("own", duration=3)], fetched_at=later
    )
    version = warehouse.logs.create_if_absent().version
    logs.load_both_feeds(
        warehouse, parse_pages(spark, automation_page, human_page), DEFAULT_WINDOW
    )

    assert warehouse.logs.version == version + 1
    assert collect_sorted_rows(warehouse.read_logs().select("id", "duration")) == [
        ("own", 3),
        ("shared", 1),
    ]


@pytest.mark.parametrize(
    "job", [logs.rebuild_logs, logs.load_user_changes, logs.backfill_logs]
)
def test_strict_load_reports_rejected_record_and_leaves_logs_unchanged(
    spark, warehouse, job
):
    warehouse.logs.replace(
        make_input_df(spark, "stored_logs", [make_log_row("old", 4, 3)])
    )
    entries = parse_feed(spark, delivery(1, entry("good")), delivery(42, entry(None)))

    with pytest.raises(RejectedInputError, match="no_id in order_changes 42"):
        job(warehouse, entries, DEFAULT_WINDOW, strict=True)

    assert collect_sorted_rows(warehouse.read_logs().select("id")) == [("old",)]
    assert read_quarantined_rows(warehouse) == [(42, 0, "no_id")]


def test_backfill_can_be_limited_to_date_window(spark, warehouse):
    early_entry = entry("early", createdAt="2024-09-01 10:00:00")
    entries = parse_feed(
        spark,
        delivery(1, early_entry),
        delivery(2, entry("in"), performer_type=AUTOMATION),
    )
    logs.backfill_logs(warehouse, entries, DEFAULT_WINDOW, strict=True)
    assert collect_sorted_rows(warehouse.read_logs().select("id")) == [("in",)]


def test_backfill_is_idempotent_after_interruption(spark, awkward_dir):
    warehouse = Warehouse.temporary(spark, awkward_dir)
    entries = inputs.read_feed_entries(spark, awkward_dir)
    with stop_at_commit("logs", after=True), pytest.raises(InjectedStop):
        logs.backfill_logs(warehouse, entries)
    for _ in range(2):
        logs.backfill_logs(warehouse, entries)
        assert_matches_spec(warehouse.read_logs(), "backfill_logs", awkward_dir)


def test_reattribution_preserves_days_outside_window(spark, awkward_dir):
    warehouse = Warehouse.temporary(spark, awkward_dir)
    logs.reattribute_logs(warehouse, DEFAULT_WINDOW)
    assert_matches_spec(warehouse.read_logs(), "reattribute_window", awkward_dir)


def test_user_sync_preserves_existing_users_and_reports_failed_pages(
    spark, warehouse, caplog
):
    def sync(*pages):
        users.sync_users(
            warehouse, users_from_pages(make_input_df(spark, "user_pages", list(pages)))
        )

    sync(user_page(1, [person("1"), person(None)]))
    sync(
        user_page(2, [person("1", "Renamed")], http_status=503), user_page(3, body=None)
    )

    assert collect_sorted_rows(warehouse.users.read()) == [("1", "Ann", "Lee", "Sales")]
    assert read_quarantined_rows(warehouse) == [
        (1, 2, "no_id"),
        (2, 0, "http_error"),
        (3, 0, "empty_body"),
    ]
    assert "1 empty_body in user_pages, 1 http_error in user_pages" in caplog.text


def test_decoding_preserves_snapshots_and_quarantines_failed_pages(spark, warehouse):
    pages = [log_page(1, [entry(None)]), log_page(2, body='{"errors": []}')]
    decoding.decode_log_pages(warehouse, make_input_df(spark, "log_pages", pages))

    (written_row,) = warehouse.open("entries").read().collect()
    assert (written_row.old_order.status.id, written_row.new_order.status.id) == (
        "4",
        "3",
    )
    assert read_quarantined_rows(warehouse) == [(2, 0, "no_data")]


def test_daily_kpis_overwrite_only_the_requested_day(spark, warehouse):
    def write_logs(cart_total):
        rows = [
            make_log_row(day, 4, 3, minute=1440 * day, cart_total=cart_total)
            for day in range(2)
        ]
        warehouse.logs.replace(make_input_df(spark, "stored_logs", rows))

    write_logs(100)
    daily.write_daily_kpis(warehouse)
    write_logs(200)
    friday_window = DateWindow(date(2024, 9, 13), date(2024, 9, 14))
    kpis = daily.write_daily_kpis(warehouse, window=friday_window).select(
        "log_date", "approved_revenue"
    )

    assert collect_sorted_rows(kpis) == [
        (date(2024, 9, 12), 1.0),
        (date(2024, 9, 13), 2.0),
    ]


def test_daily_totals_match_full_recompute_after_interruption_and_rerun(
    spark, awkward_dir
):
    warehouse = Warehouse.temporary(spark, awkward_dir)
    entries = inputs.read_feed_entries(spark, awkward_dir)
    for after_commit in (False, True):
        with stop_at_commit("logs", after=after_commit), pytest.raises(InjectedStop):
            daily.update_daily_totals(warehouse, entries)

    for _ in range(2):
        daily.update_daily_totals(warehouse, entries)
        totals_df = warehouse.open("daily_totals").read()
        recomputed_df = daily.daily_totals(warehouse.read_logs())
        assert collect_sorted_rows(totals_df) == collect_sorted_rows(recomputed_df)
    assert_matches_spec(warehouse.read_logs(), "backfill_logs", awkward_dir)


def test_daily_totals_include_log_changes_from_other_jobs(spark, warehouse):
    def make_change_df(change_id, day):
        return parse_feed(
            spark,
            delivery(
                change_id, entry(str(change_id), createdAt=f"2024-09-{day} 10:00:00")
            ),
        )

    warehouse.logs.replace(
        make_input_df(spark, "stored_logs", [make_log_row("stored", 4, 3)])
    )
    daily.update_daily_totals(warehouse, make_change_df(1, 10))
    logs.backfill_logs(warehouse, make_change_df(2, 11))
    original_files = (
        warehouse.open("daily_totals").read([date(2024, 9, 12)]).inputFiles()
    )
    daily.update_daily_totals(warehouse, make_change_df(3, 10))

    totals_table = warehouse.open("daily_totals")
    transitions_by_day = {
        row.log_date.day: row.transitions for row in totals_table.read().collect()
    }
    assert transitions_by_day == {10: 2, 11: 1, 12: 1}
    assert totals_table.read([date(2024, 9, 12)]).inputFiles() == original_files
