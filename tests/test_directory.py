"""Test user directory fetching with fake sources: failures, duplicates and end of pagination."""

from datetime import date, timedelta

import pytest

from deskfunnel.cli import main
from deskfunnel.sources import directory
from deskfunnel.sources.fetch import make_function_source
from deskfunnel.sources.inputs import read_table
from deskfunnel.sources.records import users_from_pages
from tests.builders import NEXT_MORNING, make_input_df, person, user_page
from tests.comparing import collect_sorted_rows


def test_pagination_stops_only_on_missing_or_empty_page(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(directory, "_FIRST_WAVE", 2)
    earlier_time = NEXT_MORNING - timedelta(minutes=1)
    users = [person("1")]
    pages = [
        user_page(1, http_status=None),
        *[user_page(2, users)] * 2,
        user_page(3, page_number=2, body="{}"),
        user_page(4, page_number=3, body=None),
        user_page(5, users, page_number=3, fetched_at=earlier_time),
        user_page(6, page_number=4),
        user_page(7, users, page_number=5),
        user_page(8, users, banned=True),
        user_page(9, users, banned=True, page_number=3),
    ]
    archive_df = make_input_df(spark, "user_pages", pages)
    landing_dir = str(tmp_path / "landing")
    report_df = directory.fetch_directory(
        *directory.build_directory_replay(archive_df), landing_dir
    )

    assert collect_sorted_rows(
        report_df.select("page_id", "outcome", "records", "recovered")
    ) == [
        (1, "no_response", 0, True),
        (2, "ok", 1, None),
        (3, "no_data", 0, False),
        (4, "bad_json", 0, False),
        (5, "ok", 1, None),
        (6, "empty", 0, None),
        (8, "ok", 1, None),
    ]
    assert collect_sorted_rows(directory.get_failed_requests(report_df)) == [
        (NEXT_MORNING.date(), False, 2)
    ]
    assert read_table(spark, landing_dir, "user_pages").count() == 7
    assert "page 2 failed with no_data" in caplog.text


def test_failed_batch_is_reported_and_later_pages_are_fetched(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(directory, "_FIRST_WAVE", 2)
    with pytest.raises(SystemExit, match="only failed: 3, 4, 5, 6"):
        main(
            f"fetch-users --source tests.flaky_crm:interrupted --landing {tmp_path}/users".split()
        )

    users_df = users_from_pages(read_table(spark, f"{tmp_path}/users", "user_pages"))
    assert collect_sorted_rows(users_df.select("id").dropna()) == [
        ("1",),
        ("2",),
        ("7",),
        ("8",),
        ("9",),
    ]


def test_persistent_outage_raises_incomplete_fetch_error(spark, tmp_path):
    fetches_df = spark.createDataFrame(
        [(date(2024, 9, 12), False)], directory.FETCH_KEY
    )
    failing_source = make_function_source(lambda request: (503, ""), connections=1)
    with pytest.raises(directory.IncompleteFetchError, match="from 1 to 32"):
        directory.fetch_directory(
            fetches_df, failing_source, str(tmp_path / "landing"), patience=20
        )
