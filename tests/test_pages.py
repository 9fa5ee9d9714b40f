"""Tests for parsing, reading, writing and fetching pages.

All responses are synthetic, including the malformed ones.
"""

import json
import os
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from deskfunnel.config import DEFAULT_WINDOW
from deskfunnel.operators.entries import LEADING_ROWS, filter_identifiable_updates
from deskfunnel.operators.keyed import keep_latest
from deskfunnel.plans.feeds import paging
from deskfunnel.schemas import ENTRY_KEYS
from deskfunnel.sources import inputs, json_pages
from deskfunnel.sources.fetch import fetch_pages, make_function_source
from deskfunnel.sources.pages import LOG_PAGE, page_outcomes, parse_pages
from deskfunnel.sources.records import entries_from_pages, users_from_pages
from tests.builders import entry, make_input_df, log_body, log_page, person, user_body
from tests.comparing import collect_sorted_rows


def test_page_body_must_be_one_complete_json_object(spark):
    valid_body = log_body([entry("a")])
    expected_failures = {
        f" \n{valid_body}\n": None,
        '{"data": {"logsFetcher": {}}, "errors": []}': None,
        "": "empty_body",
        valid_body[:-1]: "bad_json",
        valid_body + " x": "bad_json",
        valid_body + "]}": "bad_json",
        f"{valid_body},{valid_body}": "bad_json",
        f"[{valid_body}]": "bad_json",
        valid_body.replace('"', "'"): "bad_json",
        valid_body + '],"x":[1': "bad_json",
        valid_body + '],"closed":true}<html>': "bad_json",
        valid_body + ",{}]}<html>": "bad_json",
        "null": "bad_json",
        valid_body.replace("60", "NaN"): "bad_json",
        valid_body.replace("60", '"a minute"'): None,
        '{"data": {"logsFetcher": {"pageInfo": {"pagesCount": "many"}}}}': None,
        '{"data": "down for maintenance"}': "no_data",
        '{"data": {"logsFetcher": null}}': "no_data",
    }
    pages = make_input_df(
        spark, "log_pages", [log_page(1, body=body) for body in expected_failures]
    )
    parsed = parse_pages(pages, LOG_PAGE).collect()

    assert {page.body: page.failure for page in parsed} == expected_failures
    assert all((page.content is None) == (page.failure is not None) for page in parsed)
    assert [page.failure for page in page_outcomes(pages).collect()] == list(
        expected_failures.values()
    )


def test_feed_export_round_trips(spark, awkward_dir, dense_sample, tmp_path):
    feed = inputs.read_feed_entries(spark, awkward_dir)
    export_dir = tmp_path / "pages"
    positions_df = paging.export_sorted_feed(feed, str(export_dir), page_size=7)

    columns = ["entity_type", "performer_type", *ENTRY_KEYS]
    actual_df = entries_from_pages(json_pages.read_log_pages(spark, str(export_dir)))
    expected_df = keep_latest(filter_identifiable_updates(feed))
    assert collect_sorted_rows(actual_df.select(*columns)) == collect_sorted_rows(
        expected_df.select(*columns)
    )

    files = list(export_dir.glob("entity_type=Order/performer_type=*/part-*"))
    bodies = [line for file in files for line in file.read_text().splitlines()]
    written = {
        (
            item["id"],
            page["pageInfo"]["pageNumber"],
            entry_no,
            page["pageInfo"]["pagesCount"],
        )
        for page in (json.loads(body)["data"]["logsFetcher"] for body in bodies)
        for entry_no, item in enumerate(page["log"], start=1)
    }
    assert written == set(
        collect_sorted_rows(
            positions_df.select("id", "page_number", "entry_no", "pages_count")
        )
    )
    assert len({file.parent for file in files}) == 4


def test_pages_in_one_json_file_are_ordered_by_page_number(spark, tmp_path):
    partition_dir = Path(tmp_path, "entity_type=Order", "performer_type=User")
    partition_dir.mkdir(parents=True)
    bodies = [log_body([entry("a", duration=n)], pageNumber=n) for n in (2, 10, 1)]
    (partition_dir / "pages.json").write_text("\n".join(bodies))

    entries = entries_from_pages(json_pages.read_log_pages(spark, str(tmp_path)))
    assert keep_latest(entries).first().duration == 10


def test_reads_multiline_json_file_as_one_page(spark, tmp_path):
    (tmp_path / "banned=false").mkdir()
    multiline_json = json.dumps(json.loads(user_body([person("1")])), indent=2)
    (tmp_path / "banned=false" / "page-3.json").write_text(multiline_json)

    pages = json_pages.read_user_pages(spark, str(tmp_path), whole_files=True)
    assert pages.first().page_number == 3
    assert collect_sorted_rows(users_from_pages(pages).select("id", "banned")) == [
        ("1", False)
    ]


def test_fetched_at_is_file_modification_time_in_utc(spark, tmp_path):
    file = tmp_path / "banned=false" / "1.json"
    file.parent.mkdir()
    file.write_text(user_body([]))
    os.utime(file, (86_400, 86_400))
    page = json_pages.read_user_pages(spark, str(tmp_path)).first()
    assert page.fetched_at == datetime(1970, 1, 2)


def test_response_timestamp_is_utc_regardless_of_worker_timezone(spark):
    def fetch(request):
        os.environ["TZ"] = "UTC-9" if request["page_number"] == 1 else "UTC"
        time.tzset()
        return 200, ""

    pages = make_function_source(fetch, connections=1)(
        spark.range(1, 3, 1, 1).toDF("page_number")
    )
    for page in pages.collect():
        assert abs(datetime.now(UTC) - page.fetched_at.replace(tzinfo=UTC)) < timedelta(
            minutes=10
        )


def test_retries_only_transient_failures(spark):
    # HTTP status of each successive attempt, per page; 0 simulates a connection error.
    statuses_by_page = [
        [200],
        [404, 200],
        [503, 200],
        [0, 429, 200],
        [500, 502, 503, 200],
        [0, 0, 0],
        [503],
    ]
    call_counts = [0] * len(statuses_by_page)

    def fetch(request):
        page = request["page_number"]
        call_counts[page] += 1
        if call_counts[page] > len(statuses_by_page[page]):
            return None
        if status := statuses_by_page[page][call_counts[page] - 1]:
            return status, f"call {call_counts[page]}"
        raise ConnectionError(call_counts[page])

    source = make_function_source(fetch, connections=1, attempts=3, first_pause=0)
    pages = source(spark.range(len(statuses_by_page)).toDF("page_number"))
    assert collect_sorted_rows(pages.select("page_number", "http_status", "body")) == [
        (0, 200, "call 1"),
        (1, 404, "call 1"),
        (2, 200, "call 2"),
        (3, 200, "call 3"),
        (4, 503, "call 3"),
        (5, None, "ConnectionError(3)"),
    ]


def test_function_source_fetches_each_page_once_and_lands_responses(spark, tmp_path):
    first_body = log_body([entry("a")], pagesCount=5)
    second_body = log_body([entry("b")], pagesCount=9)
    responses = {1: (200, first_body), 2: (200, second_body), 3: (200, log_body(None))}
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fetch(request):
        marker_file = calls_dir / f"{request['load_id']}-{request['page_number']}"
        assert not marker_file.exists() and request["performer_type"] == "User"
        marker_file.touch()
        if request["load_id"] == 2 or request["page_number"] == 4:
            raise ConnectionError("timed out")
        return responses.get(request["page_number"])

    loads = make_input_df(
        spark, "log_pages", [log_page(0, load_id=1), log_page(0, load_id=2)]
    )
    landing_dir = str(tmp_path / "landing")
    outcomes = fetch_pages(
        loads, make_function_source(fetch, connections=2), landing_dir
    )

    assert collect_sorted_rows(outcomes.drop("page_id")) == [
        (1, 1, 5, "ok", 1),
        (1, 2, 5, "ok", 1),
        (1, 3, 5, "empty", 0),
        (1, 4, 5, "failed", 0),
        (1, 5, 5, "missing", 0),
        (2, 1, None, "failed", 0),
    ]
    assert len(list(calls_dir.iterdir())) == 6
    landed_df = entries_from_pages(inputs.read_table(spark, landing_dir, "log_pages"))
    assert collect_sorted_rows(landed_df.select("id").dropna()) == [("a",), ("b",)]


@pytest.mark.parametrize("leading_rows", [LEADING_ROWS, 0])
def test_feed_pagination_has_no_overlaps_or_gaps(
    spark, awkward_dir, dense_sample, monkeypatch, leading_rows
):
    feed = inputs.read_feed_entries(spark, awkward_dir)
    all_rows = paging.feed_page(feed, DEFAULT_WINDOW, 1, page_size=1000).collect()
    page_size = len(all_rows) // 2 + 1
    monkeypatch.setattr("deskfunnel.operators.entries.LEADING_ROWS", leading_rows)
    pages = [
        paging.feed_page(feed, DEFAULT_WINDOW, number, page_size).collect()
        for number in (1, 2, 3)
    ]

    assert pages == [all_rows[:page_size], all_rows[page_size:], []]
    with pytest.raises(ValueError, match="count from 1"):
        paging.feed_page(feed, DEFAULT_WINDOW, 0)
