"""Test column expressions on edge cases and boundary values."""

from datetime import date, datetime
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from deskfunnel import DateWindow, Funnel
from deskfunnel.config import DEFAULT_FUNNEL, DEFAULT_WINDOW
from deskfunnel.functions import arithmetic, carts, entries, ids, moves, times
from deskfunnel.operators.entries import select_nested_fields
from tests.builders import delivery, entry, make_input_df, make_log_row, snapshot


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases: dict):
        table = pa.table({"value": list(cases)})
        schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        input_df = spark.createDataFrame(table, schema)
        assert (
            dict(input_df.select("value", column_fn(col("value"))).collect()) == cases
        )

    return assert_outputs


def evaluate(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def make_change_feed(spark, *log_entries):
    return make_input_df(
        spark,
        "order_changes",
        [delivery(i, log_entry) for i, log_entry in enumerate(log_entries)],
    )


def test_to_number_accepts_only_ascii_digits(check):
    invalid_cases = dict.fromkeys(["", " 7", "7\n", "-7", "7.0", "٧", "9" * 19, None])
    check(ids.to_number, {"7": 7, "007": 7, "9" * 18: 10**18 - 1, **invalid_cases})


def test_directory_id_matches_only_canonical_decimal(check):
    check(
        ids.matching_number,
        {"7": 7, "-3": -3, "07": None, "+7": None, " 7": None, "x": None},
    )


def test_parse_time_requires_valid_timestamp_in_exact_format(check):
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2024-09-12 24:00:00",
        "2024-09-12",
        "0000-01-01 00:00:00",
    ]
    invalid_inputs += [
        "2024-09-12 10:00:00\n",
        "2024-09-12T10:00:00",
        "2024-9-12 10:00:00",
        None,
    ]
    valid_cases = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    check(times.parse_time, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_window_end_is_inclusive_for_fetch_and_exclusive_for_update(check):
    timestamps = [
        datetime(2024, 9, 11, 23, 59, 59),
        datetime(2024, 9, 12),
        datetime(2024, 9, 13),
    ]
    expected_fetch = [False, True, True]
    expected_update = [False, True, False]
    check(
        lambda ts: times.in_fetch_window(ts, DEFAULT_WINDOW),
        dict(zip(timestamps, expected_fetch)),
    )
    check(
        lambda ts: times.in_update_window(ts, DEFAULT_WINDOW),
        dict(zip(timestamps, expected_update)),
    )


def test_time_functions_ignore_session_timezone_dst_gap(check):
    dst_gap_time = datetime(2024, 9, 8, 0, 30)
    midnight = datetime(2024, 9, 8)
    check(times.hour_start, {dst_gap_time: midnight})
    check(times.week_start, {dst_gap_time: date(2024, 9, 2)})
    check(
        lambda ts: times.seconds_between(times.timestamp_literal(date(2024, 9, 7)), ts),
        {dst_gap_time: 88_200},
    )


def test_rounding_matches_exact_fractions(spark):
    pairs_df = spark.range(30_000).selectExpr(
        "id % 1000 - 500 AS n", "(id div 1000) * 40 AS d"
    )
    for n, d, actual in pairs_df.select(
        "*", arithmetic.round_ratio(pairs_df.n, pairs_df.d)
    ).collect():
        hundredths = int(abs(Fraction(100 * n, d)) + Fraction(1, 2)) if d else 0
        assert actual == (hundredths if n > 0 else -hundredths) / 100


def test_safe_ratio_returns_zero_for_null_divided_by_zero(check):
    check(lambda divisor: arithmetic.safe_ratio(lit(None), divisor), {0: 0.0, 2: None})


def test_minutes_are_truncated_toward_zero(check):
    check(arithmetic.whole_minutes, {59: 0, 119: 1, -119: -1, None: None})


def test_id_list_contains_matches_only_whole_ids(check):
    cases = {
        ",8,": True,
        ",1,8,2,": True,
        ",18,80,88,": False,
        ",,": False,
        None: False,
    }
    check(lambda id_list: carts.id_list_contains(id_list, "8"), cases)


def test_category_list_encoding_round_trips(spark):
    category_lists = [[], ["8", "8"], ["18", "1"]]
    feed_df = make_change_feed(
        spark,
        *[
            entry("a", new=snapshot(1, 3, categories=category_ids))
            for category_ids in category_lists
        ],
    )
    encoded_col = carts.encode_id_list(carts.category_ids(col("new_order")))

    assert evaluate(feed_df, encoded_col) == [",,", ",8,8,", ",18,1,"]
    assert evaluate(feed_df, carts.decode_id_list(encoded_col)) == category_lists


def test_responsible_user_comes_from_first_non_null_field_value(spark):
    user_field = {"value": {"id": "7"}}
    cases = [
        [],
        [{}, user_field],
        [None, {"value": None}, user_field],
        [{"value": {"id": None}}, user_field],
    ]
    feed_df = make_change_feed(
        spark, *[entry("a", new={"data": {"userFields": fields}}) for fields in cases]
    )

    assert evaluate(feed_df, entries.first_responsible_user_id(col("new_order"))) == [
        None,
        "7",
        "7",
        None,
    ]


def test_entry_validation_reports_first_error(spark):
    cases = [
        (None, entry("a", None, 3, duration=None, performer={"id": None})),
        ("no_id", entry(None, createdAt="soon")),
        ("bad_time", entry("a", createdAt="soon", performer=None)),
        ("missing_field", entry("a", "x", 3, performer=None)),
        ("missing_field", entry("a", old=snapshot(1, 4, categories=[1, None]))),
        ("missing_field", entry("a", new={**snapshot(1, 3), "cart": None})),
        ("bad_number", entry("a", new=snapshot(1, 3, responsible=["x"]))),
        (None, entry("a", old=snapshot(1, 4, responsible=["x"]), new=snapshot("x", 3))),
    ]
    expected_errors, log_entries = zip(*cases)
    validated_df = select_nested_fields(make_change_feed(spark, *log_entries))
    assert evaluate(validated_df, col("fault")) == list(expected_errors)


def test_status_comparison_is_null_safe(spark):
    feed_df = make_change_feed(
        spark, entry("a", None, 3), entry("b", None, None), entry("c", "03", 3)
    )
    assert evaluate(feed_df, entries.changes_status()) == [True, False, True]


def test_acceptance_requires_non_null_status_outside_intake(spark):
    transitions = [(10, 3), (10, 27), (10, None), (4, 3)]
    logs_df = make_input_df(
        spark,
        "stored_logs",
        [make_log_row(i, *transition) for i, transition in enumerate(transitions)],
    )

    assert evaluate(logs_df, moves.is_acceptance(DEFAULT_FUNNEL)) == [
        True,
        False,
        None,
        False,
    ]
    assert evaluate(logs_df, moves.is_approval(DEFAULT_FUNNEL)) == [
        False,
        False,
        False,
        True,
    ]


def test_settings_are_parsed_and_validated():
    assert Funnel.from_json('{"intake": [1, 2], "trash": 9}') == Funnel(
        intake=(1, 2), trash=9
    )
    with pytest.raises(ValueError, match="positive"):
        Funnel(money_divisor=0)
    with pytest.raises(ValueError, match="before its start"):
        DateWindow(date(2024, 9, 2), date(2024, 9, 1))
