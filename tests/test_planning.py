"""Tests for archiving, lead reassignment, staffing and pricing.

Results are checked against plain Python reference implementations on synthetic rows.
"""

import math
import random
from collections import Counter
from datetime import date

import pytest

from deskfunnel import Warehouse
from deskfunnel.catalog import QUERIES
from deskfunnel.operators.report import label_report
from deskfunnel.plans.handovers import stranded
from deskfunnel.plans.loading import archive
from deskfunnel.plans.models import prices, staffing
from deskfunnel.plans.reports.shared_revenue import write_shared_revenue
from deskfunnel.sources.records import users_from_exports
from tests.builders import make_input_df, make_log_row, person, user_record
from tests.comparing import assert_matches_spec, collect_sorted_rows, run_sql
from tests.faults import InjectedStop, stop_at_commit


def test_incremental_archiving_matches_spec_after_interruption(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    warehouse = Warehouse.temporary(spark, data_dir)
    archive.archive_finished_orders(warehouse, date(2024, 8, 20))
    assert not warehouse.open("archive").read().isEmpty()
    with stop_at_commit("logs"), pytest.raises(InjectedStop):
        archive.archive_finished_orders(warehouse, date(2024, 9, 1))

    archive.archive_finished_orders(warehouse, date(2024, 9, 1))
    assert_matches_spec(
        archive.read_full_history(warehouse), "archive_finished_orders", data_dir
    )


def test_reassignment_matches_sequential_least_loaded_assignment(
    spark, dense_sample, monkeypatch
):
    monkeypatch.setattr(stranded, "_PLACES_PER_BLOCK", 3)
    rng = random.Random(0)
    roles = {str(user): ["Sales", None, "Support"][user % 3] for user in range(15)} | {
        "15": "Gone"
    }
    is_banned = (
        dict.fromkeys(roles, False)
        | dict.fromkeys(["0", "1", "4", "15"], True)
        | {"3": None}
    )
    owners = rng.choices(
        ["0", "0", "0", "1", "4", "6", "6", "7", "15", "unknown", None], k=150
    )
    leads = sorted(
        (rng.randrange(20), order_id, user) for order_id, user in enumerate(owners)
    )

    lead_counts, expected = Counter(owners), []
    for _, order_id, owner in leads:
        if is_banned.get(owner):
            candidates = [
                user
                for user in roles
                if roles[user] == roles[owner] and is_banned[user] is False
            ]
            assignee = min(
                candidates, key=lambda user: (lead_counts[user], user), default=None
            )
            lead_counts[assignee] += 1
            expected.append(
                (order_id, owner, assignee, assignee and lead_counts[assignee])
            )

    logs = [
        make_log_row(n, 4, 10, minute, order_id=n, new_resp_user_id=user)
        for minute, n, user in leads
    ]
    logs += [
        make_log_row("a", 4, 10, order_id=-1, new_resp_user_id="0"),
        make_log_row("b", 10, 4, order_id=-1),
    ]
    records = [
        user_record(0, person(user, role=roles[user]), banned=is_banned[user])
        for user in roles
    ]
    users = users_from_exports(make_input_df(spark, "user_records", records))
    reassigned_df = stranded.reassign_stranded_leads(
        make_input_df(spark, "stored_logs", logs), users
    )
    assert Counter(
        collect_sorted_rows(reassigned_df.drop("waiting_since", "role_name"))
    ) == Counter(expected)


def service_level(
    agents: int, offered_load: float, handle_seconds: float, answer_seconds: float
) -> float:
    terms = [
        k * math.log(offered_load) - math.lgamma(k + 1) - offered_load
        for k in range(agents + 1)
    ]
    queue_term = math.exp(terms.pop()) * agents / (agents - offered_load)
    wait_probability = queue_term / (sum(map(math.exp, terms)) + queue_term)
    return 1 - wait_probability * math.exp(
        (offered_load - agents) * answer_seconds / handle_seconds
    )


@pytest.mark.parametrize(
    "target", [staffing.ServiceTarget(), staffing.ServiceTarget(0.999, 5)]
)
def test_staffing_plan_uses_minimum_agents_to_meet_service_target(spark, target):
    duration_by_user = {1: 180, 2: 40_000, 3: 9_000_000, 4: -5}
    logs = [
        make_log_row(
            f"{user}-{day}",
            10,
            4,
            -1440 * day,
            user_id=user,
            duration=seconds if day >= 0 else 1,
        )
        for user, seconds in duration_by_user.items()
        for day in range(-1, 7)
    ]
    users = make_input_df(
        spark, "stored_users", [{"id": user, "role_name": user} for user in "123"]
    )
    tables = make_input_df(spark, "stored_logs", logs), users
    plan = staffing.staffing_plan(*tables, date(2024, 9, 13), target=target).collect()

    assert len(plan) == 4 * 168
    assert {row.seconds_per_order for row in plan} == {180, 40_000, 9_000_000, 0}
    for row in plan:
        offered_load = row.forecast * row.seconds_per_order / 3600
        agents = row.agents_needed
        if offered_load == 0:
            assert (agents, row.service_level) == (0, 1)
            continue
        queue_params = offered_load, row.seconds_per_order, target.seconds
        assert (
            target.share
            <= row.service_level
            == pytest.approx(service_level(agents, *queue_params))
        )
        assert (
            agents - 1 <= offered_load
            or service_level(agents - 1, *queue_params) < target.share
        )


def test_price_model_recovers_prices_including_bundle_only_items(spark):
    cart_totals = {
        ",1,": 1000,
        ",2,2,": 600,
        ",1,8,": 1200,
        ",8,2,8,": 700,
        ",,": 50,
        ",9,": 0,
    }
    logs = [
        make_log_row(cart, 4, 3, new_category_id=cart, cart_total=cart_totals[cart])
        for cart in cart_totals
    ]
    estimates = collect_sorted_rows(
        prices.category_price_model(make_input_df(spark, "stored_logs", logs))
    )

    assert [row[:3] for row in estimates] == [("1", 2, 2), ("2", 2, 3), ("8", 2, 3)]
    assert [row[3] for row in estimates] == pytest.approx([10, 3, 2], rel=0.05)
    assert sum(row[4] for row in estimates) == pytest.approx(35)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_price_model_fits_cart_totals(spark, data_root, scale):
    data_dir = str(data_root / scale)
    estimates = QUERIES["category_price_model"](spark, data_dir).collect()
    unit_prices = {row.category_id: row.unit_price for row in estimates} | {"": 0}
    carts = """SELECT new_category_id, cart_total / 100 FROM stored_logs WHERE old_status_id = 4
               AND new_status_id = 3 AND cart_total > 0 AND trim(new_category_id, ',') <> ''"""
    carts = collect_sorted_rows(run_sql(carts, data_dir))

    relative_errors = [
        abs(sum(map(unit_prices.get, items.split(","))) / total - 1)
        for items, total in carts
    ]
    assert sum(relative_errors) / len(relative_errors) <= 0.08
    assert sum(row.revenue for row in estimates) == pytest.approx(
        sum(total for _, total in carts)
    )


def test_report_is_written_with_custom_column_labels(spark, warehouse):
    warehouse.logs.replace(
        make_input_df(spark, "stored_logs", [make_log_row(1, 4, 3, cart_total=100)])
    )
    labels = [
        "Отдел",
        "No.",
        "First name",
        "Last name",
        "Sales",
        "Own, €",
        "Assists",
        "Share, €",
    ]
    report = write_shared_revenue(warehouse, labels=labels)

    assert warehouse.open("shared_revenue").read().columns == labels
    assert report.first().shared_revenue == 1.0
    with pytest.raises(ValueError, match="one distinct label"):
        label_report(report, labels[1:])
