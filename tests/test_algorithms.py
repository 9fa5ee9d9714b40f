"""Test graph and Markov chain algorithms against single-machine reference solutions."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deskfunnel.catalog import QUERIES
from deskfunnel.operators import pagerank
from deskfunnel.operators.itemsets import mine_association_rules
from deskfunnel.operators.markov import absorption_probabilities
from deskfunnel.plans.handovers import network
from tests.builders import make_input_df, make_log_row
from tests.comparing import collect_sorted_rows, run_sql


def make_handover_log(spark, edges):
    rows = [
        make_log_row(index, 4, 3, old_resp_user_id=str(src), new_resp_user_id=str(dst))
        for index, (src, dst) in enumerate(edges)
    ]
    return make_input_df(spark, "stored_logs", rows)


def assert_ranks_match_exact_solution(ranks_df, edges):
    users = sorted({user for edge in edges for user in edge})
    adjacency = np.zeros((len(users), len(users)))
    for src, dst in edges:
        adjacency[users.index(dst), users.index(src)] += 1
    out_degree = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degree > 0, adjacency / out_degree.clip(min=1), 1 / len(users)
    )
    teleport = np.full(len(users), 0.15 / len(users))
    scores = np.linalg.solve(np.eye(len(users)) - 0.85 * transition_matrix, teleport)

    actual = sorted(ranks_df.collect())
    assert [row[:3] for row in actual] == list(
        zip(users, adjacency.sum(axis=1), out_degree)
    )
    assert [row.score for row in actual] == pytest.approx(scores, rel=1e-8)


def test_handover_rank_on_sample_tables(spark, sample_dir):
    sql = "SELECT old_resp_user_id a, new_resp_user_id b FROM stored_logs WHERE a <> b"
    edges = collect_sorted_rows(run_sql(sql, sample_dir))
    assert_ranks_match_exact_solution(
        QUERIES["handover_rank"](spark, sample_dir), edges
    )


@pytest.mark.parametrize("paths_per_node", [1_000_000, 50])
def test_handover_rank_on_pathological_graphs_with_and_without_matrix_squaring(
    spark, dense_sample, monkeypatch, paths_per_node
):
    monkeypatch.setattr(pagerank, "PATHS_PER_NODE", paths_per_node)
    edges = [("hub", f"leaf{n}") for n in range(100)] + [
        (f"fan{n}", "0") for n in range(100)
    ]
    edges += [(str(n), str(n + 1)) for n in range(25)] + [
        ("x", "y"),
        ("y", "x"),
        ("y", "x"),
    ]
    assert_ranks_match_exact_solution(
        network.handover_rank(make_handover_log(spark, edges)), edges
    )


def test_long_chain_of_reciprocal_handovers_forms_one_team(spark):
    chain = [(f"{n:04d}", f"{n + 1:04d}") for n in range(999)]
    edges = chain + [(dst, src) for src, dst in chain] + [("0500", "outsider")]
    teams_df = network.handover_teams(make_handover_log(spark, edges)).select(
        "team_id", "team_size"
    )
    assert Counter(collect_sorted_rows(teams_df)) == {
        ("0000", 1000): 1000,
        ("outsider", 1): 1,
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_outcome_odds_match_transition_matrix_power(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT regexp_extract(new_category_id, '[^,]+') c, old_status_id, new_status_id
             FROM stored_logs WHERE c <> '' AND old_status_id + new_status_id IS NOT NULL"""
    transitions = collect_sorted_rows(run_sql(sql, data_dir))
    absorbing_states, expected = [6, 7, 13, 32], {}
    for category in {row[0] for row in transitions}:
        counts = np.zeros((100, 100))
        for _, old, new in (row for row in transitions if row[0] == category):
            counts[old, new] += old not in absorbing_states
        out_degree = counts.sum(axis=1)
        transition_matrix = counts / out_degree.clip(min=1)[:, None]
        transition_matrix[absorbing_states, absorbing_states] = 1
        probs = np.linalg.matrix_power(transition_matrix, 1 << 20)
        for status in np.flatnonzero(out_degree):
            expected[category, status] = [
                out_degree[status],
                *probs[status, absorbing_states],
            ]

    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(QUERIES["status_outcome_odds"](spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for key, odds in expected.items():
        assert actual[key] == pytest.approx(odds, rel=1e-9, abs=0)


@pytest.mark.parametrize("direct_limit", [1000, 3])
def test_closed_cycles_and_dead_ends_have_zero_absorption_probability(
    spark, direct_limit
):
    transitions = [(1, 2), (1, 3), (1, 9), (1, 0), (2, 0), (3, 4), (4, 3), (0, 1)]
    transitions += [(5, 0)] * 999 + [(5, 5)]
    rows = [{"chain": "large", "state": a, "target": b} for a, b in transitions]
    rows.append({"chain": "small", "state": 1, "target": 0})
    transitions_df = spark.createDataFrame(pa.Table.from_pylist(rows))

    assert collect_sorted_rows(
        absorption_probabilities(transitions_df, {"p": 0}, direct_limit)
    ) == [
        ("large", 1, 4, 0.5),
        ("large", 2, 1, 1.0),
        ("large", 3, 1, 0.0),
        ("large", 4, 1, 0.0),
        ("large", 5, 1000, pytest.approx(1.0, abs=1e-12)),
        ("small", 1, 1, 1.0),
    ]


def test_large_basket_counts_toward_support_with_infrequent_items_pruned(spark):
    large_basket = sorted(["a", "b", *(f"rare{n}" for n in range(20_000))])
    baskets_df = spark.createDataFrame(
        pa.table({"items": [large_basket, ["a", "b"], ["a"], ["a"]]})
    )
    rules_df = mine_association_rules(
        baskets_df, min_support=0.5, min_confidence=0.6, max_antecedent=2
    )
    assert collect_sorted_rows(rules_df) == [(["b"], "a", 2, 0.5, 1.0, 1.0)]
