"""Absorption probabilities for many Markov chains, computed in parallel."""

import sys
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from deskfunnel.sources.scratch import materialize, successive

# Pickle the solver by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Chains with up to this many states are solved directly in one task, in a matrix of at most 8 MB.
DIRECT_STATE_LIMIT = 1000
_TOLERANCE = 1e-13


def absorption_probabilities(
    transitions: DataFrame,
    absorbing_states: Mapping[str, int],
    direct_limit: int = DIRECT_STATE_LIMIT,
) -> DataFrame:
    """Compute absorption probabilities for each `chain` and `state` with outgoing transitions.

    `transitions` has one row per observed step: a string `chain` and numeric `state` and `target`.
    A walk stops at any of the named `absorbing_states`; one that reaches any other dead end counts
    towards none of them. Chains too large to solve directly are solved iteratively with joins.
    """
    transition_counts = (
        transitions.where(~col("state").isin(*absorbing_states.values()))
        .groupBy("chain", "state", "target")
        .agg(count("*").alias("moves"))
    )
    edges = materialize(transition_counts, "chains")
    chain_states = edges.select(
        "chain", explode(array("state", "target")).alias("state")
    )
    chain_sizes = chain_states.groupBy("chain").agg(
        count_distinct("state").alias("states")
    )
    large_chains = materialize(
        chain_sizes.where(col("states") > direct_limit), "large-chains"
    )

    schema = ", ".join(
        [
            "chain string, state long, moves long",
            *(f"{name} double" for name in absorbing_states),
        ]
    )
    probs = (
        edges.join(large_chains, "chain", "left_anti")
        .groupBy("chain")
        .applyInPandas(
            lambda chain: _solve_chain(chain, dict(absorbing_states)), schema
        )
    )
    if large_chains.isEmpty():
        return probs
    return probs.unionByName(
        _iterate_chains(
            edges.join(large_chains, "chain", "left_semi"), absorbing_states
        )
    )


def _solve_chain(edges: pd.DataFrame, absorbing_states: dict[str, int]) -> pd.DataFrame:
    counts = edges.pivot(index="state", columns="target", values="moves").fillna(0)
    outgoing = counts.sum(axis=1)
    transition_probs = counts.div(outgoing, axis=0)
    to_transient = transition_probs.reindex(
        columns=transition_probs.index, fill_value=0.0
    ).to_numpy()
    to_absorbing = transition_probs.reindex(
        columns=list(absorbing_states.values()), fill_value=0.0
    ).to_numpy()

    reachable = to_absorbing > 0
    while (
        expanded := reachable | (to_transient @ reachable > 0)
    ).sum() > reachable.sum():
        reachable = expanded
    # States that cannot reach an absorbing state stay at 0; closed cycles make the system singular.
    solvable = reachable.any(axis=1)
    probs = np.zeros_like(to_absorbing)
    probs[solvable] = np.linalg.solve(
        np.eye(solvable.sum()) - to_transient[np.ix_(solvable, solvable)],
        to_absorbing[solvable],
    )
    probs = np.where(reachable, probs.clip(0, 1), 0.0)

    return pd.DataFrame(probs, columns=list(absorbing_states)).assign(
        chain=edges["chain"].iloc[0],
        state=transition_probs.index,
        moves=outgoing.to_numpy(int),
    )


def _iterate_chains(edges: DataFrame, absorbing_states: Mapping[str, int]) -> DataFrame:
    """Compute absorption probabilities by fixed-point iteration until convergence."""
    outgoing = edges.groupBy("chain", "state").agg(F.sum("moves").alias("moves"))
    probs = outgoing.withColumns(dict.fromkeys(absorbing_states, lit(0.0)))
    total_prob = sum(col(name) for name in absorbing_states)
    weighted_probs = [
        (
            F.sum(col("moves") * _target_probability(name, state_id)) / F.sum("moves")
        ).alias(name)
        for name, state_id in absorbing_states.items()
    ]
    max_delta = 1.0
    with successive("odds") as checkpoint:
        while max_delta > _TOLERANCE:
            target_probs = probs.select(
                "chain", col("state").alias("target"), *absorbing_states
            )
            by_state = edges.join(target_probs, ["chain", "target"], "left").groupBy(
                "chain", "state"
            )
            updated = by_state.agg(F.sum("moves").alias("moves"), *weighted_probs)
            previous = probs.select("chain", "state", total_prob.alias("was"))
            probs = checkpoint(updated.join(previous, ["chain", "state"]))
            max_delta = probs.agg(F.max(total_prob - col("was"))).first()[0]
        return materialize(probs.drop("was"), "odds")


def _target_probability(name: str, state_id: int) -> Column:
    return when(col("target") == state_id, 1.0).otherwise(coalesce(name, lit(0.0)))
