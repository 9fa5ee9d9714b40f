"""Status transition and path analysis for orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    min_by,
    sort_array,
    struct,
)

from deskfunnel.config import DEFAULT_FUNNEL, Funnel
from deskfunnel.functions.carts import first_id
from deskfunnel.functions.moves import LOG_ORDER
from deskfunnel.functions.times import seconds_between
from deskfunnel.operators.histories import filter_history_rows
from deskfunnel.operators.markov import absorption_probabilities
from deskfunnel.operators.sequences import SLICE, Sequences
from deskfunnel.sources.scratch import materialize


def transition_matrix(logs: DataFrame) -> DataFrame:
    """Count transitions per status pair, with each pair's share of its source status's total."""
    edges = logs.groupBy("old_status_id", "new_status_id").agg(
        count("*").alias("moves"),
        count_distinct("order_id").alias("distinct_orders"),
        avg("duration").alias("mean_duration"),
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("old_status_id"))
    return edges.select(*edges.columns[:-1], share.alias("move_share"), "mean_duration")


def order_paths(logs: DataFrame) -> DataFrame:
    """Return each distinct status path, such as `10>4>3`, with its order count and mean duration.

    Paths of very long histories are built per slice, so only the formatted segments are
    collected in a single task.
    """
    history = filter_history_rows(logs)
    sliced = Sequences(history, ["order_id"], LOG_ORDER).sliced(history)
    steps = sort_array(
        collect_list(struct(*LOG_ORDER, "old_status_id", "new_status_id"))
    )
    segments = sliced.groupBy("order_id", SLICE).agg(
        _format_status_path(F.slice(steps["old_status_id"], 1, 1)).alias("origin"),
        _format_status_path(steps["new_status_id"]).alias("text"),
        count("*").alias("moves"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    segment_paths = sort_array(collect_list(struct(SLICE, "text")))["text"]
    orders = segments.groupBy("order_id").agg(
        concat_ws(">", min_by("origin", SLICE), segment_paths).alias("status_path"),
        F.sum("moves").alias("moves"),
        seconds_between(F.min("first_at"), F.max("last_at")).alias("seconds"),
    )
    path_stats = orders.groupBy("status_path", "moves").agg(
        count("*").alias("order_count"), avg("seconds").alias("mean_seconds")
    )
    paths = materialize(path_stats, "paths")
    share = col("order_count") / paths.agg(F.sum("order_count")).scalar()
    return paths.select(*paths.columns[:-1], share.alias("order_share"), "mean_seconds")


def status_outcome_odds(logs: DataFrame, funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Estimate bought, returned, rejected and trash probabilities per main product and status.

    Each category's transitions are modeled as a Markov chain, so orders that are still in
    progress also contribute.
    """
    transitions = logs.select(
        first_id(col("new_category_id")).alias("chain"),
        col("old_status_id").alias("state"),
        col("new_status_id").alias("target"),
    )
    absorbing_states = {
        "p_bought": funnel.bought,
        "p_returned": funnel.returned,
        "p_rejected": funnel.rejected,
        "p_trash": funnel.trash,
    }
    probabilities = absorption_probabilities(transitions.dropna(), absorbing_states)
    return probabilities.withColumnsRenamed(
        {"chain": "category_id", "state": "status_id"}
    )


def _format_status_path(statuses: Column) -> Column:
    return array_join(statuses.cast("array<string>"), ">", null_replacement="?")
