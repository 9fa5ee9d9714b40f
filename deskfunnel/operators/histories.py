"""Operators on order histories: each order's timestamped log rows, sorted by `LOG_ORDER`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from deskfunnel.functions.moves import LOG_ORDER, log_sort_key
from deskfunnel.operators.sequences import Scan, Sequences


def filter_history_rows(logs: DataFrame) -> DataFrame:
    """Keep rows with a non-null `order_id` and `created_at`, as a history requires both."""
    return logs.filter(col("order_id").isNotNull() & col("created_at").isNotNull())


def scan_histories(logs: DataFrame, **scans: Scan) -> DataFrame:
    """Return the history rows with one added column per scan, partitioned by `order_id`."""
    history = filter_history_rows(logs)
    return Sequences(history, ["order_id"], LOG_ORDER).scan(history, **scans)


def first_transition(condition: Column, *columns: Column | str) -> Column:
    """Aggregate to a struct of the first matching row's timestamp, id and `columns`."""
    return F.min(when(condition, struct(*LOG_ORDER, *columns)))


def last_transition(condition: Column, *columns: Column | str) -> Column:
    """Aggregate to a struct of the last matching row's timestamp, id and `columns`."""
    return F.max(when(condition, struct(*LOG_ORDER, *columns)))


def follows(milestone: str) -> Column:
    """Check whether the row sorts after the transition in `milestone`; null if there is none."""
    return log_sort_key() > _milestone_sort_key(milestone)


def precedes(milestone: str) -> Column:
    """Check whether the row sorts before the transition in `milestone`; null if there is none."""
    return log_sort_key() < _milestone_sort_key(milestone)


def _milestone_sort_key(milestone: str) -> Column:
    sort_key = struct(*[f"{milestone}.{name}" for name in LOG_ORDER])
    return when(col(milestone).isNotNull(), sort_key)
