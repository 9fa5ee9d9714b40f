"""Call volume and concurrency for phone lines and agents. A call ends at its row's timestamp."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_dt_interval,
    sequence,
    stack,
    try_sum,
)

from deskfunnel.functions.kpis import sum_columns
from deskfunnel.functions.moves import log_date
from deskfunnel.functions.times import (
    day_start,
    hour_start,
    interval_literal,
    seconds_between,
)
from deskfunnel.operators.sequences import Sequences, preceding_max

# A longer duration is a timer that was left running, not a call.
MAX_CALL_SECONDS = 86_400
_SECONDS_PER_HOUR = 3600


def hourly_call_load(logs: DataFrame) -> DataFrame:
    """Compute the active call count, talk time and peak concurrency within each clock hour.

    Calls are split at hour boundaries so each hour is independent, and the peak comes from a
    running sum of start and end events. The sum is computed within each minute first and then
    across the hour's minutes, so a busy hour is not processed by a single task.
    """
    event_totals = (
        _build_call_boundary_events(logs)
        .groupBy("hour_start", "second")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("calls"),
            F.sum(-col("change") * col("second")).alias("talk_seconds"),
        )
        .withColumn("minute", floor(col("second") / 60))
    )
    change_within_minute = _cumulative_change(["hour_start", "minute"], "second")
    minute_totals = (
        event_totals.withColumn("rise", change_within_minute)
        .groupBy("hour_start", "minute")
        .agg(
            *sum_columns("change", "calls", "talk_seconds"), F.max("rise").alias("rise")
        )
    )
    active_before_minute = _cumulative_change(["hour_start"], "minute") - col("change")
    return (
        minute_totals.withColumn("peak", active_before_minute + col("rise"))
        .groupBy("hour_start")
        .agg(*sum_columns("calls", "talk_seconds"), F.max("peak").alias("peak_calls"))
    )


def overlapping_calls(logs: DataFrame) -> DataFrame:
    """Compare reported talk time with wall-clock time spent on calls, per agent and day.

    An agent cannot be on two calls at once, so a difference indicates a shared login or a timer
    left running, either of which inflates reported talk time. All positive durations are
    included, and `overlong` counts those longer than a day.
    """
    calls = logs.filter(col("duration") > 0).dropna(subset=["user_id", "created_at"])
    # Use seconds since midnight so the start offset is exact for any duration.
    created_at = col("created_at")
    end_offset = (created_at - day_start(created_at)).cast("decimal(11, 6)")
    calls = calls.select(
        "user_id", log_date(), "id", "duration", end_offset.alias("ended")
    )
    calls = calls.withColumn("started", col("ended") - col("duration"))

    agent_day_key = ["user_id", "log_date"]
    sequences = Sequences(calls, agent_day_key, ["started", "id"])
    started = col("started")
    ended = col("ended")
    busy_until = col("busy_until")
    non_overlapping_seconds = greatest(ended - greatest(started, busy_until), lit(0))
    by_agent_day = sequences.scan(calls, busy_until=preceding_max(ended)).groupBy(
        *agent_day_key
    )
    return by_agent_day.agg(
        count("*").alias("calls"),
        count_if(started < busy_until).alias("overlapping"),
        try_sum("duration").alias("talk_seconds"),
        F.sum(non_overlapping_seconds).cast("double").alias("busy_seconds"),
        count_if(col("duration") > MAX_CALL_SECONDS).alias("overlong"),
    )


def _build_call_boundary_events(logs: DataFrame) -> DataFrame:
    """Emit start (+1) and end (-1) events per call and hour, at offset `second` in that hour."""
    started = col("started")
    ended = col("created_at")
    calls = logs.filter(
        ended.isNotNull() & col("duration").between(1, MAX_CALL_SECONDS)
    )
    calls = calls.withColumn("started", ended - make_dt_interval(secs=col("duration")))
    hours = sequence(
        hour_start(started), hour_start(ended), interval_literal(timedelta(hours=1))
    )
    segments = calls.withColumn("hour_start", explode(hours))
    start_offset = greatest(seconds_between(col("hour_start"), started), lit(0))
    end_offset = least(
        seconds_between(col("hour_start"), ended), lit(_SECONDS_PER_HOUR)
    )
    events = stack(lit(2), start_offset, lit(1), end_offset, lit(-1))
    non_empty_segments = segments.filter(col("hour_start") < ended)
    return non_empty_segments.select("hour_start", events.alias("second", "change"))


def _cumulative_change(partition_cols: list[str], order_col: str) -> Column:
    return F.sum("change").over(Window.partitionBy(*partition_cols).orderBy(order_col))
