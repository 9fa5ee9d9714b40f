"""As-of (point-in-time) joins between events and records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, least, lit, struct, xxhash64

from deskfunnel.functions.times import day_start
from deskfunnel.operators.sequences import Sequences, last_non_null

_TIMELINE_ORDER = ("_time", "_is_event", "_tie")


def join_as_of(
    events: DataFrame, records: DataFrame, key: str, event_time: str, value: Column
) -> DataFrame:
    """Add a `known` column with `value` from the key's latest record as of the event time.

    `records` must have the `key` and `arrival` columns. Each event is returned exactly once, with
    a null `known` if it has no key, time or matching record. Events and records are unioned into
    one timeline per key and the value is forward-filled, so the join never fans out.
    """
    record_rows = records.filter(col(key).isNotNull()).select(
        key,
        col("arrival.at").alias("_time"),
        lit(False).alias("_is_event"),
        col("arrival.source_id").alias("_tie"),
        struct(value.alias("value")).alias("_record"),
    )
    # Simultaneous events can be in any order; the hash only lets large groups be split into slices.
    event_rows = events.select(
        "*",
        col(event_time).alias("_time"),
        lit(True).alias("_is_event"),
        xxhash64(*events.columns).alias("_tie"),
    )
    timeline = event_rows.unionByName(record_rows, allowMissingColumns=True)
    filled = Sequences(timeline, [key], _TIMELINE_ORDER).scan(
        timeline, _latest=last_non_null(col("_record"))
    )
    return filled.filter("_is_event").select(
        *events.columns, col("_latest.value").alias("known")
    )


def coarsen_event_times(
    events: DataFrame, records: DataFrame, event_time: str
) -> DataFrame:
    """Collapse event times to a shared timestamp where this cannot change `join_as_of` matches.

    This applies from a day's last arrival to its end, and to whole days with no arrivals. Those
    events can then be aggregated before the join. Only one timestamp per calendar day is broadcast.
    """
    event_ts = col(event_time)
    arrival_ts = col("arrival.at")
    last_arrivals = records.groupBy(day_start(arrival_ts).alias("_day")).agg(
        F.max(arrival_ts).alias("_last")
    )
    joined = events.join(
        broadcast(last_arrivals), day_start(event_ts) == col("_day"), "left"
    )
    coarsened_ts = least(event_ts, coalesce("_last", day_start(event_ts)))
    return joined.withColumn(event_time, coarsened_ts).drop("_day", "_last")
