-- Calls that overlap form one busy spell, which lasts from its first start to its last end.
WITH calls AS (
    SELECT user_id, created_at::DATE AS log_date, id, duration,
           epoch_us(created_at) - 1000000::HUGEINT * duration AS started,
           epoch_us(created_at) AS ended
    FROM stored_logs
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND duration > 0
),
marked AS (
    SELECT *, coalesce(started < max(ended) OVER (
                  PARTITION BY user_id, log_date ORDER BY started, id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_overlapping
    FROM calls
),
spells AS (
    SELECT user_id, log_date, count(*) AS calls, sum(duration) AS talk_seconds,
           max(ended) - min(started) AS busy_microseconds,
           count(*) FILTER (duration > 86400) AS overlong
    FROM (
        SELECT *, count(*) FILTER (NOT is_overlapping) OVER (
                      PARTITION BY user_id, log_date ORDER BY started, id) AS spell
        FROM marked
    )
    GROUP BY user_id, log_date, spell
)
SELECT user_id, log_date, sum(calls)::BIGINT AS calls, sum(calls - 1)::BIGINT AS overlapping,
       sum(talk_seconds)::BIGINT AS talk_seconds, sum(busy_microseconds) / 1e6 AS busy_seconds,
       sum(overlong)::BIGINT AS overlong
FROM spells
GROUP BY user_id, log_date
