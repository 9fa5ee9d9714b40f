WITH calls AS (
    SELECT created_at - to_seconds(duration) AS started, created_at AS ended
    FROM stored_logs WHERE created_at IS NOT NULL AND duration BETWEEN 1 AND 86400
),
pieces AS (
    SELECT hour_start, greatest(started, hour_start) AS opens,
           least(ended, hour_start + INTERVAL 1 HOUR) AS closes
    FROM (SELECT *, unnest(range(date_trunc('hour', started), ended, INTERVAL 1 HOUR)) AS hour_start
          FROM calls)
),
levels AS (
    SELECT hour_start, sum(change) OVER (PARTITION BY hour_start ORDER BY moment) AS running
    FROM (SELECT hour_start, opens AS moment, 1 AS change FROM pieces
          UNION ALL
          SELECT hour_start, closes, -1 FROM pieces)
)
SELECT hour_start, count(*) AS calls,
       sum(date_diff('microsecond', opens, closes)) / 1e6 AS talk_seconds,
       (SELECT max(running) FROM levels WHERE levels.hour_start = pieces.hour_start)::BIGINT
           AS peak_calls
FROM pieces
GROUP BY hour_start
