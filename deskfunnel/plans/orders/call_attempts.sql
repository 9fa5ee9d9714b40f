WITH history AS (${order_history}),
calls AS (
    SELECT row_number() OVER (PARTITION BY opening.order_id ORDER BY opening.step) AS attempt_no,
           ending.new_status_id AS status_id,
           coalesce(opening.duration, 0) + coalesce(ending.duration, 0) AS seconds
    FROM history AS opening
    LEFT JOIN history AS ending
      ON ending.order_id = opening.order_id AND ending.step = opening.step + 1
     AND ending.old_status_id = 4
    WHERE opening.new_status_id = 4
)
SELECT attempt_no, count(*) AS calls, count(*) FILTER (status_id = 3) AS approved,
       count(*) FILTER (status_id IN (13, 32)) AS lost,
       count(*) FILTER (status_id IN (10, 27, 30, 18)) AS requeued,
       (20000 * approved + count(*)) // (2 * count(*)) / 100 AS approval_pct,
       sum(seconds)::BIGINT // 60 AS talk_minutes
FROM calls
GROUP BY attempt_no
