WITH batch AS (SELECT * REPLACE (${credited_user} AS user_id) FROM (${latest_feed_moves})),
touched AS (
    SELECT created_at::DATE AS log_date, user_id FROM batch
    UNION
    SELECT created_at::DATE, user_id FROM stored_logs WHERE id IN (SELECT id FROM batch)
),
earlier AS (
    SELECT created_at::DATE AS log_date, user_id, count(*) AS moves FROM stored_logs GROUP BY 1, 2
),
later AS (
    SELECT created_at::DATE AS log_date, user_id, ${tallies} FROM (${upserted_logs}) GROUP BY 1, 2
)
SELECT t.log_date, t.user_id, coalesce(moves, 0) AS transitions_before,
       coalesce(transitions, 0) AS transitions, coalesce(total_orders, 0) AS total_orders,
       coalesce(approved, 0) AS approved, ${revenue}
FROM touched t
LEFT JOIN earlier e
       ON e.log_date IS NOT DISTINCT FROM t.log_date AND e.user_id IS NOT DISTINCT FROM t.user_id
LEFT JOIN later l
       ON l.log_date IS NOT DISTINCT FROM t.log_date AND l.user_id IS NOT DISTINCT FROM t.user_id
