WITH edits AS (
    SELECT DISTINCT try_cast(performer.id AS BIGINT) AS user_id, id, made_at
    FROM (${judged_feed})
    WHERE is_order_update AND performer_type = 'User' AND id IS NOT NULL AND made_at IS NOT NULL
      AND regexp_full_match(performer.id, '[0-9]{1,18}')
),
pauses AS (
    SELECT *, made_at - lag(made_at) OVER (PARTITION BY user_id ORDER BY made_at) AS pause
    FROM edits
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY made_at) AS session_no
    FROM pauses
)
SELECT user_id, min(made_at) AS session_start, max(made_at) AS session_end, count(*) AS edits
FROM numbered
GROUP BY user_id, session_no
