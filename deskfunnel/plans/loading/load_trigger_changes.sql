WITH batch AS (
    SELECT ${log_columns}
    FROM (${page_moves})
    WHERE performer_type = 'OrderTriggerInterface'
      AND created_at BETWEEN '2024-09-12' AND '2024-09-13'
    ${last_arrival}
)
SELECT * REPLACE (if(created_at::DATE = '2024-09-12', ${credited_user}, user_id) AS user_id)
FROM (${upserted_logs})
