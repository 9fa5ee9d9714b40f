-- The automation feed is loaded second, so it wins an id that both feeds have.
WITH batch AS (
    SELECT ${log_columns}
    FROM (${page_moves})
    WHERE performer_type IN ('User', 'OrderTriggerInterface')
      AND created_at BETWEEN '2024-09-12' AND '2024-09-13'
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY performer_type = 'User', arrived_at DESC, source_id DESC, entry_no DESC) = 1
),
logs AS (
    SELECT * REPLACE (if(created_at::DATE = '2024-09-12', ${credited_user}, user_id) AS user_id)
    FROM (${upserted_logs})
),
users AS (${sync_users})
${report_rows}
