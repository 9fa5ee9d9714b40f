WITH batch AS (
    SELECT ${log_columns}
    FROM (${page_moves})
    WHERE performer_type = 'User' AND created_at BETWEEN '2024-09-12' AND '2024-09-13'
    ${last_arrival}
)
${upserted_logs}
