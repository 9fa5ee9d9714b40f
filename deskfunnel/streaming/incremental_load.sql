WITH batch AS (
    SELECT ${log_columns}
    FROM (${page_moves})
    WHERE performer_type IN ('User', 'OrderTriggerInterface')
    ${last_arrival}
)
${upserted_logs}
