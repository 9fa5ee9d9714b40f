SELECT ${log_columns}
FROM (${feed_moves})
WHERE performer_type IN ('User', 'OrderTriggerInterface')
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY performer_type = 'User', arrived_at DESC, source_id DESC) = 1
