SELECT fields.* REPLACE (
    made_at AS created_at,
    try_cast(regexp_extract(user_id, '^[0-9]{1,18}$') AS BIGINT) AS user_id,
    try_cast(regexp_extract(order_id, '^[0-9]{1,18}$') AS BIGINT) AS order_id,
    try_cast(regexp_extract(old_status_id, '^[0-9]{1,18}$') AS BIGINT) AS old_status_id,
    try_cast(regexp_extract(new_status_id, '^[0-9]{1,18}$') AS BIGINT) AS new_status_id)
FROM (${select_nested_fields}) fields
JOIN (SELECT DISTINCT source_id, made_at FROM (${judged_feed})) USING (source_id)
