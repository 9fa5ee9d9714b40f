WITH answers AS (
    SELECT * FROM (${parsed_log_pages})
    QUALIFY row_number() OVER (
        PARTITION BY load_id, page_number ORDER BY fetched_at DESC, page_id DESC) = 1
),
loads AS (
    SELECT load_id, (max(pages_count) FILTER (page_number = 1))::INT AS pages_count
    FROM answers GROUP BY load_id
),
requests AS (
    SELECT *, unnest(generate_series(1, greatest(pages_count, 1)))::INT AS page_number FROM loads
)
SELECT load_id, page_number, requests.pages_count, page_id,
       CASE WHEN page_id IS NULL THEN 'missing'
            WHEN NOT is_good THEN 'failed'
            WHEN len(log) > 0 THEN 'ok'
            ELSE 'empty' END AS outcome,
       coalesce(len(log), 0)::INT AS entries
FROM requests LEFT JOIN answers USING (load_id, page_number)
