WITH pages AS (
    SELECT *, (fetched_at, page_id) AS arrival, coalesce(len(log), 0) > 0 AS has_entries
    FROM (${parsed_log_pages})
),
loads AS (
    SELECT load_id, entity_type, performer_type, start_date, end_date,
           coalesce(max(pages_count) OVER same_load,
                    if(bool_or(page_number = 1 AND is_good) OVER same_load, 0, 1)) AS expected
    FROM pages
    WINDOW same_load AS (PARTITION BY load_id)
    QUALIFY arrival = max(arrival) OVER same_load
),
needed AS (
    SELECT * EXCLUDE (expected), unnest(generate_series(1, expected))::INT AS page_number FROM loads
)
SELECT needed.*, count(page_id) AS attempts,
       if(attempts = 0, 'missing', arg_max(coalesce(${page_failure}, 'empty'), arrival))
           AS last_outcome
FROM needed LEFT JOIN pages USING (load_id, page_number)
GROUP BY 1, 2, 3, 4, 5, 6
HAVING count(*) FILTER (has_entries) = 0
