WITH pages AS (
    SELECT *, max(pages_count) OVER (PARTITION BY load_id) AS pages_expected
    FROM (${parsed_log_pages})
),
ids AS (
    SELECT load_id, count(DISTINCT entry ->> 'id') AS distinct_entries
    FROM (SELECT load_id, unnest(log) AS entry FROM pages) GROUP BY load_id
),
loads AS (
    SELECT load_id, count(*) AS pages_landed, count(*) FILTER (NOT is_good) AS pages_failed,
           pages_expected,
           len(generate_series(1, pages_expected)) - count(DISTINCT page_number)
               FILTER (len(log) > 0 AND page_number BETWEEN 1 AND pages_expected) AS pages_missing,
           max(items_count) AS items_expected, count(DISTINCT items_count) > 1 AS source_moved
    FROM pages GROUP BY load_id, pages_expected
)
SELECT load_id, pages_landed, pages_failed, pages_expected, pages_missing, items_expected,
       coalesce(distinct_entries, 0) AS distinct_entries, source_moved,
       coalesce(pages_missing = 0, false) AS is_complete
FROM loads LEFT JOIN ids USING (load_id)
