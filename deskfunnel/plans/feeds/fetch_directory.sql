WITH answers AS (
    SELECT *, fetched_at::DATE AS fetch_date, ${page_failure} AS failure,
           CASE WHEN is_good THEN coalesce(json_array_length(body, '$.data.usersFetcher.users'), 0)
                ELSE 0 END::INT AS records
    FROM (${parsed_user_pages})
    WHERE page_number >= 1
),
-- A page is reached if every page before it was answered, and not only with empty good pages.
reached AS (
    SELECT fetch_date, banned, page_number,
           max((fetched_at, page_id)) FILTER (is_good) AS last_good
    FROM answers
    GROUP BY fetch_date, banned, page_number
    QUALIFY page_number - 1 = coalesce(sum((NOT bool_or(is_good) OR max(records) > 0)::INT) OVER (
        PARTITION BY fetch_date, banned ORDER BY page_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
)
SELECT page_id, fetch_date, banned, page_number, http_status,
       CASE WHEN failure = 'no_status' THEN 'no_response'
            WHEN failure = 'empty_body' THEN 'bad_json'
            ELSE coalesce(failure, if(records = 0, 'empty', 'ok')) END AS outcome,
       records,
       CASE WHEN NOT is_good THEN last_good IS NOT NULL AND last_good > (fetched_at, page_id)
       END AS recovered
FROM answers JOIN reached USING (fetch_date, banned, page_number)
