WITH firsts AS (
    SELECT made_at::DATE AS log_date, performer_type, arrived_at,
           date_diff('microsecond', made_at, arrived_at) / 1e6 AS delay
    FROM (${judged_feed})
    WHERE id IS NOT NULL AND made_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, source_id) = 1
)
SELECT log_date, performer_type, count(*) AS entries, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (arrived_at::DATE > log_date) AS after_day_end,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(delay) AS max_seconds
FROM firsts
GROUP BY log_date, performer_type
