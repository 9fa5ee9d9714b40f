WITH history AS (${order_history}),
stays AS (
    SELECT this.new_status_id AS status_id, later.id IS NULL AS is_open,
           CASE WHEN later.old_status_id = this.new_status_id
                THEN date_diff('microsecond', this.created_at, later.created_at) / 1e6 END AS length
    FROM history this
    LEFT JOIN history later ON later.order_id = this.order_id AND later.step = this.step + 1
    WHERE this.new_status_id IS NOT NULL
)
SELECT status_id, count(length) AS closed_stays, count(*) FILTER (is_open) AS open_stays,
       count(*) FILTER (NOT is_open AND length IS NULL) AS broken_stays,
       avg(length) AS mean_seconds,
       list(length ORDER BY length NULLS LAST)[(count(length) + 1) // 2] AS median_seconds,
       list(length ORDER BY length NULLS LAST)[(9 * count(length) + 9) // 10] AS p90_seconds,
       max(length) AS max_seconds
FROM stays
GROUP BY status_id
