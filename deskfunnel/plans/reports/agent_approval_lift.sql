WITH decided AS (
    SELECT user_id, new_status_id = 3 AS won,
           avg((new_status_id = 3)::INT) OVER (PARTITION BY ${new_categories}[1]) AS chance
    FROM stored_logs
    WHERE old_status_id = 4 AND new_status_id IN (3, 13, 32)
)
SELECT user_id, count(*) AS decisions, count(*) FILTER (won) AS approved,
       sum(chance) AS expected_approved, approved / nullif(expected_approved, 0) AS lift
FROM decided
GROUP BY user_id
