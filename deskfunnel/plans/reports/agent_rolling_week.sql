WITH agent_days AS (
    SELECT user_id, created_at::DATE AS log_date, ${tallies} FROM stored_logs GROUP BY 1, 2
),
lookback AS (
    SELECT past.* REPLACE (today.log_date AS log_date), today.log_date - past.log_date AS age
    FROM agent_days today JOIN agent_days past USING (user_id)
    WHERE today.log_date - past.log_date BETWEEN 0 AND 13
),
weekly AS (
    SELECT user_id, log_date, (count(*) FILTER (age < 7))::INT AS active_days,
           (sum(total_orders) FILTER (age < 7))::BIGINT AS total_orders,
           (sum(approved) FILTER (age < 7))::BIGINT AS approved,
           sum(approved_total) FILTER (age < 7) AS approved_total,
           sum(coalesce(approved_total, 0)) FILTER (age >= 7) / 100 AS previous_revenue
    FROM lookback GROUP BY user_id, log_date
)
SELECT user_id, log_date, active_days, total_orders, approved, ${rounded_approval_pct},
       ${revenue}, previous_revenue
FROM weekly
