WITH agents AS (
    SELECT user_id, ${tallies},
           first(id ORDER BY created_at NULLS LAST, id) AS first_id,
           first(cart_total ORDER BY created_at NULLS LAST, id) AS first_total
    FROM stored_logs GROUP BY user_id
),
legacy(first_id, legacy_avg_check) AS (
    SELECT first_id, ${rounded_avg_check}
    FROM (SELECT first_id, approved, first_total AS approved_total FROM agents)
)
SELECT user_id, approved, first_id, legacy_avg_check, ${rounded_avg_check}
FROM agents JOIN legacy USING (first_id)
