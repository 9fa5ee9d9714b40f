WITH latest AS (
    SELECT * FROM (${feed_moves}) WHERE performer_type = 'OrderTriggerInterface' ${last_arrival}
)
SELECT user_id, first_name, last_name, role_name, transitions, total_orders, approved, ${revenue}
FROM (SELECT user_id, ${tallies} FROM latest WHERE new_resp_user_id IS NULL GROUP BY user_id)
JOIN stored_users ON id = user_id::VARCHAR
