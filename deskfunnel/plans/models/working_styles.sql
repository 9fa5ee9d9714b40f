-- The agents that are segmented, with their features.
SELECT user_id, approved / transitions AS approval_share, rejected / transitions AS rejection_share,
       cross_sell_count / transitions AS addon_share,
       coalesce(talk_seconds, 0) / transitions AS mean_seconds
FROM (SELECT user_id, ${tallies} FROM stored_logs GROUP BY user_id)
WHERE user_id IS NOT NULL AND transitions >= 20
