WITH batch AS (SELECT * REPLACE (${credited_user} AS user_id) FROM (${latest_feed_moves}))
${upserted_logs}
