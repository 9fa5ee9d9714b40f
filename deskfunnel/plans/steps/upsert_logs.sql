WITH batch AS (${latest_feed_moves})
${upserted_logs}
