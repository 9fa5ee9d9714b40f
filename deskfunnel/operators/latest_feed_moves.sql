-- The last arrival of each human or automated status change in the feed, uncredited.
SELECT ${log_columns}
FROM (${feed_moves})
WHERE performer_type IN ('User', 'OrderTriggerInterface')
${last_arrival}
