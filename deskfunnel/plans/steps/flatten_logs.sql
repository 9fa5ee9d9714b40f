SELECT ${log_columns}, source_id FROM (${feed_moves})
