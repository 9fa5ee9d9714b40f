SELECT ${log_columns} FROM (${feed_moves}) WHERE performer_type = 'User' ${last_arrival}
