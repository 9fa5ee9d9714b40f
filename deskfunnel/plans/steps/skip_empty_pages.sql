SELECT page_id, len(log) AS entries FROM (${parsed_log_pages}) WHERE len(log) > 0
