SELECT page_id, ${page_failure} AS failure, items_count, pages_count
FROM (${parsed_log_pages})
