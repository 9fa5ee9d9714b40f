${decode_log_pages}
