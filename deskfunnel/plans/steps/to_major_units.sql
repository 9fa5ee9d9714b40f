SELECT id, cart_total / 100 AS cart_value FROM stored_logs
