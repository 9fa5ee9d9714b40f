SELECT source_id, id, old_resp_user_id, new_resp_user_id FROM (${judged_feed})
