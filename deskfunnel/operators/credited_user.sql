CASE WHEN regexp_full_match(new_resp_user_id, '[0-9]{1,18}')
     THEN new_resp_user_id::BIGINT ELSE user_id END
