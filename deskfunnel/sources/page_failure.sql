CASE WHEN is_good THEN NULL
     WHEN http_status IS NULL THEN 'no_status'
     WHEN http_status >= 400 THEN 'http_error'
     WHEN coalesce(body, '') = '' THEN 'empty_body'
     WHEN NOT json_valid(body) THEN 'bad_json'
     WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
     ELSE 'no_data' END
