-- Each landed directory page once.
SELECT DISTINCT *,
       CASE WHEN http_status < 400 AND json_valid(body)
            THEN json_type(body, '$.data.usersFetcher') IS NOT DISTINCT FROM 'OBJECT'
            ELSE false END AS is_good
FROM user_pages
