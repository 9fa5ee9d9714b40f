-- Each landed log page once, with its content if it is good.
SELECT *,
       CASE WHEN is_good THEN json_extract(body, '$.data.logsFetcher.log[*]') END AS log,
       CASE WHEN is_good THEN body ->> '$.data.logsFetcher.pageInfo.pagesCount' END::BIGINT
           AS pages_count,
       CASE WHEN is_good THEN body ->> '$.data.logsFetcher.pageInfo.itemsCount' END::BIGINT
           AS items_count
FROM (
    SELECT DISTINCT *,
           CASE WHEN http_status < 400 AND json_valid(body)
                THEN json_type(body, '$.data.logsFetcher') IS NOT DISTINCT FROM 'OBJECT'
                ELSE false END AS is_good
    FROM log_pages
)
