${scan_users}
UNION ALL BY NAME
SELECT banned, page_id, 0 AS entry_no, ${page_failure} AS failure
FROM (${parsed_user_pages})
WHERE NOT is_good
