-- The records of all good directory pages.
SELECT fetched_at AS arrived_at, page_id AS source_id, entry_no::INT AS entry_no, banned,
       person.id, person.name.firstName AS first_name, person.name.lastName AS last_name,
       person.role.name AS role_name,
       person.id IS NOT NULL AND person.name IS NOT NULL AND person.role IS NOT NULL AS is_sound
FROM (
    SELECT *, unnest(people) AS person, generate_subscripts(people, 1) AS entry_no
    FROM (
        SELECT page_id, fetched_at, banned,
               from_json(CASE WHEN is_good THEN json_extract(body, '$.data.usersFetcher.users') END,
                         '[{"id": "VARCHAR", "role": {"name": "VARCHAR"},
                            "name": {"firstName": "VARCHAR", "lastName": "VARCHAR"}}]') AS people
        FROM (${parsed_user_pages})
    )
)
