WITH sightings AS (
    SELECT *, json_array(first_name, last_name, role_name, banned)::VARCHAR AS content
    FROM (${exported_users})
    WHERE is_sound
    QUALIFY row_number() OVER (PARTITION BY id, arrived_at ORDER BY source_id DESC) = 1
),
changes AS (
    SELECT * FROM sightings
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY arrived_at)
)
SELECT id, (row_number() OVER versions)::INT AS version_no, first_name, last_name, role_name,
       banned, arrived_at AS valid_from, lead(arrived_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY id ORDER BY arrived_at)
