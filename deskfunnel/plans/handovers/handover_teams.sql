WITH RECURSIVE pairs AS (
    SELECT DISTINCT old_resp_user_id AS a, new_resp_user_id AS b
    FROM stored_logs WHERE old_resp_user_id <> new_resp_user_id
),
links AS (SELECT a, b FROM pairs WHERE (b, a) IN (SELECT a, b FROM pairs)),
reach(user_key, member) AS (
    SELECT person, person FROM (SELECT unnest([a, b]) AS person FROM pairs)
    UNION
    SELECT user_key, b FROM reach JOIN links ON a = member
)
SELECT user_key, min(member) AS team_id, count(*) AS team_size,
       (SELECT count(*) FROM links WHERE a = user_key) AS partners
FROM reach
GROUP BY user_key
