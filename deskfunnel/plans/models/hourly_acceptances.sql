-- The departments and hours that the workload forecast covers, with what really happened.
WITH accepted AS (${department_acceptances}),
grid AS (
    SELECT role_name,
           unnest(range(TIMESTAMP '2024-09-05', TIMESTAMP '2024-09-12', INTERVAL 1 HOUR))
               AS hour_start
    FROM (SELECT DISTINCT role_name FROM accepted WHERE created_at < '2024-09-05')
)
SELECT grid.role_name, hour_start, count(created_at) AS actual
FROM grid
LEFT JOIN accepted ON accepted.role_name IS NOT DISTINCT FROM grid.role_name
                  AND date_trunc('hour', created_at) = hour_start
GROUP BY grid.role_name, hour_start
