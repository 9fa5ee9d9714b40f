WITH latest AS (SELECT * FROM (${feed_moves}) ${last_arrival})
SELECT old_status_id, new_status_id,
       count(*) FILTER (performer_type = 'User') AS by_people,
       count(*) FILTER (performer_type = 'OrderTriggerInterface') AS by_automation,
       count(*) - by_people - by_automation AS by_others,
       by_automation / count(*) AS automation_share
FROM latest
GROUP BY old_status_id, new_status_id
