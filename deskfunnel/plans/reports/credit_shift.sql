WITH latest AS (
    SELECT user_id AS doer, ${credited_user} AS creditee,
           if(${is_approval}, coalesce(cart_total, 0), 0) AS amount
    FROM (${feed_moves})
    WHERE performer_type = 'User' AND user_id IS NOT NULL
    ${last_arrival}
),
sides AS (
    SELECT doer AS user_id, -1 AS direction, doer <> creditee AS shifted, amount FROM latest
    UNION ALL
    SELECT creditee, 1, doer <> creditee, amount FROM latest
)
SELECT user_id, count(*) FILTER (direction < 0) AS performed,
       count(*) FILTER (direction > 0) AS credited,
       count(*) FILTER (direction < 0 AND shifted) AS given_away,
       count(*) FILTER (direction > 0 AND shifted) AS received,
       sum(if(shifted, direction * amount, 0)) / 100 AS revenue_shift
FROM sides
GROUP BY user_id
