WITH history AS (${order_history}),
shipments AS (
    SELECT * FROM history WHERE new_status_id = 11
    QUALIFY step = min(step) OVER (PARTITION BY order_id)
),
aged AS (
    SELECT shipments.new_category_id, ends.new_status_id AS ending,
           (epoch_us(coalesce(ends.created_at, (SELECT max(created_at) FROM history)))
            - epoch_us(shipments.created_at)) // 86400000000 AS age_days
    FROM shipments LEFT JOIN history AS ends
      ON ends.order_id = shipments.order_id AND ends.step > shipments.step
     AND ends.new_status_id IN (6, 7)
    QUALIFY row_number() OVER (PARTITION BY shipments.order_id ORDER BY ends.step) = 1
),
counted AS (
    SELECT category_id, age_days::INT AS age_days,
           sum(count(*)) OVER (PARTITION BY category_id ORDER BY age_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (ending = 6) AS bought, count(*) FILTER (ending = 7) AS returned,
           count(*) FILTER (ending IS NULL) AS still_open
    FROM aged, unnest(list_distinct(string_split(new_category_id, ','))) AS pieces(category_id)
    WHERE category_id <> ''
    GROUP BY category_id, age_days
)
SELECT * EXCLUDE (under_way),
       sum(under_way * bought / at_risk) OVER so_far AS bought_share,
       sum(under_way * returned / at_risk) OVER so_far AS returned_share
FROM (
    SELECT *, coalesce(product(1 - (bought + returned) / at_risk) OVER (
                  PARTITION BY category_id ORDER BY age_days
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS under_way
    FROM counted
)
WINDOW so_far AS (PARTITION BY category_id ORDER BY age_days)
