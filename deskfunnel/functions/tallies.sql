count(*) AS transitions,
count(*) FILTER (${is_acceptance}) AS total_orders,
count(*) FILTER (${is_approval}) AS approved,
count(*) FILTER (new_status_id = 13) AS rejected,
count(*) FILTER (new_status_id = 32) AS trash,
count(*) FILTER (new_status_id = 11) AS shipped,
count(*) FILTER (new_status_id = 6) AS bought,
count(*) FILTER (contains(new_category_id, ',8,') OR contains(old_category_id, ',8,'))
    AS cross_sell_count,
sum(if(${is_approval}, cart_total, 0)) AS approved_total,
sum(duration)::BIGINT AS talk_seconds
