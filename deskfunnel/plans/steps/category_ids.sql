SELECT source_id, id, (generate_subscripts(new_categories, 1) - 1)::INT AS item_index,
       unnest(new_categories) AS category_id
FROM (${judged_feed})
