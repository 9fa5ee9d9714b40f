SELECT source_id, id, new_category_id FROM (${select_nested_fields})
