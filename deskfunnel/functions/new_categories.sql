[piece FOR piece IN string_split(coalesce(new_category_id, ''), ',') IF piece <> '']
