SELECT id, in_old_cart OR in_new_cart AS is_cross_sell FROM (${id_list_contains})
