${delivery_outline} WHERE is_order_update
