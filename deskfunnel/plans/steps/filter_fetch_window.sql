${delivery_outline} WHERE made_at BETWEEN '2024-09-12' AND '2024-09-13'
