coalesce(approved_total, 0) / 100 AS approved_revenue
