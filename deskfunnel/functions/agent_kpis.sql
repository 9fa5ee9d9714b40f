total_orders, approved, ${rounded_approval_pct}, rejected, trash, cross_sell_count,
${rounded_avg_check}, approved_total / 100 AS approved_revenue, ${rounded_buyout_pct},
talk_seconds // 60 AS talk_minutes
