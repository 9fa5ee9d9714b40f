if(total_orders = 0, 0, (20000 * approved + total_orders) // (2 * total_orders)) / 100
    AS approval_pct
