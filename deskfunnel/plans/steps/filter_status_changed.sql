${delivery_outline} WHERE changes_status
