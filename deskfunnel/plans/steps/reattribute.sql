${reattribute_logs}
