"""Models trained on the log: outcome scoring, workload forecasting and agent behaviour."""
