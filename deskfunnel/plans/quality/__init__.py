"""Data quality checks for feed deliveries, stored logs and user attribution."""
