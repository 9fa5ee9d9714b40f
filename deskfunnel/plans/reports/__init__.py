"""KPIs by agent, day, department and hour."""
