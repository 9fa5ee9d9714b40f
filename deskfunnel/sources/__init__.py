"""Data sources and sinks: input tables, landed pages and the warehouse."""
