"""Fetching, decoding and repaginating the audit feed."""
