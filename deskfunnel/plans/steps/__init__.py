"""Individual load and report steps, each run in isolation on a full table.

They expose intermediate results for tracing dropped entries and debugging metrics, using the
same operators as the jobs.
"""
