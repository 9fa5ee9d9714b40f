"""Jobs and analyses, organized by subject area.

Each area contains its DataFrame transformations, a `queries` module with named entry points that
run them on a data directory, and reference SQL that specifies each query's result.
"""
