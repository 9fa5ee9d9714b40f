"""DataFrame operators: load and report transformations, and the utilities they build on."""
