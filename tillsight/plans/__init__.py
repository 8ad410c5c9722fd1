"""Jobs that chain operators and publish results, and the catalog of named queries."""
