"""End-to-end jobs and the named queries that run them over stored tables."""
