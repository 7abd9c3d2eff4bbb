"""The staged pipeline, its stored tables and the named queries."""
