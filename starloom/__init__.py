"""Incremental star-schema loading of taxi trip records on Spark."""
